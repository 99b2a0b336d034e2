"""First-come trip grouping against a plain sequential version of the rule."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tripfold.functions.geodesic import chord_limit_sq, ecef_km_py
from tripfold.operators import similarity as sim
from tripfold.session import materialize

LIM = chord_limit_sq(10.0)


def _near(p, q) -> bool:
    a = ecef_km_py(p[0], p[1])
    b = ecef_km_py(q[0], q[1])
    return sum((x - y) ** 2 for x, y in zip(a, b)) < LIM


def brute_leaders(rows):
    """rows: (id, day, (olat, olon), (dlat, dlon)); returns {id: leader id}."""
    out = {}
    by_day = defaultdict(list)
    for r in sorted(rows, key=lambda r: r[0]):
        if r[1] is None:
            out[r[0]] = r[0]
            continue
        by_day[r[1]].append(r)
    for day_rows in by_day.values():
        leaders = []
        for rid, _day, o, d in day_rows:
            hit = next((l for l in leaders if _near(o, l[2]) and _near(d, l[3])), None)
            if hit is None:
                leaders.append((rid, _day, o, d))
                out[rid] = rid
            else:
                out[rid] = hit[0]
    return out


def _typed_rows(spark, rows):
    df = spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(t) if t else None, o[0], o[1], d[0], d[1]) for i, t, o, d in rows],
        "trip_line_id long, event_ts timestamp_ntz, origin_lat double, origin_lon double, "
        "dst_lat double, dst_lon double",
    )
    return sim.with_geometry(df)


def _epoch_day(ts):
    """Epoch day of the nearest midnight; exactly noon goes to the even day."""
    if ts is None:
        return None
    base = dt.datetime(ts.year, ts.month, ts.day)
    rem = ts - base
    ep = (base - dt.datetime(1970, 1, 1)).days
    up = rem > dt.timedelta(hours=12) or (rem == dt.timedelta(hours=12) and ep % 2 == 1)
    return ep + (1 if up else 0)


def _day(t):
    return _epoch_day(dt.datetime.fromisoformat(t)) if t else None


def test_chain_is_not_transitive(spark):
    # a ~ b and b ~ c but a !~ c: c must lead its own group, b joins a.
    rows = [
        (1, "2026-03-01 08:00:00", (50.0, 14.0), (50.5, 14.5)),
        (2, "2026-03-01 09:00:00", (50.07, 14.0), (50.5, 14.5)),
        (3, "2026-03-01 10:00:00", (50.14, 14.0), (50.5, 14.5)),
        (4, "2026-03-02 10:00:00", (50.0, 14.0), (50.5, 14.5)),  # other day
        (5, None, (50.0, 14.0), (50.5, 14.5)),  # no time: leads itself
        (6, "2026-03-01 11:00:00", (50.0, 14.0), (50.5, 14.5)),
    ]
    got = {r.trip_line_id: r.leader_line_id for r in sim.assign_leaders(_typed_rows(spark, rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 1}


def test_random_clusters_match_sequential_rule_over_many_rounds(spark):
    rnd = random.Random(5)
    hubs = [(50.0, 14.0), (-33.9, 151.2), (64.1, -21.9), (-17.8, 179.95), (-17.8, -179.95)]
    rows = []
    for i in range(1, 401):
        h = rnd.choice(hubs)
        o = (h[0] + rnd.uniform(-0.12, 0.12), ((h[1] + rnd.uniform(-0.12, 0.12) + 180) % 360) - 180)
        d = (o[0] + rnd.uniform(-0.1, 0.1), ((o[1] + rnd.uniform(-0.1, 0.1) + 180) % 360) - 180)
        t = None if i % 97 == 0 else f"2026-03-0{rnd.randint(1, 3)} {rnd.choice(['06', '11', '12', '13'])}:00:00"
        rows.append((i, t, o, d))
    expect = brute_leaders([(i, _day(t), o, d) for i, t, o, d in rows])
    # A small chunk forces many rounds per day.
    got = sim.assign_leaders(_typed_rows(spark, rows), chunk_lines=7).collect()
    assert {r.trip_line_id: r.leader_line_id for r in got} == expect


def _crowd(rnd, lines):
    """Made-up trips: half start at one small hub, the others anywhere in a wide area; all on one day."""
    for i in range(1, lines + 1):
        spread = 0.02 if i % 2 else 1.2
        yield i, "2026-03-01 08:00:00", (50 + rnd.uniform(0, spread), 14 + rnd.uniform(0, spread)), (50 + rnd.uniform(0, 0.3), 14 + rnd.uniform(0, 0.3))


def test_a_crowded_day_is_split_into_blocks_with_the_same_leaders(spark):
    rows = list(_crowd(random.Random(8), 3000))
    expect = brute_leaders([(i, _day(t), o, d) for i, t, o, d in rows])
    geo = _typed_rows(spark, rows).cache()
    placed = sim._in_blocks(geo.select("trip_line_id", "day", *sim.ECEF, *sim.CELLS), 10.0, 200, 0)
    per_task = [r["count"] for r in placed.where("taken").groupBy("day", "block").count().collect()]
    assert len(per_task) > 1 and max(per_task) <= 210 and placed.count() == len(rows)
    got = sim.assign_leaders(geo, chunk_lines=200).collect()
    assert {r.trip_line_id: r.leader_line_id for r in got} == expect


def test_crowded_days_are_settled_by_their_first_lines(spark, monkeypatch):
    """Where trips repeat the same places, only the first ones of a day are compared with each other."""
    rnd = random.Random(21)
    places = [((50 + rnd.uniform(0, 2), 14.0), (50.5, 14 + rnd.uniform(0, 2))) for _ in range(30)]
    near = lambda end: (end[0] + rnd.uniform(-0.01, 0.01), end[1])
    rows = [(i, f"2026-03-0{1 + i % 2} 08:00:00", *map(near, rnd.choice(places))) for i in range(2000)]
    expect = brute_leaders([(i, _day(t), o, d) for i, t, o, d in rows])
    given = []
    dealt = sim._in_blocks
    monkeypatch.setattr(sim, "_in_blocks", lambda lines, *more: given.append(lines.count()) or dealt(lines, *more))
    got = sim.assign_leaders(_typed_rows(spark, rows).cache(), chunk_lines=400).collect()
    assert {r.trip_line_id: r.leader_line_id for r in got} == expect
    assert sum(given) < 200


def test_lines_after_known_leaders_join_them_as_if_grouped_together(spark):
    rows = list(_crowd(random.Random(22), 1200))
    expect = brute_leaders([(i, _day(t), o, d) for i, t, o, d in rows])
    first = materialize(_typed_rows(spark, [r for r in rows if r[0] <= 600 and expect[r[0]] == r[0]]), "known")
    got = sim.assign_leaders(_typed_rows(spark, rows[600:]), chunk_lines=100, known=first).collect()
    assert {r.trip_line_id: r.leader_line_id for r in got} == {i: l for i, l in expect.items() if i > 600}


def test_pairs_of_a_crowded_cube_are_listed_once(spark, monkeypatch):
    geo = _typed_rows(spark, list(_crowd(random.Random(9), 600))).cache()
    whole = sorted(map(tuple, sim.similar_pairs(geo).collect()))
    monkeypatch.setattr(sim, "CUBE_LINES", 50)
    assert sorted(map(tuple, sim.similar_pairs(geo).collect())) == whole and len(whole) > 10_000


def test_few_copies_of_lines_are_shuffled_to_find_pairs(spark):
    geo = _typed_rows(spark, list(_crowd(random.Random(10), 3000)))
    assert sim._met_lines(geo, 10.0).count() < 3 * 3000


def test_pairs_are_counted_without_joining_lines(spark):
    """Only the small table of crowded cubes is joined; a join of lines would write the pairs of crowded places."""
    geo = _typed_rows(spark, list(_crowd(random.Random(13), 300)))
    plan = sim.count_similar_pairs(geo)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def _components(rows):
    """{id: smallest id that a chain of similar rows leads to}, by comparing all rows."""
    found = {r[0]: r[0] for r in rows}

    def top(i):
        while found[i] != i:
            i = found[i]
        return i

    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] is not None and a[1] == b[1] and _near(a[2], b[2]) and _near(a[3], b[3]):
                one, other = sorted((top(a[0]), top(b[0])))
                found[other] = one
    return {i: top(i) for i in found}
