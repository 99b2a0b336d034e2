"""URL lists against checking every entry for every capture. All URLs are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tripfold.llm.url_lists import filter_urls

HOSTS = ["a.example", "b.a.example", "c.b.a.example", "other.example", "xa.example"]
START = datetime(2025, 1, 1)


def key(target):
    host, slash, path = target.rstrip("/").partition("/")
    return host.lower() + slash + path


def decide(url, at, entries):
    """The longest target that names the URL and whose last entry before the time has an action."""
    if not url or not at or "://" not in url:
        return None
    host, _, path = url.split("://", 1)[1].split("?")[0].partition("/")
    host, page = host.lower(), key(f"{host}/{path}")
    best = None
    for target in {key(t) for t, d, _ in entries if t and d}:
        if target not in (host, page) and not host.endswith("." + target):
            continue
        past = [(d, a or "") for t, d, a in entries if t and d and key(t) == target and d <= at]
        if past and max(past)[1]:
            best = max(best or (0,), (len(target), target, max(past)[1], max(past)[0]))
    return best and best[1:]


def test_equals_checking_every_entry(spark):
    rng = random.Random(2)
    day = lambda: START + timedelta(days=rng.randrange(30))
    entries = [(rng.choice([*HOSTS, "A.example", "example", "a.example/p1", "Other.example/p1/", "xa.example/Path/P2", "b.a.example/Dir//"]), day(), rng.choice(["block", "allow", None])) for _ in range(120)]
    urls = [f"http://{h}/p{i}?q=1" for h in HOSTS for i in range(3)] + ["HTTP://A.Example", None, "", "no url"]
    urls += ["http://other.example/p1/", "http://XA.example/Path/P2", "http://xa.example/path/p2", "http://b.a.example/Dir/?q=1", "http://b.a.example/Dir"]
    captures = [(i, rng.choice(urls), day() if rng.random() < 0.95 else None, "x") for i in range(600)]
    captures += captures[:5]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, spans string")
    listed = spark.createDataFrame([*entries, (None, START, "block"), ("a.example", None, "block")], "target string, listed_at timestamp, action string")
    rows = filter_urls(table, listed).collect()
    assert len(rows) == len(captures)
    for r in rows:
        expected = decide(r.url, r.fetched_at, entries)
        assert (r.list_target, r.list_action, r.listed_from) == (expected or (None, None, None))


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.example", START)], "page_id long, url string, fetched_at timestamp")
    nothing = spark.createDataFrame([], "target string, listed_at timestamp, action string")
    assert [r.list_action for r in filter_urls(captures, nothing).collect()] == [None]
    assert filter_urls(captures.limit(0), nothing).count() == 0


def test_columns_of_captures_may_have_the_names_used_inside(spark):
    captures = spark.sql("SELECT 'http://a.example/x' AS url, timestamp'2026-01-02' AS fetched_at, 1 AS list_url, 2 AS list_time, 3 AS list_action, 4 AS target, 5 AS best")
    entries = spark.sql("SELECT 'a.example' AS target, timestamp'2026-01-01' AS listed_at, 'block' AS action")
    [row] = filter_urls(captures, entries).collect()
    assert row.asDict() == {
        "url": "http://a.example/x", "fetched_at": row.fetched_at, "list_url": 1, "list_time": 2, "target": 4, "best": 5,
        "list_action": "block", "list_target": "a.example", "listed_from": row.listed_from,
    }
