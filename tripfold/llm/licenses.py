"""License signatures in whole texts, with DataFrame functions only.

``license_rules.txt`` lists signatures in order of priority. Each begins with a
plain word; only places with such a word are looked at, and only with the rules
of that word. Of two matches, one inside the other, that of the earlier rule stays,
unless it was dropped for a third.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Words of the longest signature.
LONGEST = 32


def read_rules() -> list[tuple[str, float, str, str]]:
    """Label, strength, first word and pattern of each rule, in order."""
    lines = Path(__file__).with_name("license_rules.txt").read_text(encoding="utf-8").splitlines()
    rules = [[x.strip() for x in line.split("|", 3)] for line in lines if line and line[0] != "#"]
    return [(label, float(strength), word, rf"^{word} (?:{rest})(?= |$)") for label, strength, word, rest in rules]


def _rule_table(rules: list[tuple[str, float, str, str]]) -> Column:
    names = ("label", "strength", "word", "pattern")
    return F.array(*[F.struct(F.lit(i).alias("place"), *[F.lit(x).alias(n) for n, x in zip(names, rule)]) for i, rule in enumerate(rules)])


def _starts(words: Column, first: set[str]) -> Column:
    """Positions of the words in ``first``, each with the text from there, as long as the longest signature."""
    at = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*sorted(first)), i)))
    return F.transform(at, lambda i: F.struct(i.cast("long").alias("start"), F.get(words, i).alias("word"), F.array_join(F.slice(words, i + 1, LONGEST), " ").alias("ahead")))


def _matches(starts: Column, rules: Column) -> Column:
    """For each start with a match, all matches there, each with the word after it."""

    def match(s: Column) -> Column:
        def sized(r: Column) -> Column:
            spaces = F.regexp_count(F.regexp_substr(s["ahead"], r["pattern"]), F.lit(" "))
            return F.struct(r["place"].alias("place"), s["start"].alias("start"), (s["start"] + spaces + 1).alias("end"), r["label"].alias("label"), r["strength"].alias("strength"))

        return F.transform(F.filter(rules, lambda r: (r["word"] == s["word"]) & F.regexp_like(s["ahead"], r["pattern"])), sized)

    return F.filter(F.transform(starts, match), lambda found: F.size(found) > 0)


def _breaks(matches: Column) -> Column:
    """Places in ``matches`` that no earlier match reaches. Matches on both sides of one can't overlap.

    Starts differ, so a match that reaches here is at most ``LONGEST`` places away.
    """

    def free(here: Column, i: Column) -> Column:
        before = F.slice(matches, F.greatest(i + 1 - LONGEST, F.lit(1)), F.least(i, F.lit(LONGEST)))
        return ~F.exists(before, lambda m: F.array_max(m["end"]) > F.get(here, F.lit(0))["start"])

    return F.array_compact(F.transform(matches, lambda here, i: F.when(free(here, i), i)))


def _unsuppressed(matches: Column, breaks: Column) -> Column:
    """Matches that lie neither inside nor around a kept one of an earlier rule.

    Between two breaks, matches are taken in order of priority, so that a match
    which was itself suppressed suppresses no other.
    """
    inside = lambda a, b: (a["start"] >= b["start"]) & (a["end"] <= b["end"])

    def take(kept: Column, m: Column) -> Column:
        beaten = F.exists(kept, lambda k: (k["place"] < m["place"]) & (inside(m, k) | inside(k, m)))
        return F.when(beaten, kept).otherwise(F.concat(kept, F.array(m)))

    def resolve(at: Column, i: Column) -> Column:
        run = F.flatten(F.slice(matches, at + 1, F.coalesce(F.get(breaks, i + 1), F.size(matches)) - at))
        return F.aggregate(F.sort_array(run), F.slice(run, 1, 0), take)

    return F.flatten(F.transform(breaks, resolve))


def scan_licenses(docs: DataFrame, rules: list[tuple[str, float, str, str]] | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, its words and the license signatures in its text.

    n_words counts all words; n_base, first_word and last_word tell how often and
    where the phrases of ``BASE`` stand (places count words from 0; null if there
    is none); base_labels and labels are sorted, distinct and joined by commas;
    score is the strength of the clearest signature. A null text counts as empty
    and has no labels and score 0. Columns other than doc_id and text are not read.
    ``rules`` are those of ``read_rules`` unless given; they come in order of priority.
    """
    rules = rules or read_rules()
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), BETWEEN_WORDS), "")
    found = docs.select("doc_id", words.alias("words"))
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), _starts(F.col("words"), {r[2] for r in rules} | {p.split()[0] for p in BASE}).alias("starts"))
    phrases = F.array(*[F.struct(F.lit(p + " ").alias("phrase"), F.lit(label).alias("label")) for p, label in BASE.items()])
    base = F.flatten(F.transform("starts", lambda s: F.transform(F.filter(phrases, lambda p: F.startswith(F.concat(s["ahead"], F.lit(" ")), p["phrase"])), lambda p: F.struct(s["start"].alias("start"), p["label"].alias("label")))))
    found = found.select("doc_id", "n_words", base.alias("base"), _matches(F.col("starts"), _rule_table(rules)).alias("matches"))
    found = found.withColumn("breaks", _breaks(F.col("matches")))
    found = found.select("doc_id", "n_words", "base", _unsuppressed(F.col("matches"), F.col("breaks")).alias("kept"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"), joined(F.concat("base.label", "kept.label")).alias("labels"),
        F.coalesce(F.array_max("kept.strength"), F.lit(0.0)).alias("score"), F.col("kept").alias("signatures"),
    )
