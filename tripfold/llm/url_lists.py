"""Evaluates captured URLs against dated lists, with the entries that were active when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.session import broadcast_if_small, materialize

_HOST = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^:/?#\s]+)"
_PATH = r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(/[^?#]*)"


def target_key(target: Column) -> Column:
    """A domain, or a page as host and path, in one spelling: the host in lower case, no slashes or white space at the end."""
    target = F.rtrim(target, F.lit("/ \t\r\n"))
    host = F.substring_index(target, "/", 1)
    return F.concat(F.lower(host), F.substr(target, F.length(host) + 1))


def url_keys(url: Column) -> Column:
    """What list entries can name of a URL: its page (host and path), its host, and the domains above the host."""
    host = F.rtrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    page = target_key(F.concat(host, F.regexp_extract(url, _PATH, 1)))
    return F.when(host != "", F.array_distinct(F.concat(F.array(page), domains)))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Per target its intervals: from, until (null: still active) and action, in order of time.

    An entry holds from its date until the target's next one. An entry without
    action ends the one before it. Of entries with the same target and date the
    greatest action counts. Entries without target or date are left out.
    """
    dated = entries.where("target IS NOT NULL AND listed_at IS NOT NULL").groupBy(target_key(F.col("target")).alias("target"), "listed_at").agg(F.max("action").alias("action"))
    until = F.lead("listed_at").over(Window.partitionBy("target").orderBy("listed_at"))
    spans = dated.select("target", F.struct(F.col("listed_at").alias("from"), until.alias("until"), "action").alias("span")).where("span.action IS NOT NULL")
    return spans.groupBy("target").agg(F.array_sort(F.collect_list("span")).alias("spans"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """The rows of ``captures`` with list_action, list_target and listed_from of the entry that decides.

    ``captures`` has url and fetched_at; ``entries`` has target (a domain, or a
    page as host and path), listed_at and action. The longest target that was active
    at fetched_at decides. Rows without such an entry, without URL or without time
    have nulls. Columns of ``captures`` with these three names are replaced. Each URL
    and time is looked up once, whatever the number of its rows.
    """
    spans = materialize(validity_intervals(entries), "list-intervals")
    looked_up = captures.select("url", "fetched_at").where("url IS NOT NULL AND fetched_at IS NOT NULL").distinct()
    looked_up = looked_up.select("url", "fetched_at", F.explode(url_keys(F.col("url"))).alias("target"))
    active = lambda s: (s["from"] <= F.col("fetched_at")) & (s["until"].isNull() | (F.col("fetched_at") < s["until"]))
    found = looked_up.join(broadcast_if_small(spans, 256), "target").withColumn("span", F.get(F.filter("spans", active), F.lit(0))).where("span IS NOT NULL")
    best = F.max(F.struct(F.length("target").alias("size"), F.col("target"), F.col("span")))
    decided = found.groupBy(F.col("url").alias("list_url"), F.col("fetched_at").alias("list_time")).agg(best.alias("best"))
    decided = decided.select("list_url", "list_time", F.col("best.span.action").alias("list_action"), F.col("best.target").alias("list_target"), F.col("best.span.from").alias("listed_from"))
    captures = captures.drop("list_action", "list_target", "listed_from")
    rows = captures.select(F.struct("*").alias("capture"))  # so that no column of captures can clash
    rows = rows.join(decided, (F.col("capture.url") == F.col("list_url")) & (F.col("capture.fetched_at") == F.col("list_time")), "left")
    return rows.select("capture.*", "list_action", "list_target", "listed_from")
