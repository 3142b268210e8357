"""Filtering web captures by the URL lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlens.llm.scratch import ROW


def listed_captures(captures: DataFrame, entries: DataFrame, id_col: str, url_col: str, time_col: str) -> DataFrame:
    """Which list entries were in force for each capture at the time it was fetched.

    ``entries`` holds changes of the lists: ``pattern`` (a host, which also
    stands for the hosts below it, or a host with the first segments of a
    path), ``category``, ``listed`` (true: added, false: taken off) and
    ``changed_at``. Each change holds until the next one of the same pattern
    and category. Of changes at the same moment an addition wins. The periods
    are cut by month, so a capture meets only entries of its own month.

    Returns one row per distinct id, URL and time: ``id``, ``url``,
    ``fetched_at``, ``blocked`` and ``categories`` (sorted). A capture without
    a readable host or without a time is not blocked. Changes that lack a
    pattern, a category or a time are left out. Without captures there are no
    rows, and without changes nothing is blocked.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).cast("timestamp").alias("fetched_at"))
    rows = rows.distinct().withColumn(ROW, F.struct("id", "url", "fetched_at"))
    deepest = entries.agg(F.max(F.size(F.split(_bare("pattern"), "/")) - 1)).first()[0]
    keys = rows.select(ROW, F.explode(url_keys(F.col("url"), max(deepest or 0, 0))).alias("pattern"), "fetched_at", _month("fetched_at").alias("month"))
    periods = list_periods(entries)
    until = F.coalesce("until", F.lit("9999-01-01").cast("timestamp"))
    newest = captures.agg(F.max(F.col(time_col).cast("timestamp"))).first()[0]
    # Without any capture time, no period needs to last.
    last = F.greatest(F.col("since"), F.least(until, F.lit(newest).cast("timestamp"))) if newest else F.col("since")
    by_month = periods.withColumn("month", F.explode(F.sequence(_month("since"), _month(last))))
    in_force = (keys.fetched_at >= by_month.since) & (by_month.until.isNull() | (keys.fetched_at < by_month.until))
    same = (keys.pattern == by_month.pattern) & (keys.month == by_month.month)
    hits = keys.join(by_month, same & in_force).groupBy(ROW).agg(F.sort_array(F.collect_set("category")).alias("categories"))
    found = rows.join(hits, ROW, "left")
    categories = F.coalesce("categories", F.array().cast("array<string>")).alias("categories")
    return found.select("id", "url", "fetched_at", F.col("categories").isNotNull().alias("blocked"), categories)


def list_periods(entries: DataFrame) -> DataFrame:
    """``pattern, category, since, until``: when entries were in force; ``until`` is null for those that still are."""
    changes = entries.select(_bare("pattern").alias("pattern"), "category", "listed", F.col("changed_at").cast("timestamp").alias("since"))
    changes = changes.dropna(subset=["pattern", "category", "since"])
    changes = changes.groupBy("pattern", "category", "since").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    after = F.lead("since").over(Window.partitionBy("pattern", "category").orderBy("since"))
    return changes.withColumn("until", after).filter("listed").drop("listed")


def url_keys(url: Column, deepest: int) -> Column:
    """All patterns that cover a URL: its host, the hosts above it, and its host with the first path segments, up to ``deepest``."""
    bare = F.regexp_replace(_bare(url), r"[?#].*$", "")
    host = F.regexp_extract(bare, r"^([^/:]+)", 1)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.filter(F.split(F.regexp_extract(bare, r"^[^/]+/(.*)$", 1), "/"), lambda x: x != "")
    depth = F.least(F.size(path), F.lit(deepest))
    steps = F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>"))
    paths = F.transform(steps, lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, F.lit(1), i), "/")))
    return F.when(host != "", F.array_distinct(F.concat(hosts, paths)))


def _bare(url: Column | str) -> Column:
    """Without scheme, user and port, the host in lower case, without a slash at the end."""
    rest = F.regexp_replace(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//", "")
    rest = F.regexp_replace(rest, r"^[^/?#@]*@", "")
    host = F.regexp_extract(rest, r"^[^/:?#]*", 0)
    after = F.regexp_replace(F.substr(rest, F.length(host) + 1), r"^:\d*", "")
    return F.regexp_replace(F.concat(F.lower(host), after), "/+$", "")


def _month(time: Column | str) -> Column:
    return (F.year(time) * 12 + F.month(time)).cast("int")
