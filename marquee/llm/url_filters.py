"""Judge captures of web pages by the block lists in force when they were fetched.

Block lists change: an entry is added one day and taken off another. Dated changes become
validity intervals, and every capture meets the entries whose interval holds its fetch time,
for its own host, each parent domain, and each of these with leading parts of the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list_name, pattern, valid_from, valid_to)`` from dated changes to lists.

    ``changes`` has ``list_name, pattern, changed_at, listed``: from ``changed_at`` on the pattern
    is on the list (``listed`` true) or off it. Patterns are hosts (``example.com``, which covers
    its subdomains) or a host with leading path parts (``example.com/ads``); case, a leading dot
    and a trailing slash don't matter. Of changes at one instant the listing one holds. A change
    that states nothing new is merged with the one before; ``valid_to`` is null while an entry is
    still in force. Rows with a null pattern, date or state are ignored.
    """
    cleaned = (
        changes.select(
            F.coalesce("list_name", F.lit("")).alias("list_name"),
            F.regexp_replace(F.lower(F.trim("pattern")), r"^\.+|/+$", "").alias("pattern"),
            "changed_at",
            "listed",
        )
        .where("pattern <> '' and changed_at is not null and listed is not null")
        .groupBy("list_name", "pattern", "changed_at")
        .agg(F.max("listed").alias("listed"))
    )
    history = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    return (
        cleaned.withColumn("was", F.lag("listed", 1, False).over(history))
        .where("listed <> was")
        .withColumn("valid_to", F.lead("changed_at").over(history))
        .where("listed")
        .select("list_name", "pattern", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and trailing dot; empty if it has none."""
    return F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*?)\.?(?::\d*)?(?:[/?#]|\s*$)", 1)


def lookup_keys(url: Column) -> Column:
    """Every pattern that would cover ``url``: host, parent domains, and these with any number of its path parts."""
    host = host_of(url)
    labels = F.split(host, r"\.")
    domains = F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.transform(
            F.sequence(F.lit(1), F.size(labels)),
            lambda start: F.array_join(F.slice(labels, start, F.size(labels)), "."),
        )
    )
    path = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://[^/?#]*/+([^?#]*)", 1)
    parts = F.filter(F.split(path, "/+"), lambda part: part != "")
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.lit("/"), F.array_join(F.slice(parts, 1, n), "/"))),
    )
    return F.array_distinct(
        F.flatten(F.transform(domains, lambda domain: F.transform(prefixes, lambda prefix: F.concat(domain, prefix))))
    )


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (``page_id, url, fetched_at``) with ``blocked`` and the ``lists`` that block it.

    An entry holds from its ``valid_from`` up to, not including, its ``valid_to``. ``lists`` is
    sorted and free of repeats; it is empty, and ``blocked`` false, for a null or hostless URL, a
    null fetch time or a URL on no list. Rows with equal ``url`` and ``fetched_at`` share a verdict.

    Captures are first reduced to distinct pairs of URL and fetch time. The keys of these join the
    intervals on the pattern, so a host with a third of all captures is an ordinary skewed join
    that adaptive execution splits, and lists are merged with partial aggregation.
    """
    intervals = validity_intervals(changes)
    matches = (
        captures.select("url", "fetched_at")
        .where("url is not null and fetched_at is not null")
        .distinct()
        .select("url", "fetched_at", F.explode(lookup_keys(F.col("url"))).alias("pattern"))
        .join(intervals, "pattern")
        .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
        .groupBy(F.col("url").alias("_url"), F.col("fetched_at").alias("_at"))
        .agg(F.sort_array(F.collect_set("list_name")).alias("_lists"))
    )
    kept = captures.drop("blocked", "lists")
    return (
        kept.join(matches, (F.col("url") == F.col("_url")) & (F.col("fetched_at") == F.col("_at")), "left")
        .withColumn("blocked", F.col("_lists").isNotNull())
        .withColumn("lists", F.coalesce("_lists", F.array().cast("array<string>")))
        .drop("_url", "_at", "_lists")
    )
