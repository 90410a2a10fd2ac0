"""Licence contracts: months in force and checks of contract data.

A contract key is (vendor id, region, rights holder, title, regime, commission). All dates
of a key's rows are pooled, so reversed dates still work and two rows of one key merge into
one span that covers any gap between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import month_start

CONTRACT_KEY = ["vendor_id", "region", "rights_holder", "title", "regime", "commission"]


def contract_terms(titles: DataFrame) -> DataFrame:
    """One row per contract key with its first (``lo``) and last (``hi``) month in force.

    Rows with a null in any key column are ignored; a key with no date at all yields
    nothing, and a single dated row gives a one-month span.
    """
    keyed = titles.select(
        F.col("vendor_identifier").alias("vendor_id"),
        "region",
        "rights_holder",
        "title",
        "regime",
        "commission",
        "fiscal_start",
        "end_date",
    ).dropna(subset=CONTRACT_KEY)
    return (
        keyed.groupBy(*CONTRACT_KEY)
        .agg(
            month_start(F.min(F.least("fiscal_start", "end_date"))).alias("lo"),
            month_start(F.max(F.greatest("fiscal_start", "end_date"))).alias("hi"),
        )
        .filter(F.col("lo").isNotNull())
    )


def expand_terms(terms: DataFrame) -> DataFrame:
    """One row per contract key and month from ``lo`` to ``hi`` inclusive."""
    return terms.select(
        *CONTRACT_KEY,
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )


def contract_months(titles: DataFrame) -> DataFrame:
    """One row per contract key and month in force (see ``contract_terms``)."""
    return expand_terms(contract_terms(titles))


def contract_spans(months: DataFrame) -> DataFrame:
    """First and last month in force of every contract key and the number of months."""
    return months.groupBy(*CONTRACT_KEY).agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
    )


def contract_overlaps(months: DataFrame) -> DataFrame:
    """Vendor, region and month cells in force under more than one contract key.

    Each of those contracts earns the full sale, so these cells pay out more than once.
    ``contract_months`` holds each key and month once, so counting rows counts keys.
    """
    return (
        months.groupBy("vendor_id", "region", "month")
        .agg(F.count(F.lit(1)).alias("contracts"))
        .filter(F.col("contracts") > 1)
    )


def contract_quarantine(titles: DataFrame) -> DataFrame:
    """Contract rows that are ignored or read in a special way, with the first reason."""
    key_null = F.lit(False)
    for c in ["vendor_identifier", "region", "rights_holder", "title", "regime", "commission"]:
        key_null = key_null | F.col(c).isNull()
    start, end = F.col("fiscal_start"), F.col("end_date")
    reason = (
        F.when(key_null, "null_key")
        .when(start.isNull() & end.isNull(), "no_dates")
        .when(end < start, "reversed")
        .when(start.isNull() | end.isNull(), "open_end")
    )
    return titles.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def vendor_title_conflicts(titles: DataFrame) -> DataFrame:
    """Vendor ids whose contract rows name more than one distinct title."""
    return (
        titles.filter(F.col("title").isNotNull())
        .groupBy(F.col("vendor_identifier").alias("vendor_id"))
        .agg(F.countDistinct("title").alias("titles"))
        .filter(F.col("titles") > 1)
    )
