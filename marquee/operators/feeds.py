"""Conforming, stacking and cleaning the storefront sales feeds.

Every feed is mapped onto the common sales columns (``marquee.schemas.SALES``) and the feeds
are stacked as a bag: identical lines are legitimate sales and are never deduplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import month_start, report_month, timestamp_ntz
from marquee.schemas import SALE_COLUMNS

# Sales dated before this instant are history that is no longer accounted.
DEFAULT_SINCE = dt.datetime(2013, 1, 1)

# Lines that one task compares when looking for repeated ones.
LINES_PER_TASK = 1_000_000

# Google transaction types and the product types they stand for; other codes map to null.
GOOGLE_PRODUCT_TYPES = {"VOD": "D", "EST": "M"}


def normalize_apple(raw: DataFrame) -> DataFrame:
    """Apple feed to the common sales columns; values are carried unchanged."""
    return raw.select(
        F.col("vendor_identifier").alias("vendor_id"),
        F.col("units").cast("double").alias("units"),
        F.col("customer_price").cast("double").alias("customer_price"),
        F.col("royalty_price").cast("double").alias("royalty_price"),
        F.col("download_date").cast("timestamp_ntz").alias("sale_date"),
        F.col("customer_currency").alias("currency"),
        F.col("country_code"),
        F.col("product_type_identifier").alias("product_type"),
        F.col("asset_content_flavor").alias("flavor"),
        F.col("provider"),
        F.col("report_file"),
        F.col("report_row").cast("bigint").alias("report_row"),
    )


def normalize_cable(raw: DataFrame) -> DataFrame:
    """Cable operators' feed: same mapping as Apple; a date becomes midnight of that day."""
    return normalize_apple(raw)


def normalize_google(raw: DataFrame) -> DataFrame:
    """Google feed: one unit per line, prices already in USD, transaction types recoded."""
    product_type = F.lit(None).cast("string")
    for code, mapped in reversed(list(GOOGLE_PRODUCT_TYPES.items())):
        product_type = F.when(F.col("transaction_type") == code, F.lit(mapped)).otherwise(
            product_type
        )
    return raw.select(
        F.col("vendor_upc").cast("string").alias("vendor_id"),
        F.lit(1.0).alias("units"),
        F.col("retail_price_usd").cast("double").alias("customer_price"),
        F.col("final_partner_earnings_usd").cast("double").alias("royalty_price"),
        F.col("transaction_date").cast("timestamp_ntz").alias("sale_date"),
        F.lit("USD").alias("currency"),
        F.col("country").alias("country_code"),
        product_type.alias("product_type"),
        F.col("resolution").alias("flavor"),
        F.col("purchase_location").alias("provider"),
        F.col("report_file"),
        F.col("report_row").cast("bigint").alias("report_row"),
    )


def union_feeds(**feeds: DataFrame) -> DataFrame:
    """Stack conformed feeds by column name, tagging each line with its feed name.

    A bag union: repeated lines all survive.
    """
    tagged = [df.select(F.lit(name).alias("feed"), *SALE_COLUMNS) for name, df in feeds.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out


def ingest_sales(apple: DataFrame, cable: DataFrame, google: DataFrame) -> DataFrame:
    """The common sales table from the three raw feeds."""
    return union_feeds(
        apple=normalize_apple(apple),
        cable=normalize_cable(cable),
        google=normalize_google(google),
    )


def clean_sales(sales: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Drop zero-royalty lines and lines dated before ``since`` (or undated).

    A null royalty price is not zero, so such lines are kept; negative prices and refunds
    are kept too.
    """
    keep = (F.col("royalty_price").isNull() | (F.col("royalty_price") != 0.0)) & (
        F.col("sale_date") >= timestamp_ntz(since)
    )
    return sales.filter(keep)


def with_period(sales: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Add ``month`` (first day of the sale's calendar month) and its ``year``."""
    return sales.withColumn("month", month_start(date_col)).withColumn(
        "year", F.year("month").cast("int")
    )


def distinct_providers(sales: DataFrame) -> DataFrame:
    """Every provider name as written, including a null one if present."""
    return sales.select("provider").distinct()


def repeated_sale_lines(sales: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Report lines delivered more than once within a feed, with their number of copies.

    Almost every line is a group of its own, so the lines are dealt over as many tasks as keep a task's groups
    small, however many lines there are.
    """
    key = ["feed", "report_file", "report_row"]
    lines = sales.select(*key)
    tasks = 1 + lines.count() // lines_per_task
    return (
        lines.repartition(tasks, *key)
        .groupBy(*key)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def late_arrivals(sales: DataFrame) -> DataFrame:
    """Lines delivered in a report of a later month than their sale, counted per month pair."""
    dated = sales.filter(F.col("sale_date").isNotNull()).select(
        "feed",
        report_month(F.col("report_file")).alias("report_month"),
        month_start("sale_date").alias("sale_month"),
        "units",
    )
    return (
        dated.filter(F.col("sale_month") < F.col("report_month"))
        .groupBy("feed", "report_month", "sale_month")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("units").alias("units"))
    )


def feed_monthly_volume(periods: DataFrame) -> DataFrame:
    """Lines, units and amounts in the sale currency per feed, month and currency."""
    return periods.groupBy("feed", "month", "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("units").alias("units"),
        F.sum(F.col("customer_price") * F.col("units")).alias("customer_amount"),
        F.sum(F.col("royalty_price") * F.col("units")).alias("royalty_amount"),
    )


def approx_distinct_vendors(periods: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vendor ids per feed and month.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well inside a 5%
    error bound while the sketch stays a few kilobytes per group.
    """
    return periods.groupBy("feed", "month").agg(
        F.approx_count_distinct("vendor_id", rsd=rsd).cast("double").alias("vendors")
    )


def approx_price_quantiles(periods: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of customer price per provider and currency.

    The quantile sketch keeps rank error below ``1 / accuracy`` of each group's size.
    """
    priced = periods.filter(F.col("customer_price").isNotNull())
    return priced.groupBy("provider", "currency").agg(
        F.count(F.lit(1)).alias("prices"),
        F.percentile_approx("customer_price", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "provider",
        "currency",
        "prices",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
    )


def monthly_title_sketches(periods: DataFrame, log_registers: int = 15) -> DataFrame:
    """One small summary per month of the titles that sold in it; summaries of several months can be merged.

    The standard error is about ``1 / sqrt(2 ** log_registers)``, 0.6% by default.
    """
    return periods.groupBy("month").agg(F.hll_sketch_agg("vendor_id", log_registers).alias("sketch"))


def distinct_titles_by_span(sketches: DataFrame) -> DataFrame:
    """How many different titles sold in every span of months, from ``monthly_title_sketches`` alone.

    A span is merged from the one that ends a month earlier, so the work is one merge per span.
    """
    starts = sketches.select(F.col("month").alias("first_month"))
    spans = starts.join(sketches, F.col("first_month") <= F.col("month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    titles = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).cast("double")
    return spans.select("first_month", F.col("month").alias("last_month"), titles.alias("titles"))
