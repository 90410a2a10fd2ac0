"""Pricing each sale: region, contract, tax rates, exchange rate and the royalty split.

The lookups are equi-joined in a fixed order (region supplies the contract key, the
contract supplies the tax regime). All joins are inner: a sale with no match is dropped,
and a lookup key listed twice repeats the sale. ``marquee.operators.audits`` reports what
each step drops.

All lookups and the contracts are left to the planner, which broadcasts a side only when its estimated size is under ``autoBroadcastJoinThreshold``
(and adaptive execution re-checks with measured sizes); otherwise the join shuffles and
adaptive execution splits skewed keys such as a hit title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import month_start

# Storefront providers taxed at the domestic rate and at the offshore rate. Matching is
# exact: any other spelling is untaxed and so earns no royalty.
DOMESTIC_PROVIDERS = ("NET NOW", "GVT")
OFFSHORE_PROVIDERS = ("APPLE", "Google Play", "YouTube")


def typed_rates(rates: DataFrame) -> DataFrame:
    """Exchange rates as (month, currency, rate), each date kept exactly as entered.

    A rate dated mid-month is not moved to the first, so it never matches a sale month.
    """
    return rates.select(
        F.col("month").cast("date").alias("month"),
        F.col("customer_currency").alias("currency"),
        F.col("exchange_rate").cast("double").alias("rate"),
    )


def attach_region(periods: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the sales region by exact country code; a code under two regions gives two rows."""
    lookup = regions.select("country_code", "region")
    return periods.join(lookup, "country_code", "inner").select(*periods.columns, "region")


def attach_contract(located: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each sale to every contract in force for its vendor id, region and month.

    ``terms`` holds one row per contract key with its first and last month
    (``contracts.contract_terms``), matched on vendor and region with a month range. The planner
    broadcasts the contracts only while their size allows; beyond that the join shuffles, and
    adaptive execution splits a hit title's sales over many tasks.
    """
    s, c = located.alias("s"), terms.alias("c")
    cond = (
        (F.col("s.vendor_id") == F.col("c.vendor_id"))
        & (F.col("s.region") == F.col("c.region"))
        & F.col("s.month").between(F.col("c.lo"), F.col("c.hi"))
    )
    return s.join(c, cond, "inner").select(
        *[F.col(f"s.{name}") for name in located.columns],
        *[F.col(f"c.{name}") for name in ("title", "rights_holder", "regime", "commission")],
    )


def attach_tax_rates(contracted: DataFrame, tax: DataFrame) -> DataFrame:
    """Add the domestic and offshore tax rates of the contract's regime for the sale's year."""
    lookup = tax.select("regime", "year", "brasil", "offshore")
    return contracted.join(lookup, ["regime", "year"], "inner").select(
        *contracted.columns, "brasil", "offshore"
    )


def attach_fx(taxed: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the exchange rate for the sale's currency and exact month (not as-of)."""
    lookup = typed_rates(rates)
    return taxed.join(lookup, ["currency", "month"], "inner").select(*taxed.columns, "rate")


def rate_spans(rates: DataFrame) -> DataFrame:
    """For each currency the rate that holds from month to month until a newer one is known.

    A month's rate is its latest dated one, ties to the larger. It holds from that month (``since``) to the
    month before the next known rate (``until``, null for the newest), so spans of a currency never overlap.
    """
    known = typed_rates(rates).where("rate is not null").withColumn("since", month_start("month"))
    monthly = known.groupBy("currency", "since").agg(F.max(F.struct(F.col("month").alias("rate_date"), "rate")).alias("latest"))
    following = F.lead("since").over(Window.partitionBy("currency").orderBy("since"))
    return monthly.select("currency", "since", F.add_months(following, -1).alias("until"), "latest.*")


def attach_latest_fx(taxed: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest exchange rate known by the end of the sale's month, and how old it is.

    Unlike ``attach_fx``, no sale is lost or repeated. ``rate``, ``rate_date`` and ``rate_age_months`` are null if the
    currency has no rate by then.
    """
    s, r = taxed.alias("s"), rate_spans(rates).alias("r")
    holds = (F.col("s.currency") == F.col("r.currency")) & (F.col("s.month") >= F.col("r.since"))
    holds &= F.col("r.until").isNull() | (F.col("s.month") <= F.col("r.until"))
    age = F.months_between(F.col("s.month"), F.col("r.since")).cast("int")
    return s.join(r, holds, "left").select("s.*", "r.rate", "r.rate_date", age.alias("rate_age_months"))


def accrue_revenue(enriched: DataFrame) -> DataFrame:
    """Gross and net revenue in USD; null when any factor is null."""
    return enriched.withColumn(
        "customer_gross", F.col("customer_price") * F.col("units") * F.col("rate")
    ).withColumn("net_revenue", F.col("royalty_price") * F.col("units") * F.col("rate"))


def apply_tax(
    accrued: DataFrame,
    domestic: tuple[str, ...] = DOMESTIC_PROVIDERS,
    offshore: tuple[str, ...] = OFFSHORE_PROVIDERS,
) -> DataFrame:
    """Tax at the domestic or offshore rate by provider; null for unlisted providers."""
    provider = F.col("provider")
    tax = F.when(provider.isin(*offshore), F.col("net_revenue") * F.col("offshore")).otherwise(
        F.when(provider.isin(*domestic), F.col("net_revenue") * F.col("brasil"))
    )
    return accrued.withColumn("tax", tax)


def split_royalty(taxed: DataFrame) -> DataFrame:
    """Split taxed revenue into the distributor's fee and the rights holder's royalty."""
    after_tax = F.col("net_revenue") - F.col("tax")
    return (
        taxed.withColumn("after_tax", after_tax)
        .withColumn("fee", F.col("after_tax") * F.col("commission"))
        .withColumn("royalty", F.col("after_tax") - F.col("fee"))
    )
