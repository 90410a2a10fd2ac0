"""Audits: which sales, contracts, rates and costs fall out of the royalty run, and why.

All checks are semi or anti joins against (at most distinct) lookup keys, so every sale
line is reported at most once per occurrence, with no fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.enrich import typed_rates
from marquee.operators.ledger import LEDGER_KEY
from marquee.operators.reports import ACCRUAL_KEY

DROPPED_COLUMNS = [
    "feed",
    "report_file",
    "report_row",
    "vendor_id",
    "sale_date",
    "country_code",
    "currency",
    "month",
]


def sales_without_metadata(clean: DataFrame, titles: DataFrame) -> DataFrame:
    """Vendor id of every cleaned sale whose id is on no contract row (repeats kept)."""
    known = titles.select(F.col("vendor_identifier").alias("vendor_id")).distinct()
    return clean.join(known, "vendor_id", "left_anti").select("vendor_id")


def titles_without_sales(titles: DataFrame, clean: DataFrame) -> DataFrame:
    """Vendor id of every contract row whose id has no cleaned sale (repeats kept)."""
    sold = clean.select("vendor_id").distinct()
    return (
        titles.select(F.col("vendor_identifier").alias("vendor_id"))
        .join(sold, "vendor_id", "left_anti")
    )


def unmapped_country_codes(periods: DataFrame, regions: DataFrame) -> DataFrame:
    """Country codes that no region lists, with the number of sale lines they lose."""
    listed = regions.select("country_code").distinct()
    return (
        periods.join(listed, "country_code", "left_anti")
        .groupBy("country_code")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def missing_tax_rates(contracted: DataFrame, tax: DataFrame) -> DataFrame:
    """Regime and year pairs that contracted sales need but the tax table lacks."""
    listed = tax.select("regime", "year").distinct()
    return (
        contracted.join(listed, ["regime", "year"], "left_anti")
        .groupBy("regime", "year")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def missing_fx_rates(taxed: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency and month pairs that taxed sales need but the rate table lacks.

    A rate row with a null rate still counts as present.
    """
    listed = typed_rates(rates).select("currency", "month").distinct()
    return (
        taxed.join(listed, ["currency", "month"], "left_anti")
        .groupBy("currency", "month")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def dropped_sales(
    periods: DataFrame,
    regions: DataFrame,
    months: DataFrame,
    tax: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """Every dated sale that earns no royalty row, with the first step that lost it.

    Reasons in order: ``no_region``, ``no_contract`` (no contract in force for its vendor,
    month and any region of its country), ``no_tax_rate`` (no matched contract's regime
    has rates for the year) and ``no_fx_rate``. The sales are read once: each check is a
    left join against distinct lookup cells carrying a flag, so no sale is repeated.
    """
    region_of = regions.select("country_code", "region").distinct()
    contract_cells = months.join(region_of, "region").select(
        "vendor_id", "month", "country_code", "regime"
    )
    cell = ["vendor_id", "month", "country_code"]
    covered = contract_cells.select(*cell).distinct().withColumn("_contract", F.lit(True))
    taxed_cells = (
        contract_cells.withColumn("year", F.year("month").cast("int"))
        .join(tax.select("regime", "year").distinct(), ["regime", "year"], "left_semi")
        .select(*cell)
        .distinct()
        .withColumn("_tax", F.lit(True))
    )
    rate_cells = (
        typed_rates(rates).select("currency", "month").distinct().withColumn("_fx", F.lit(True))
    )
    listed = regions.select("country_code").distinct().withColumn("_region", F.lit(True))

    flagged = (
        periods.select(*DROPPED_COLUMNS)
        .join(listed, "country_code", "left")
        .join(covered, cell, "left")
        .join(taxed_cells, cell, "left")
        .join(rate_cells, ["currency", "month"], "left")
    )
    reason = (
        F.when(F.col("_region").isNull(), "no_region")
        .when(F.col("_contract").isNull(), "no_contract")
        .when(F.col("_tax").isNull(), "no_tax_rate")
        .when(F.col("_fx").isNull(), "no_fx_rate")
    )
    return (
        flagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*DROPPED_COLUMNS, "reason")
    )


def invalid_cost_entries(costs: DataFrame) -> DataFrame:
    """Cost entries that fail, vanish from the ledger or recoup nothing, with the reason."""
    key_null = F.lit(False)
    for c in ["vendor_identifier", "title", "rights_holder", "region"]:
        key_null = key_null | F.col(c).isNull()
    enc, media = F.col("encoding_usd"), F.col("media_usd")
    reason = (
        F.when(F.col("entry_date").isNull(), "no_date")
        .when(key_null, "null_key")
        .when(enc.isNull() | media.isNull(), "blank_part")
        .when(enc + media == 0.0, "zero_total")
    )
    return costs.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def accrual_ledger_reconciliation(
    accruals: DataFrame, costs: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Keys where the Accrual report's royalty differs from the monthly ledger's.

    They differ when sales with an unmapped product type or a null key reach the ledger
    but not the report. Both sums come from one aggregate over the priced sales; costs bring
    no royalty and only take part because the ledger fails on an undated one.
    """
    key = [*LEDGER_KEY, "month"]
    reported = F.lit(True)
    for c in ACCRUAL_KEY:
        reported = reported & F.col(c).isNotNull()
    nothing = F.lit(None).cast("double")
    sales = accruals.select(*key, "royalty", F.when(reported, F.col("royalty")).alias("reported"))
    charges = costs.select(*key, nothing.alias("royalty"), nothing.alias("reported"))
    sums = (
        sales.unionByName(charges)
        .dropna(subset=key)
        .groupBy(*key)
        .agg(
            F.sum("reported").alias("accrual_royalty"),
            F.coalesce(F.sum("royalty"), F.lit(0.0)).alias("ledger_royalty"),
        )
    )
    difference = F.col("ledger_royalty") - F.coalesce("accrual_royalty", F.lit(0.0))
    return sums.withColumn("difference", difference).filter(F.abs("difference") > tolerance)


def unreported_payments(
    payments: DataFrame, rates: DataFrame, currencies: tuple[str, ...] = ("BRL", "MXN")
) -> DataFrame:
    """Ledger months that the Balance report leaves out, as a payout currency has no rate row.

    A rate row with a null or zero rate still counts as present.
    """
    listed = (
        typed_rates(rates)
        .filter(F.col("currency").isin(*currencies))
        .groupBy("month")
        .agg(*[F.bool_or(F.col("currency") == c).alias(f"_{c}") for c in currencies])
    )
    missing = {f"missing_{c.lower()}": ~F.coalesce(f"_{c}", F.lit(False)) for c in currencies}
    lacking = F.lit(False)
    for name in missing:
        lacking = lacking | F.col(name)
    return (
        payments.join(listed, "month", "left")
        .select(*LEDGER_KEY, "month", "balance", "payment_owed", *[c.alias(n) for n, c in missing.items()])
        .filter(lacking)
    )
