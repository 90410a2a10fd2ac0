"""The monthly ledger: costs against royalties, running balance and payment owed.

Keys are (region, rights holder, title) and the ledger grain is one month. Royalty rows and
cost rows are stacked, summed per key and month, then two windows over each key's months
give the running balance and the payment owed. Aggregating before the windows keeps the
window input at ledger grain, and both windows share one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import month_start, ratio_or_null
from marquee.operators.enrich import typed_rates

LEDGER_KEY = ["region", "rights_holder", "title"]
LEDGER_COLUMNS = [*LEDGER_KEY, "month", "recoupable", "royalty"]


def recoupable_costs(costs: DataFrame) -> DataFrame:
    """Date each cost entry to its month and total its parts.

    ``recoupable`` is null when either part is null. A cost without a date cannot be
    placed in any month; dropping it would overpay, so reading such a row fails, whichever
    columns are asked for.
    """
    dated = F.when(
        F.col("entry_date").isNull(),
        F.raise_error(F.lit("recoup_costs has an entry with a null entry_date")).cast("boolean"),
    ).otherwise(True)
    return costs.where(dated).select(
        month_start("entry_date").cast("date").alias("month"),
        F.col("vendor_identifier").alias("vendor_id"),
        "title",
        "rights_holder",
        "region",
        F.col("encoding_usd").alias("encoding"),
        F.col("media_usd").alias("media"),
        (F.col("encoding_usd") + F.col("media_usd")).alias("recoupable"),
    )


def ledger_entries(accruals: DataFrame, costs: DataFrame) -> DataFrame:
    """Royalty rows and cost rows as one list, so months with only costs still appear."""
    royalties = accruals.select(
        *LEDGER_KEY, "month", F.lit(None).cast("double").alias("recoupable"), "royalty"
    )
    charges = costs.select(
        *LEDGER_KEY, "month", "recoupable", F.lit(None).cast("double").alias("royalty")
    )
    return royalties.unionByName(charges)


def monthly_ledger(entries: DataFrame) -> DataFrame:
    """Costs and royalties summed per key and month; an all-null sum counts as 0."""
    return (
        entries.dropna(subset=[*LEDGER_KEY, "month"])
        .groupBy(*LEDGER_KEY, "month")
        .agg(
            F.coalesce(F.sum("recoupable"), F.lit(0.0)).alias("recoupable"),
            F.coalesce(F.sum("royalty"), F.lit(0.0)).alias("royalty"),
        )
        .withColumn("diff", F.col("recoupable") + F.col("royalty"))
    )


def _by_month() -> Window:
    return Window.partitionBy(*LEDGER_KEY).orderBy("month")


def cumulative_balance(ledger: DataFrame) -> DataFrame:
    """Running sum of ``diff`` over each key's months. It never resets."""
    w = _by_month().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ledger.withColumn("balance", F.sum("diff").over(w))


def payment_owed(balances: DataFrame) -> DataFrame:
    """Change in the positive part of the balance since the key's previous ledger row.

    Negative for a clawback; payments of a key sum to its last positive balance.
    """
    positive = F.greatest(F.col("balance"), F.lit(0.0))
    return balances.withColumn("positive", positive).withColumn(
        "payment_owed",
        F.col("positive") - F.lag("positive", 1, 0.0).over(_by_month()),
    )


def convert_payments(
    ledger: DataFrame, rates: DataFrame, currencies: tuple[str, ...] = ("BRL", "MXN")
) -> DataFrame:
    """Add each currency's rate and the payment owed in it (the Balance report).

    Joined by exact month after the windows: a month missing either rate is dropped, yet
    still moved later balances; a repeated rate row repeats the ledger row. A null or zero
    rate gives a null amount.
    """
    typed = typed_rates(rates)
    out = ledger
    for code in currencies:
        name = code.lower()
        rate = typed.filter(F.col("currency") == code).select("month", F.col("rate").alias(name))
        out = out.join(rate, "month", "inner")
    for code in currencies:
        name = code.lower()
        out = out.withColumn(
            f"payment_owed_{name}", ratio_or_null(F.col("payment_owed"), F.col(name))
        )
    ordered = [*LEDGER_KEY, "month", "recoupable", "royalty", "diff", "balance", "positive",
               "payment_owed"]
    ordered += [c.lower() for c in currencies]
    ordered += [f"payment_owed_{c.lower()}" for c in currencies]
    return out.select(*ordered)
