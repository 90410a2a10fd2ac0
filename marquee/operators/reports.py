"""Reports over priced sales and the ledger.

Each report is one grouped aggregate (partial aggregation on the map side, so a hot title
never reaches a single reducer unaggregated), at most followed by a window over the small
aggregated result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import report_month
from marquee.operators.contracts import CONTRACT_KEY
from marquee.operators.ledger import LEDGER_KEY

ACCRUAL_KEY = [
    "month",
    "vendor_id",
    "provider",
    "country_code",
    "title",
    "region",
    "rights_holder",
    "product_type",
    "flavor",
]
ACCRUAL_AMOUNTS = ["units", "customer_gross", "net_revenue", "tax", "after_tax", "fee", "royalty"]


def accrual_report(accruals: DataFrame) -> DataFrame:
    """Units and amounts summed per accrual key; rows with a null key are left out.

    Rates and commission are not summed: only quantities and money are additive.
    """
    return (
        accruals.dropna(subset=ACCRUAL_KEY)
        .groupBy(*ACCRUAL_KEY)
        .agg(*[F.sum(c).alias(c) for c in ACCRUAL_AMOUNTS])
    )


def accrual_subtotals(accruals: DataFrame) -> DataFrame:
    """Lines, units, net revenue and royalty at every reporting level.

    Levels run from the grand total over region and rights holder down to titles, each with and without
    months and product types. ``level`` names a row's columns, so a missing product type is told from a
    subtotal. Sales are summed to the finest level first, so the levels multiply only those sums.
    """
    keys = ["region", "rights_holder", "title", "month", "product_type"]
    amounts = ["units", "net_revenue", "royalty"]
    finest = accruals.groupBy(*keys).agg(F.count("*").alias("lines"), *[F.sum(c).alias(c) for c in amounts])
    levels = [keys[:depth] + by_month + by_type for depth in range(4) for by_month in ([], ["month"]) for by_type in ([], ["product_type"])]
    names = [F.when(F.grouping(c) == 0, c) for c in keys]
    return (
        finest.groupingSets([[F.col(c) for c in level] for level in levels], *keys)
        .agg(F.concat_ws(",", *names).alias("level"), *[F.sum(c).alias(c) for c in ("lines", *amounts)])
        .select("level", *keys, "lines", *amounts)
    )


def recoupable_report(costs: DataFrame) -> DataFrame:
    """Cost entries summed per month, title and rights holder across regions.

    Entries totalling exactly zero are dropped; an entry with a blank part (null total) is
    kept, so its other part still shows.
    """
    keep = F.col("recoupable").isNull() | (F.col("recoupable") != 0.0)
    return (
        costs.filter(keep)
        .dropna(subset=["month", "title", "rights_holder"])
        .groupBy("month", "title", "rights_holder")
        .agg(
            F.sum("encoding").alias("encoding"),
            F.sum("media").alias("media"),
            F.sum("recoupable").alias("recoupable"),
        )
    )


def title_running_totals(accruals: DataFrame) -> DataFrame:
    """Monthly units and net revenue per title with running totals over its months."""
    monthly = accruals.groupBy("title", "month").agg(
        F.sum("units").alias("units"), F.sum("net_revenue").alias("net_revenue")
    )
    w = Window.partitionBy("title").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("unit_balance", F.sum("units").over(w)).withColumn(
        "revenue_balance", F.sum("net_revenue").over(w)
    )


def holder_monthly_statement(payments: DataFrame) -> DataFrame:
    """Royalty, costs and payment owed per rights holder and month, across titles and regions.

    Ledger rows are unique per (region, holder, title, month), so counting rows counts the
    holder's (region, title) pairs of that month.
    """
    return payments.groupBy("rights_holder", "month").agg(
        F.sum("royalty").alias("royalty"),
        F.sum("recoupable").alias("recoupable"),
        F.sum("payment_owed").alias("payment_owed"),
        F.count(F.lit(1)).alias("titles"),
    )


def holder_changes(payments: DataFrame) -> DataFrame:
    """What each month adds to a rights holder's titles, money owed and costs left to recoup."""
    of_title = Window.partitionBy(*LEDGER_KEY).orderBy("month")
    below = F.least(F.col("balance"), F.lit(0.0))
    moved = payments.withColumn("below", below).select(
        "rights_holder",
        "month",
        "payment_owed",
        (F.col("below") - F.lag("below", 1, 0.0).over(of_title)).alias("unrecouped"),
        F.when(F.lag("month").over(of_title).isNull(), 1).otherwise(0).alias("titles"),
    )
    return moved.groupBy("rights_holder", "month").agg(
        F.sum("titles").alias("titles"),
        F.sum("payment_owed").alias("owed_to_date"),
        F.sum("unrecouped").alias("unrecouped"),
    )


def month_end_balances(changes: DataFrame) -> DataFrame:
    """Running totals of ``holder_changes`` at every month end up to the latest month of all.

    A quiet month repeats the position before it. ``changes`` is read twice, so pass a stored table.
    """
    last = F.lit(changes.agg(F.max("month")).first()[0]).cast("date")
    months = Window.partitionBy("rights_holder").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.add_months(F.lead("month").over(months), -1), last)
    totals = [F.sum(c).over(so_far).alias(c) for c in ("titles", "owed_to_date", "unrecouped")]
    return changes.select("rights_holder", "month", until.alias("until"), *totals).select(
        "rights_holder",
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"),
        "titles",
        "owed_to_date",
        "unrecouped",
    )


def title_month_ends(payments: DataFrame) -> DataFrame:
    """Each title's position at every month end up to the latest month of all, quiet months included.

    Balance and money owed carry on through quiet months. ``royalty_12m`` is the royalty of the month and the
    eleven before it. ``payments`` is read twice, so pass a stored table.
    """
    last = F.lit(payments.agg(F.max("month")).first()[0]).cast("date")
    of_title = Window.partitionBy(*LEDGER_KEY).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(of_title), -1), last)
    calendar = payments.withColumn("until", until).select(
        *LEDGER_KEY,
        F.posexplode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("quiet", "month"),
        "balance",
        F.col("positive").alias("owed_to_date"),
        "payment_owed",
        "royalty",
    )
    own = [F.when(F.col("quiet") == 0, F.col(c)).otherwise(0.0).alias(c) for c in ("payment_owed", "royalty")]
    number = F.year("month") * 12 + F.month("month")
    last_year = Window.partitionBy(*LEDGER_KEY).orderBy(number).rangeBetween(-11, 0)
    return (
        calendar.select(*LEDGER_KEY, "month", "balance", "owed_to_date", *own)
        .withColumn("royalty_12m", F.sum("royalty").over(last_year))
        .drop("royalty")
    )


def report_changes(old: DataFrame, new: DataFrame, key: list[str], tolerance: float = 1e-6) -> DataFrame:
    """Rows to take out of report ``old`` and to add to it, so that it becomes ``new``.

    Rows are the same if their ``key`` is equal, nulls included, and no other column differs by more than
    ``tolerance``. Within one report, rows of one key are copies. ``copies`` tells how many of a row to take out
    (``change`` is 'removed') or add ('added'). Both reports meet in one aggregate over ``key``.
    """
    amounts = [c for c in new.columns if c not in key]

    def side(report: DataFrame, name: str) -> DataFrame:
        return report.select(*key, F.lit(name).alias("side"), F.struct(*amounts).alias("row"))

    def of(name: str) -> Column:
        return F.when(F.col("side") == name, F.col("row"))

    both = side(old, "removed").unionByName(side(new, "added")).groupBy(*key).agg(
        *[F.count(of(name)).alias(f"{name}_rows") for name in ("removed", "added")],
        *[F.max(of(name)).alias(name) for name in ("removed", "added")],
    )
    same = F.lit(True)
    for c in amounts:
        before, after = F.col(f"removed.{c}"), F.col(f"added.{c}")
        same &= F.coalesce(F.abs(after - before) <= tolerance, before.isNull() & after.isNull())
    shared = F.when(same & F.col("removed").isNotNull() & F.col("added").isNotNull(), F.least("removed_rows", "added_rows")).otherwise(0)
    changes = F.array(*[F.struct(F.lit(name).alias("change"), (F.col(f"{name}_rows") - shared).alias("copies"), F.col(name).alias("row")) for name in ("removed", "added")])
    return (
        both.select(*key, F.explode(changes).alias("at"))
        .where("at.copies > 0")
        .select("at.change", "at.copies", *key, *[F.col(f"at.row.{c}").alias(c) for c in amounts])
        .select("change", "copies", *new.columns)
    )


def payment_restatements(accruals: DataFrame, costs: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Payments that changed after they were first stated, as sale lines arrived in later reports.

    A month is first stated from the lines reported by then. A line counts from the later of its
    sale month and its report month on, so one running sum over these months gives the balance
    known at each statement, and taking off what the month itself had reported in time gives
    the balance before it. Costs, and lines whose file names no month, count from their own month on.
    """
    lines = accruals.select(*LEDGER_KEY, "month", report_month(F.col("report_file")).alias("reported"), F.col("royalty").alias("amount"))
    charges = costs.select(*LEDGER_KEY, "month", F.lit(None).cast("date").alias("reported"), F.col("recoupable").alias("amount"))
    summed = (
        lines.unionByName(charges)
        .dropna(subset=[*LEDGER_KEY, "month"])
        .withColumn("known_from", F.greatest("month", "reported"))
        .groupBy(*LEDGER_KEY, "month", "known_from")
        .agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    )
    in_time = F.col("known_from") == F.col("month")
    nothing = F.lit(0.0)
    own = F.struct(
        "month",
        F.lit(True).alias("booked"),
        in_time.alias("stated"),
        F.col("amount").alias("total"),
        F.when(in_time, F.col("amount")).otherwise(nothing).alias("in_time"),
        nothing.alias("known"),
    )
    arrival = F.struct(
        F.col("known_from").alias("month"),
        F.lit(False).alias("booked"),
        F.lit(False).alias("stated"),
        nothing.alias("total"),
        nothing.alias("in_time"),
        F.col("amount").alias("known"),
    )
    months = (
        summed.select(*LEDGER_KEY, F.explode(F.array(own, arrival)).alias("at"))
        .select(*LEDGER_KEY, "at.*")
        .groupBy(*LEDGER_KEY, "month")
        .agg(F.bool_or("booked").alias("booked"), F.bool_or("stated").alias("stated"), *[F.sum(c).alias(c) for c in ("total", "in_time", "known")])
    )
    of_title = Window.partitionBy(*LEDGER_KEY).orderBy("month")
    so_far = of_title.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance, known = F.sum("total").over(so_far), F.sum("known").over(so_far)

    def owed(amount: Column) -> Column:
        return F.greatest(amount, nothing)

    return (
        months.withColumn("balance", balance)
        .withColumn("known", known)
        .select(
            *LEDGER_KEY,
            "month",
            "booked",
            F.when(F.col("stated"), owed(F.col("known")) - owed(F.col("known") - F.col("in_time"))).alias("first_stated"),
            (owed(F.col("balance")) - owed(F.col("balance") - F.col("total"))).alias("payment_owed"),
        )
        .withColumn("difference", F.col("payment_owed") - F.coalesce("first_stated", nothing))
        .filter(F.col("booked") & (F.abs("difference") > tolerance))
        .drop("booked")
    )


def clawbacks(payments: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Ledger months in which a late cost or refund makes the payment owed negative."""
    return payments.filter(F.col("payment_owed") < -tolerance)


def unrecouped_balances(payments: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Keys whose latest balance is still negative: costs not yet recouped.

    One aggregate per key picks the balance of its latest month, with no window.
    """
    latest = payments.groupBy(*LEDGER_KEY).agg(
        F.max("month").alias("last_month"),
        F.max_by("balance", "month").alias("balance"),
        F.sum("recoupable").alias("total_recoupable"),
        F.sum("royalty").alias("total_royalty"),
    )
    return latest.filter(F.col("balance") < -tolerance)


def monthly_payout_totals(balance_report: DataFrame) -> DataFrame:
    """Total payments owed per month in USD, BRL and MXN."""
    return balance_report.groupBy("month").agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.sum("payment_owed").alias("payment_owed"),
        F.sum("payment_owed_brl").alias("payment_owed_brl"),
        F.sum("payment_owed_mxn").alias("payment_owed_mxn"),
    )


def provider_tax_summary(taxed: DataFrame) -> DataFrame:
    """Lines, net revenue and tax per provider and year; unlisted providers show null tax."""
    return taxed.groupBy("provider", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("net_revenue").alias("net_revenue"),
        F.sum("tax").alias("tax"),
    )


def top_titles_per_month(accruals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles with the largest net revenue each month.

    Ranked on the sum rounded to six decimals, ties by the smaller title. The rank filter
    lets Spark keep only the top ``k`` per month in each partition before the shuffle by
    month, so the shuffle moves at most ``k`` rows per month and partition.
    """
    sums = (
        accruals.filter(F.col("net_revenue").isNotNull())
        .groupBy("month", "title")
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    w = Window.partitionBy("month").orderBy(
        F.round("net_revenue", 6).desc(), F.col("title").asc()
    )
    return (
        sums.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int").alias("rank"), "title", "net_revenue")
    )


def title_withholding_tax(taxed: DataFrame, titles: DataFrame) -> DataFrame:
    """Tax under each title's regime next to tax at the withholding rates of its own contract, per year.

    Sales of the provider 'NET NOW' bear the contract's ``now_tax``, all others its ``tax_withholding``. Where rows of one
    contract differ in a rate, the largest counts. Sales without such a rate add to ``unrated_revenue``. Sales
    are summed per contract and year before their contract's rates are joined.
    """
    terms = titles.withColumnRenamed("vendor_identifier", "vendor_id").groupBy(*CONTRACT_KEY).agg(
        F.max("now_tax").alias("now_tax"), F.max("tax_withholding").alias("tax_withholding")
    )
    now = F.coalesce(F.col("provider") == "NET NOW", F.lit(False)).alias("now")
    summed = taxed.groupBy(*CONTRACT_KEY, "year", now).agg(F.sum("net_revenue").alias("net_revenue"), F.sum("tax").alias("tax"))
    rate = F.when(F.col("now"), F.col("now_tax")).otherwise(F.col("tax_withholding"))
    return (
        summed.join(terms, CONTRACT_KEY, "left")
        .withColumn("rate", rate)
        .groupBy(*LEDGER_KEY, "year")
        .agg(
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("tax").alias("regime_tax"),
            F.sum(F.col("net_revenue") * F.col("rate")).alias("withholding_tax"),
            F.sum(F.when(F.col("rate").isNull(), F.col("net_revenue"))).alias("unrated_revenue"),
        )
    )
