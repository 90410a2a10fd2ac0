"""The royalty run as Spark jobs over a folder of input tables.

``RoyaltyPipeline`` declares every stage lazily from the inputs; nothing runs until a
result is written or collected, so Catalyst optimises each requested output as one plan
(pruning the columns and pushing the date filter into the feed scans). The functions at the
bottom take ``(spark, folder)`` and return one stage or report each.

``royalty_statements`` is the whole run: it writes the Accrual, Balance and Recoupable
reports, the running totals and both audits, and returns the Balance report.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import report_month
from marquee.operators import audits, contracts, enrich, feeds, ledger, reports
from marquee.session import run_dir, write_table
from marquee.sources.tables import read_feeds, read_lookups


class RoyaltyPipeline:
    """All stages of the royalty run over the tables in ``folder``.

    With ``reported_before``, a month's first day, the run knows only the report files of earlier months, and
    those that name no month: the run as it was then, under today's contracts, costs and rates.
    """

    def __init__(self, spark: SparkSession, folder: str, reported_before: str | None = None):
        self.spark = spark
        self.folder = folder
        self.reported_before = reported_before
        self.feeds = read_feeds(spark, folder)
        self.lookups = read_lookups(spark, folder)

    # --- sales -------------------------------------------------------------------------
    @cached_property
    def sales(self) -> DataFrame:
        sales = feeds.ingest_sales(self.feeds.apple, self.feeds.cable, self.feeds.google)
        if self.reported_before is None:
            return sales
        reported = report_month(F.col("report_file"))
        return sales.where(reported.isNull() | (reported < F.lit(self.reported_before).cast("date")))

    @cached_property
    def clean(self) -> DataFrame:
        return feeds.clean_sales(self.sales)

    @cached_property
    def periods(self) -> DataFrame:
        return feeds.with_period(self.clean)

    # --- contracts ---------------------------------------------------------------------
    @cached_property
    def contract_terms(self) -> DataFrame:
        return contracts.contract_terms(self.lookups.titles)

    @cached_property
    def contract_months(self) -> DataFrame:
        return contracts.expand_terms(self.contract_terms)

    # --- enrichment --------------------------------------------------------------------
    @cached_property
    def located(self) -> DataFrame:
        return enrich.attach_region(self.periods, self.lookups.regions)

    @cached_property
    def contracted(self) -> DataFrame:
        return enrich.attach_contract(self.located, self.contract_terms)

    @cached_property
    def with_tax_rates(self) -> DataFrame:
        return enrich.attach_tax_rates(self.contracted, self.lookups.tax)

    @cached_property
    def with_fx(self) -> DataFrame:
        return enrich.attach_fx(self.with_tax_rates, self.lookups.rates)

    @cached_property
    def accrued(self) -> DataFrame:
        return enrich.accrue_revenue(self.with_fx)

    @cached_property
    def taxed(self) -> DataFrame:
        return enrich.apply_tax(self.accrued)

    @cached_property
    def accruals(self) -> DataFrame:
        return enrich.split_royalty(self.taxed)

    # --- ledger ------------------------------------------------------------------------
    @cached_property
    def costs(self) -> DataFrame:
        return ledger.recoupable_costs(self.lookups.costs)

    @cached_property
    def entries(self) -> DataFrame:
        return ledger.ledger_entries(self.accruals, self.costs)

    @cached_property
    def monthly_ledger(self) -> DataFrame:
        return ledger.monthly_ledger(self.entries)

    @cached_property
    def balances(self) -> DataFrame:
        return ledger.cumulative_balance(self.monthly_ledger)

    @cached_property
    def payments(self) -> DataFrame:
        return ledger.payment_owed(self.balances)

    @cached_property
    def balance_report(self) -> DataFrame:
        return ledger.convert_payments(self.payments, self.lookups.rates)

    # --- reports -----------------------------------------------------------------------
    @cached_property
    def accrual_report(self) -> DataFrame:
        return reports.accrual_report(self.accruals)

    @cached_property
    def recoupable_report(self) -> DataFrame:
        return reports.recoupable_report(self.costs)

    @cached_property
    def title_running_totals(self) -> DataFrame:
        return reports.title_running_totals(self.accruals)

    @cached_property
    def sales_without_metadata(self) -> DataFrame:
        return audits.sales_without_metadata(self.clean, self.lookups.titles)

    @cached_property
    def titles_without_sales(self) -> DataFrame:
        return audits.titles_without_sales(self.lookups.titles, self.clean)

    def check_cost_dates(self) -> None:
        """Fail before anything is written when a cost entry has no date."""
        undated = self.lookups.costs.filter(F.col("entry_date").isNull()).limit(1).count()
        if undated:
            raise ValueError("recoup_costs has an entry with a null entry_date")


def run_royalty_statements(spark: SparkSession, folder: str, out_dir: str) -> dict[str, str]:
    """Run the whole royalty job and write its six outputs under ``out_dir``.

    Priced sales feed three outputs (Accrual, the ledger behind Balance, and the running
    totals), so the columns those need are written once as a staged table and read back.
    That cuts the lineage: a lost executor never forces the sales to be priced again.
    Independent writes are submitted from several threads, so Spark runs their jobs side
    by side instead of one after another. Returns the path of each output.
    """
    run = RoyaltyPipeline(spark, folder)
    run.check_cost_dates()
    paths = {
        name: f"{out_dir}/{name}"
        for name in ["priced_sales", "accrual", "balance", "recoupable", "running_totals",
                     "no_metadata", "no_sales"]
    }

    def priced_outputs() -> None:
        priced = write_table(
            run.accruals.select(*reports.ACCRUAL_KEY, *reports.ACCRUAL_AMOUNTS),
            paths["priced_sales"],
        )
        entries = ledger.ledger_entries(priced, run.costs)
        payments = ledger.payment_owed(ledger.cumulative_balance(ledger.monthly_ledger(entries)))
        tasks = {
            "accrual": reports.accrual_report(priced),
            "balance": ledger.convert_payments(payments, run.lookups.rates),
            "running_totals": reports.title_running_totals(priced),
        }
        with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
            for done in [pool.submit(write_table, df, paths[n]) for n, df in tasks.items()]:
                done.result()

    independent = {
        "recoupable": run.recoupable_report,
        "no_metadata": run.sales_without_metadata,
        "no_sales": run.titles_without_sales,
    }
    with ThreadPoolExecutor(max_workers=len(independent) + 1) as pool:
        futures = [pool.submit(priced_outputs)]
        futures += [pool.submit(write_table, df, paths[n]) for n, df in independent.items()]
        for done in futures:
            done.result()
    return paths


# --- one function per query: (spark, folder) -> DataFrame ---------------------------------


def royalty_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Whole royalty run; returns the Balance report as written."""
    out = run_royalty_statements(spark, folder, run_dir(spark, "royalty_statements"))
    return spark.read.parquet(out["balance"])


def ingest_sales_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """The common sales table of all three feeds, written and read back."""
    run = RoyaltyPipeline(spark, folder)
    return write_table(run.sales, f"{run_dir(spark, 'ingest_sales_feeds')}/sales")


def normalize_apple_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_apple(RoyaltyPipeline(spark, folder).feeds.apple)


def normalize_cable_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_cable(RoyaltyPipeline(spark, folder).feeds.cable)


def normalize_google_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.normalize_google(RoyaltyPipeline(spark, folder).feeds.google)


def typed_currency_rates(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.typed_rates(RoyaltyPipeline(spark, folder).lookups.rates)


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).clean


def sale_periods(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).periods


def distinct_providers(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.distinct_providers(RoyaltyPipeline(spark, folder).sales)


def repeated_sale_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.repeated_sale_lines(RoyaltyPipeline(spark, folder).sales)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.late_arrivals(RoyaltyPipeline(spark, folder).sales)


def feed_monthly_volume(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.feed_monthly_volume(RoyaltyPipeline(spark, folder).periods)


def approx_distinct_vendors_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.approx_distinct_vendors(RoyaltyPipeline(spark, folder).periods)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.approx_price_quantiles(RoyaltyPipeline(spark, folder).periods)


def contract_months(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).contract_months


def contract_spans(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.contract_spans(RoyaltyPipeline(spark, folder).contract_months)


def contract_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.contract_overlaps(RoyaltyPipeline(spark, folder).contract_months)


def contract_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged contract rows, written as a table and read back."""
    flagged = contracts.contract_quarantine(RoyaltyPipeline(spark, folder).lookups.titles)
    return write_table(flagged, f"{run_dir(spark, 'contract_quarantine')}/flagged")


def vendor_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return contracts.vendor_title_conflicts(RoyaltyPipeline(spark, folder).lookups.titles)


def sales_with_region(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).located


def sales_with_contract(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).contracted


def sales_with_tax_rates(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).with_tax_rates


def sales_with_fx(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).with_fx


def accrued_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).accrued


def sales_tax(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).taxed


def royalty_split(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).accruals


def recoupable_costs(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).costs


def ledger_entries(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).entries


def monthly_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).monthly_ledger


def cumulative_balance(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).balances


def payment_owed(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).payments


def accrual_report(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).accrual_report


def recoupable_report(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).recoupable_report


def title_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).title_running_totals


def holder_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    return reports.holder_monthly_statement(RoyaltyPipeline(spark, folder).payments)


def clawbacks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.clawbacks(RoyaltyPipeline(spark, folder).payments)


def unrecouped_balances(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unrecouped_balances(RoyaltyPipeline(spark, folder).payments)


def monthly_payout_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-month payout totals of the Balance report."""
    return reports.monthly_payout_totals(RoyaltyPipeline(spark, folder).balance_report)


def provider_tax_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.provider_tax_summary(RoyaltyPipeline(spark, folder).taxed)


def top_titles_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_titles_per_month(RoyaltyPipeline(spark, folder).accruals)


def sales_without_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).sales_without_metadata


def titles_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return RoyaltyPipeline(spark, folder).titles_without_sales


def unmapped_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    run = RoyaltyPipeline(spark, folder)
    return audits.unmapped_country_codes(run.periods, run.lookups.regions)


def missing_tax_rates(spark: SparkSession, folder: str) -> DataFrame:
    run = RoyaltyPipeline(spark, folder)
    return audits.missing_tax_rates(run.contracted, run.lookups.tax)


def missing_fx_rates(spark: SparkSession, folder: str) -> DataFrame:
    run = RoyaltyPipeline(spark, folder)
    return audits.missing_fx_rates(run.with_tax_rates, run.lookups.rates)


def dropped_sales_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined sales with the reason they earn nothing, written as a table."""
    run = RoyaltyPipeline(spark, folder)
    dropped = audits.dropped_sales(
        run.periods, run.lookups.regions, run.contract_months, run.lookups.tax, run.lookups.rates
    )
    return write_table(dropped, f"{run_dir(spark, 'dropped_sales_audit')}/quarantine")


def invalid_cost_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged cost entries, written as a table and read back."""
    flagged = audits.invalid_cost_entries(RoyaltyPipeline(spark, folder).lookups.costs)
    return write_table(flagged, f"{run_dir(spark, 'invalid_cost_entries')}/flagged")


def accrual_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    run = RoyaltyPipeline(spark, folder)
    return audits.accrual_ledger_reconciliation(run.accruals, run.costs)


def unreported_payments(spark: SparkSession, folder: str) -> DataFrame:
    run = RoyaltyPipeline(spark, folder)
    return audits.unreported_payments(run.payments, run.lookups.rates)


def holder_month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Each rights holder's position at every month end; monthly changes are stored on the way."""
    changes = reports.holder_changes(RoyaltyPipeline(spark, folder).payments)
    return reports.month_end_balances(write_table(changes, f"{run_dir(spark, 'holder_month_end_balances')}/changes"))


def payment_restatements(spark: SparkSession, folder: str) -> DataFrame:
    run = RoyaltyPipeline(spark, folder)
    return reports.payment_restatements(run.accruals, run.costs)


def royalties_at_latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Royalty of every contracted sale at the latest exchange rate known for its month."""
    run = RoyaltyPipeline(spark, folder)
    valued = enrich.attach_latest_fx(run.with_tax_rates, run.lookups.rates)
    royalties = enrich.split_royalty(enrich.apply_tax(enrich.accrue_revenue(valued)))
    return royalties.select(
        "feed", "report_file", "report_row", "vendor_id", "region", "title", "rights_holder", "month", "currency",
        "rate", "rate_date", "rate_age_months", "royalty",
    )


def accrual_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.accrual_subtotals(RoyaltyPipeline(spark, folder).accruals)


def title_month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Each title's position at every month end; its payments are stored on the way."""
    payments = RoyaltyPipeline(spark, folder).payments
    return reports.title_month_ends(write_table(payments, f"{run_dir(spark, 'title_month_end_balances')}/payments"))


def royalty_run_changes(spark: SparkSession, folder: str, reported_since: str = "2018-07-01") -> DataFrame:
    """What the report files delivered since ``reported_since`` changed in the Balance report."""
    old, new = RoyaltyPipeline(spark, folder, reported_since), RoyaltyPipeline(spark, folder)
    return reports.report_changes(old.balance_report, new.balance_report, [*ledger.LEDGER_KEY, "month", "brl", "mxn"])


def title_withholding_tax(spark: SparkSession, folder: str) -> DataFrame:
    run = RoyaltyPipeline(spark, folder)
    return reports.title_withholding_tax(run.taxed, run.lookups.titles)


def distinct_titles_by_span(spark: SparkSession, folder: str) -> DataFrame:
    """Different titles sold in every span of months; the monthly summaries are stored on the way."""
    sketches = feeds.monthly_title_sketches(RoyaltyPipeline(spark, folder).periods)
    return feeds.distinct_titles_by_span(write_table(sketches, f"{run_dir(spark, 'distinct_titles_by_span')}/months"))
