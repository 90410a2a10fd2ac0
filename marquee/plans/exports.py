"""Exports and staging: partitioned report folders, workbooks per holder, staged feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import feeds
from marquee.operators.reports import holder_monthly_statement
from marquee.plans.royalty import RoyaltyPipeline, write_table
from marquee.session import run_dir
from marquee.sources.staging import staged
from marquee.sources.workbooks import write_workbooks


def export_partitioned(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Write ``df`` under ``path`` partitioned by one column, replacing what was there.

    Returns a manifest (partition value, rows) computed from the files actually written.
    """
    df.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    written = df.sparkSession.read.schema(df.schema).parquet(path)
    return written.groupBy(partition_by).agg(F.count(F.lit(1)).alias("rows"))


def partitioned_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """The Accrual report exported by month; returns (month, rows) from the written folder."""
    report = RoyaltyPipeline(spark, folder).accrual_report
    return export_partitioned(report, f"{run_dir(spark, 'accrual_export')}/accrual", "month")


def export_per_holder(report: DataFrame, folder: str) -> DataFrame:
    """Write ``report`` as one workbook per rights holder, in month order.

    Returns (rights_holder, rows). The workbooks are written by this call. The manifest is stored
    beside them, so reading it doesn't write them again.
    """
    columns = [(c, c) for c in report.columns]
    manifest = write_workbooks(report, f"{folder}/books", "rights_holder", columns, order_by=["month"])
    return write_table(manifest.select(F.col("key").alias("rights_holder"), "rows"), f"{folder}/manifest")


def holder_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The Accrual report as one workbook per rights holder."""
    return export_per_holder(RoyaltyPipeline(spark, folder).accrual_report, run_dir(spark, "holder_workbooks"))


def holder_statement_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly statement as one workbook per rights holder; an undated cost fails it first."""
    run = RoyaltyPipeline(spark, folder)
    run.check_cost_dates()
    return export_per_holder(holder_monthly_statement(run.payments), run_dir(spark, "holder_statements"))


def stage_sales(spark: SparkSession, folder: str, stage_path: str, reuse: bool) -> DataFrame:
    """The common sales table, parsed from the feeds or reused from a complete stage."""

    def parse() -> DataFrame:
        run = RoyaltyPipeline(spark, folder)
        return feeds.ingest_sales(run.feeds.apple, run.feeds.cable, run.feeds.google)

    return staged(spark, stage_path, parse, schemas.SALES, reuse)


def staged_feed_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the sales on a first run, then return what a rerun with reuse reads."""
    path = f"{run_dir(spark, 'staged_sales')}/sales"
    stage_sales(spark, folder, path, reuse=False)
    return stage_sales(spark, folder, path, reuse=True)
