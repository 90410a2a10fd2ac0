"""Streaming royalty jobs over folders where report files land.

Each feed has a landing folder of Parquet report files. The jobs read them with Structured
Streaming (explicit schemas, new files picked up as they arrive), reuse the batch operators
unchanged, and write with a checkpoint so that a stopped job resumes where it left off:

* Parquet sinks keep a commit log next to the data, so a replayed micro-batch never lands
  twice and readers only see committed files.
* The Accrual report is a sum, so each micro-batch writes the sums of its own sales under its batch
  id, and the report adds them up. No state grows with the report.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee import schemas
from marquee.operators import contracts, enrich, feeds, reports
from marquee.session import complete_tables
from marquee.sources.tables import read_lookups


@dataclass(frozen=True)
class Landing:
    """Landing folders of the three feeds."""

    apple: str
    cable: str
    google: str


def feed_stream(spark: SparkSession, landing: Landing, files_per_batch: int = 50) -> DataFrame:
    """The common sales table as a stream over the feeds' landing folders."""

    def read(path: str, schema) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path)
        )

    return feeds.ingest_sales(
        read(landing.apple, schemas.APPLE_FEED),
        read(landing.cable, schemas.CABLE_FEED),
        read(landing.google, schemas.GOOGLE_FEED),
    )


def start_table(df: DataFrame, path: str, checkpoint: str, mode: str = "append") -> StreamingQuery:
    """Append a stream to a Parquet table until all input there is now has been read."""
    return (
        df.writeStream.format("parquet")
        .outputMode(mode)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingest_feeds(
    spark: SparkSession, landing: Landing, table: str, checkpoint: str, files_per_batch: int = 50
) -> StreamingQuery:
    """Append every arriving report line, converted, to the common sales table."""
    return start_table(feed_stream(spark, landing, files_per_batch), table, checkpoint)


def track_providers(
    spark: SparkSession, landing: Landing, table: str, checkpoint: str, files_per_batch: int = 50
) -> StreamingQuery:
    """Append each provider name the first time it is seen.

    The set of names seen so far lives in the state store; it grows with the number of
    distinct providers, not with the sales.
    """
    providers = feed_stream(spark, landing, files_per_batch).select("provider").dropDuplicates(["provider"])
    return start_table(providers, table, checkpoint)


def audit_metadata(
    spark: SparkSession,
    landing: Landing,
    titles: DataFrame,
    table: str,
    checkpoint: str,
    files_per_batch: int = 50,
) -> StreamingQuery:
    """Append every cleaned sale whose vendor id has no contract row (static contracts)."""
    clean = feeds.clean_sales(feed_stream(spark, landing, files_per_batch))
    known = titles.select(F.col("vendor_identifier").alias("vendor_id")).distinct()
    flagged = clean.join(known, "vendor_id", "left_anti").select(
        "feed", "report_file", "report_row", "vendor_id"
    )
    return start_table(flagged, table, checkpoint)


def maintain_accrual(
    spark: SparkSession,
    landing: Landing,
    lookup_folder: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 50,
) -> StreamingQuery:
    """Keep the Accrual report current as sales arrive, pricing them with static lookups.

    Late lines update the month of their sale. Each micro-batch writes the report of its own sales
    under ``table/batch=<id>``; ``read_accrual`` adds these up. A replayed batch writes the same rows
    to a folder of its own, and readers take one complete folder per batch.
    """
    lookups = read_lookups(spark, lookup_folder)
    periods = feeds.with_period(feeds.clean_sales(feed_stream(spark, landing, files_per_batch)))
    located = enrich.attach_region(periods, lookups.regions)
    contracted = enrich.attach_contract(located, contracts.contract_terms(lookups.titles))
    priced = enrich.split_royalty(
        enrich.apply_tax(
            enrich.accrue_revenue(
                enrich.attach_fx(enrich.attach_tax_rates(contracted, lookups.tax), lookups.rates)
            )
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reports.accrual_report(batch).write.parquet(f"{table}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return priced.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_accrual(spark: SparkSession, table: str) -> DataFrame:
    """The Accrual report kept by ``maintain_accrual``: the sums of all micro-batches, each taken once."""
    attempts = {path.rsplit("/", 2)[1]: path for path in complete_tables(spark, f"{table}/batch=*/attempt=*")}
    return reports.accrual_report(spark.read.parquet(*attempts.values()))
