"""Upkeep of a stored ledger as report files arrive, are corrected and arrive again.

The ledger holds the rows of ``operators.ledger.payment_owed``, and beside it stand the entries that it sums:
royalty and costs per delivered file, title and month. Both are cut into buckets by title. A batch replaces
the entries of the files that it delivers, whatever batch brought them before, and only buckets with a title
that gains or loses entries are written again, whole, as a later month's balance moves with an earlier one.

New files never overwrite old ones. A batch ends with a small table that names the run which wrote each
bucket last; readers follow the newest such table, so they see a batch entirely or not at all, and a batch
that failed can be run again. One batch may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import contracts, enrich, feeds, ledger
from marquee.operators.ledger import LEDGER_KEY
from marquee.session import complete_tables, write_table
from marquee.sources.tables import Lookups

MONTHLY_KEY = [*LEDGER_KEY, "month"]
BUCKETS = 32
STATE = "bucket int, run string, filled boolean"
ENTRIES = "batch string, source string, region string, rights_holder string, title string, month date, recoupable double, royalty double"
LEDGER = "region string, rights_holder string, title string, month date, recoupable double, royalty double, diff double, balance double, positive double, payment_owed double"


def file_of(feed: Column | str = "feed", report_file: Column | str = "report_file") -> Column:
    """A delivered report file's name across feeds."""
    return F.concat_ws("/", feed, report_file)


def batch_entries(sales: DataFrame, costs: DataFrame, lookups: Lookups) -> DataFrame:
    """Royalty and cost sums of one batch per report file (``source``), ledger key and month."""
    periods = feeds.with_period(feeds.clean_sales(sales))
    located = enrich.attach_region(periods, lookups.regions)
    contracted = enrich.attach_contract(located, contracts.contract_terms(lookups.titles))
    rated = enrich.attach_fx(enrich.attach_tax_rates(contracted, lookups.tax), lookups.rates)
    priced = enrich.split_royalty(enrich.apply_tax(enrich.accrue_revenue(rated)))
    none = F.lit(None).cast("double")
    royalties = priced.select(file_of().alias("source"), *MONTHLY_KEY, none.alias("recoupable"), "royalty")
    charges = ledger.recoupable_costs(costs).select(F.lit("costs").alias("source"), *MONTHLY_KEY, "recoupable", none.alias("royalty"))
    return (
        royalties.unionByName(charges)
        .dropna(subset=MONTHLY_KEY)
        .groupBy("source", *MONTHLY_KEY)
        .agg(F.sum("recoupable").alias("recoupable"), F.sum("royalty").alias("royalty"))
    )


def read_ledger(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored ledger as of the last complete batch, or None before the first."""
    state = _state(spark, table)
    return _stored(spark, table, "ledger", LEDGER, state).drop("bucket") if state else None


def upsert_batch(
    spark: SparkSession, table: str, batch_id: str, sales: DataFrame, costs: DataFrame, lookups: Lookups, buckets: int = BUCKETS
) -> DataFrame:
    """Merge one batch into the ledger stored under ``table`` and return the new ledger.

    ``sales`` holds whole report files. Each replaces what was delivered under its feed and name before, and
    everything that an earlier run of the same ``batch_id`` brought is replaced too, costs included. So a batch run
    twice changes nothing. ``buckets`` counts for the first batch only.
    """
    state = _state(spark, table)
    buckets = len(state) or buckets
    run = f"r{uuid.uuid4().hex}"
    bucket = F.pmod(F.xxhash64(*LEDGER_KEY), F.lit(buckets)).cast("int")
    fresh = write_table(batch_entries(sales, costs, lookups).select(F.lit(batch_id).alias("batch"), "*", bucket.alias("bucket")), f"{table}/arrived/run={run}")
    # Stored, as it is used three times and costs a pass over the sales.
    files = sales.select("feed", "report_file").distinct().select(file_of().alias("source"))
    delivered = write_table(files, f"{table}/delivered/run={run}")
    before = _stored(spark, table, "entries", ENTRIES, state)
    replaced = before.join(delivered, "source", "left_semi").select("bucket").union(before.where(F.col("batch") == batch_id).select("bucket"))
    touched = sorted(row[0] for row in fresh.select("bucket").union(replaced).distinct().collect())
    if touched:
        kept = _stored(spark, table, "entries", ENTRIES, {b: state[b] for b in touched if b in state})
        kept = kept.where(F.col("batch") != batch_id).join(delivered, "source", "left_anti")
        entries = _write(kept.unionByName(fresh), f"{table}/entries/run={run}")
        payments = ledger.payment_owed(ledger.cumulative_balance(ledger.monthly_ledger(entries)))
        written = _write(payments.withColumn("bucket", bucket), f"{table}/ledger/run={run}")
        filled = {row[0] for row in written.select("bucket").distinct().collect()}
        state = {b: state.get(b, (run, False)) for b in range(buckets)} | {b: (run, b in filled) for b in touched}
        rows = [(b, *at) for b, at in state.items()]
        version = max(_versions(spark, table), default=-1) + 1
        spark.createDataFrame(rows, STATE).coalesce(1).write.parquet(f"{table}/state/v={version}")
    return _stored(spark, table, "ledger", LEDGER, state).drop("bucket")


def _versions(spark: SparkSession, table: str) -> list[int]:
    return [int(path.rsplit("=", 1)[1]) for path in complete_tables(spark, f"{table}/state/v=*")]


def _state(spark: SparkSession, table: str) -> dict[int, tuple[str, bool]]:
    """For each bucket the run that wrote it last, and whether it has rows."""
    versions = _versions(spark, table)
    rows = spark.read.schema(STATE).parquet(f"{table}/state/v={max(versions)}").collect() if versions else []
    return {row["bucket"]: (row["run"], row["filled"]) for row in rows}


def _stored(spark: SparkSession, table: str, kind: str, schema: str, state: dict[int, tuple[str, bool]]) -> DataFrame:
    paths = [f"{table}/{kind}/run={run}/bucket={bucket}" for bucket, (run, filled) in state.items() if filled]
    schema = f"{schema}, bucket int"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{table}/{kind}").parquet(*paths).drop("run")


def _write(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` with one folder per bucket, each written by one task."""
    return write_table(df.repartition("bucket"), path, "bucket")
