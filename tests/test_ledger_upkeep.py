"""The stored ledger against a run over everything that holds at the end."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.operators import ledger
from marquee.plans import royalty
from marquee.sources.tables import read_lookups
from marquee.streaming.ledger import batch_entries, file_of, read_ledger, upsert_batch
from tests.compare import assert_same_bag, spark_pandas


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return royalty.ingest_sales_feeds(spark, sf001), read_lookups(spark, sf001)


def whole(sales, costs, lookups):
    entries = batch_entries(sales, costs, lookups)
    return spark_pandas(ledger.payment_owed(ledger.cumulative_balance(ledger.monthly_ledger(entries))))


def new_table() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def files_of(table: str) -> set[Path]:
    return {path for path in Path(table).rglob("*.parquet") if "/bucket=" in str(path)}


def test_corrected_files_replace_all_their_old_lines(spark, inputs):
    sales, lookups = inputs
    late = F.crc32(file_of()) % 3 == 0
    # Made-up faults: twice the price, a month early, and some lines too many.
    faulty = sales.where(late).withColumn("royalty_price", F.col("royalty_price") * 2).withColumn("sale_date", F.col("sale_date") - F.expr("interval 1 month"))
    table = new_table()
    upsert_batch(spark, table, "first", sales.where(~late).union(faulty).union(faulty.limit(50)), lookups.costs, lookups)
    for batch, half in [("a", 0), ("b", 1), ("b", 1)]:
        upsert_batch(spark, table, batch, sales.where(late & (F.crc32("report_file") % 2 == half)), lookups.costs.limit(0), lookups)
    assert_same_bag(spark_pandas(read_ledger(spark, table)), whole(sales, lookups.costs, lookups))


def test_other_buckets_keep_their_files(spark, inputs):
    sales, lookups = inputs
    table = new_table()
    stored = upsert_batch(spark, table, "first", sales, lookups.costs, lookups)
    before, row = files_of(table), stored.first()
    # A made-up charge to one title.
    one = spark.createDataFrame([(row["month"], "v", row["title"], row["rights_holder"], row["region"], -5.0, -1.0)], lookups.costs.schema)
    result = upsert_batch(spark, table, "charge", sales.limit(0), one, lookups)
    added = files_of(table) - before
    assert before <= files_of(table)
    assert len({path.parent.name for path in added}) == 1
    assert_same_bag(spark_pandas(result), whole(sales, lookups.costs.union(one), lookups))


def test_a_ledger_can_lose_all_its_rows(spark, inputs):
    sales, lookups = inputs
    table, none = new_table(), lookups.costs.limit(0)
    some = sales.where("feed = 'cable'")
    assert upsert_batch(spark, table, "first", some, none, lookups, buckets=4).count() > 0
    free = some.withColumn("royalty_price", F.lit(0.0))
    assert upsert_batch(spark, table, "second", free, none, lookups).count() == 0
    assert read_ledger(spark, table).count() == 0
    assert_same_bag(spark_pandas(upsert_batch(spark, table, "third", some, none, lookups)), whole(some, none, lookups))
    assert read_ledger(spark, new_table()) is None


def test_a_batch_reads_its_sales_twice_at_most(spark, inputs):
    sales, lookups = inputs
    table, read = new_table(), spark.sparkContext.accumulator(0)
    upsert_batch(spark, table, "first", sales, lookups.costs, lookups)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    upsert_batch(spark, table, "again", sales.mapInPandas(counted, sales.schema), lookups.costs.limit(0), lookups)
    assert 0 < read.value <= 2 * sales.count()
