"""Behaviour under change: replaced inputs, constant series, undated costs and exact workbook text."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.operators import feeds, ledger, market
from marquee.plans import market as market_plans
from marquee.plans import royalty
from marquee.sources.workbooks import _escaped, _plain
from marquee.sources.tables import read_feeds, read_lookups
from marquee.streaming.feeds import Landing, maintain_accrual, read_accrual
from marquee.streaming.ledger import upsert_batch
from tests.compare import assert_same_bag, spark_pandas
from tests.tables import write_tables


def test_constant_series_have_no_correlation(spark):
    rows = [(f"c{i}", f"s{k}", 0.1 * (k + 1)) for i in range(60) for k in range(40)]
    cities = spark.createDataFrame(rows, "city string, statistic string, value double").repartition(16)
    stores = spark.createDataFrame([(f"c{i}", "m", float(i)) for i in range(60)], "city string, measure string, value double")
    found = market.pairwise_correlations(cities, stores, ["m"])
    assert found.count() == 40 and found.where("r is not null").count() == 0


def test_undated_cost_fails_a_count(spark):
    row = (None, "v", "t", "h", "r", -1.0, -2.0)
    names = "entry_date date, vendor_identifier string, title string, rights_holder string, region string, encoding_usd double, media_usd double"
    good = spark.createDataFrame([(dt.date(2015, 1, 3), *row[1:])], names)
    assert ledger.recoupable_costs(good).count() == 1
    with pytest.raises(Exception, match="null entry_date"):
        ledger.recoupable_costs(good.union(spark.createDataFrame([row], names))).count()


def test_replaced_sheet_is_read_again(spark):
    folder = write_tables(spark, {"city_statistics": [(1, "A", "pop", "x", 1.0)], "store_measures": [(1, "A", "Faturamento", 2.0)]})
    assert [r["value"] for r in market_plans.complete_features(spark, folder).collect()] == [1.0]
    other = write_tables(spark, {"city_statistics": [(1, "A", "pop", "x", 5.0)]})
    path = f"{folder}/city_statistics.parquet"
    for name in os.listdir(path):
        os.unlink(f"{path}/{name}")
    for name in os.listdir(f"{other}/city_statistics.parquet"):
        with open(f"{other}/city_statistics.parquet/{name}", "rb") as source, open(f"{path}/{name}", "wb") as target:
            target.write(source.read())
    spark.catalog.refreshByPath(path)
    assert [r["value"] for r in market_plans.complete_features(spark, folder).collect()] == [5.0]


def test_contract_join_does_not_depend_on_broadcasts(spark, sf001):
    usual = sorted(map(str, royalty.sales_with_contract(spark, sf001).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(str, royalty.sales_with_contract(spark, sf001).collect())) == usual
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("text", ["x\ry", "x\r\ny", "\x01z", "_x000D_", "_x005F_x000D_", "a_b", "plain"])
def test_workbook_text_is_kept(text):
    assert _plain(_escaped(text)) == text and "\r" not in _escaped(text)


def test_corrected_batch_takes_its_old_rows_back(spark, sf001):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lookups, sales = read_lookups(spark, sf001), royalty.ingest_sales_feeds(spark, sf001)
    none = lookups.costs.limit(0)
    kept = sales.where(F.crc32("vendor_id") % 2 == 0)
    upsert_batch(spark, table, "first", sales, none, lookups)
    corrected = upsert_batch(spark, table, "first", kept, none, lookups)
    fresh = upsert_batch(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "first", kept, none, lookups)
    assert_same_bag(spark_pandas(corrected), spark_pandas(fresh))


def test_repeated_lines_are_compared_in_small_tasks(spark):
    # Made-up report lines; the last ten come three times.
    lines = spark.range(5000).select(F.lit("apple").alias("feed"), F.lit("f").alias("report_file"), F.col("id").alias("report_row"))
    last = lines.where("report_row >= 4990")
    found = feeds.repeated_sale_lines(lines.union(last).union(last), lines_per_task=100)
    assert sorted((row["report_row"], row["copies"]) for row in found.collect()) == [(n, 3) for n in range(4990, 5000)]
    every = feeds.repeated_sale_lines(lines.union(lines), lines_per_task=100)
    per_task = [row["count"] for row in every.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 5000 and max(per_task) < 200


def test_streamed_accrual_keeps_no_state(spark, sf001):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, raw = Landing(f"{base}/apple", f"{base}/cable", f"{base}/google"), read_feeds(spark, sf001)
    for half in (0, 1):
        for path, feed in [(landing.apple, raw.apple), (landing.cable, raw.cable), (landing.google, raw.google)]:
            feed.where(F.col("report_row") % 2 == half).write.mode("append").parquet(path)
        query = maintain_accrual(spark, landing, sf001, f"{base}/table", f"{base}/checkpoint")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []
    # A copy stands for the second attempt of a micro-batch that was written, but not yet noted as done.
    written = next(path for path in Path(f"{base}/table/batch=1").iterdir() if path.is_dir())
    shutil.copytree(written, f"{base}/table/batch=1/attempt=again")
    assert_same_bag(spark_pandas(read_accrual(spark, f"{base}/table")), spark_pandas(royalty.accrual_report(spark, sf001)))
