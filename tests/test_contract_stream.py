"""Sales and contracts as streams: whatever comes first, the same sales are released as in a batch run."""

import datetime as dt
import shutil
import tempfile
import time
from collections import Counter
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from marquee import schemas
from marquee.operators import contracts, enrich, feeds
from marquee.streaming.contracts import match_contracts, released_sales, waiting_sales
from marquee.streaming.feeds import Landing


def sale(vendor: str | None, month: int, row: int, country: str = "BR") -> tuple:
    return vendor, 1.0, 9.9, 7.5, dt.datetime(2015, month, 7, 13), "BRL", country, "D", None, "APPLE", "À Title", "apple/2015-12/f", row


def contract(vendor: str | None, title: str, start: dt.date | None, end: dt.date | None) -> tuple:
    return vendor, "Brasil", title, "Holder", "Regime", 0.2, start, end, None, None


def day(month: int) -> dt.date:
    return dt.date(2015, month, 20)


# Made-up arrivals. V1's span widens over a gap, comes twice and gets a second contract; V2's contract comes
# before its sales; V3's is reversed and V4 has none.
SALES = [
    [sale("V1", m, m) for m in range(1, 13)] + [sale("V1", 3, 3), sale("V4", 5, 50), sale(None, 5, 51), sale("V1", 5, 52, "XX")],
    [sale("V2", m, 60 + m) for m in range(1, 6)] + [sale("V1", 4, 70), sale("V3", 6, 71)],
    [sale("V1", 7, 72)],
]
CONTRACTS = [
    [contract("V1", "One", day(2), day(3)), contract("V2", "Two", day(4), None), contract("V5", "None", None, None)],
    [contract("V1", "One", day(6), day(8)), contract("V1", "One", day(2), day(3)), contract(None, "One", day(1), day(9))],
    [contract("V1", "Other", day(1), day(4)), contract("V3", "Three", day(9), day(5))],
]


@pytest.mark.parametrize("sales_first", [True, False])
def test_released_sales_equal_the_batch_join(spark, sales_first):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = Landing(*[f"{base}/{name}" for name in ("apple", "cable", "google")])
    regions = spark.createDataFrame([("BR", "Brasil")], schemas.COUNTRY_REGIONS)
    frames = [(landing.cable, [], schemas.CABLE_FEED), (landing.google, [], schemas.GOOGLE_FEED), (landing.apple, [], schemas.APPLE_FEED), (f"{base}/contracts", [], schemas.TITLE_CONTRACTS)]
    for path, rows, schema in frames:
        spark.createDataFrame(rows, schema).write.parquet(path)
    arrivals = [(landing.apple, rows, schemas.APPLE_FEED) for rows in SALES], [(f"{base}/contracts", rows, schemas.TITLE_CONTRACTS) for rows in CONTRACTS]
    steps = [*arrivals[0], *arrivals[1]] if sales_first else [*arrivals[1], *arrivals[0]]
    for both in (steps[:2], steps[2:4], steps[4:], []):  # the last restart finds nothing new
        for path, rows, schema in both:
            spark.createDataFrame(rows, schema).write.mode("append").parquet(path)
        match_contracts(spark, landing, f"{base}/contracts", regions, f"{base}/events", f"{base}/checkpoint", parts=2).awaitTermination()
    events = spark.read.parquet(f"{base}/events")
    raw = [spark.read.schema(schema).parquet(path) for path, schema in zip((landing.apple, landing.cable, landing.google), (schemas.APPLE_FEED, schemas.CABLE_FEED, schemas.GOOGLE_FEED))]
    located = enrich.attach_region(feeds.with_period(feeds.clean_sales(feeds.ingest_sales(*raw))), regions)
    terms = contracts.contract_terms(spark.read.schema(schemas.TITLE_CONTRACTS).parquet(f"{base}/contracts"))
    expected = enrich.attach_contract(located, terms)
    assert released_sales(events).columns == expected.columns
    assert Counter(released_sales(events).collect()) == Counter(expected.collect())
    waiting = located.join(terms, (located.vendor_id == terms.vendor_id) & located.month.between(terms.lo, terms.hi), "left_anti").where("vendor_id is not null")
    assert Counter(waiting_sales(events).collect()) == Counter(waiting.collect())


def test_many_titles_are_matched_together(spark):
    base, titles = tempfile.mkdtemp(prefix="run-", dir="/tmp"), 60_000
    landing = Landing(*[f"{base}/{name}" for name in ("apple", "cable", "google")])
    # Made-up sales and contracts, one of each per title; every third contract is entered after the sale.
    ids = spark.range(titles).withColumn("vendor_identifier", F.concat(F.lit("V"), "id"))
    one_sale = spark.createDataFrame([sale("V", 5, 1)], schemas.APPLE_FEED).drop("vendor_identifier")
    one_contract = spark.createDataFrame([contract("V", "Title", day(4), day(6))], schemas.TITLE_CONTRACTS).drop("vendor_identifier")
    ids.crossJoin(one_sale).select(*schemas.APPLE_FEED.fieldNames()).write.parquet(landing.apple)
    for path, schema in [(landing.cable, schemas.CABLE_FEED), (landing.google, schemas.GOOGLE_FEED)]:
        spark.createDataFrame([], schema).write.parquet(path)
    regions = spark.createDataFrame([("BR", "Brasil")], schemas.COUNTRY_REGIONS)
    start = time.monotonic()
    for late in (False, True):
        entered = ids.where((F.col("id") % 3 == 0) == late).crossJoin(one_contract).select(*schemas.TITLE_CONTRACTS.fieldNames())
        entered.write.mode("append").parquet(f"{base}/contracts")
        match_contracts(spark, landing, f"{base}/contracts", regions, f"{base}/events", f"{base}/checkpoint").awaitTermination()
        events = spark.read.parquet(f"{base}/events")
        assert released_sales(events).select("vendor_id").distinct().count() == released_sales(events).count() == (titles if late else titles * 2 // 3)
        assert waiting_sales(events).count() == (0 if late else titles // 3)
    assert time.monotonic() - start < 60
    # A copy stands for what a job leaves that stops before the end of a micro-batch.
    written = next(path for path in Path(f"{base}/events/batch=0").iterdir() if path.is_dir())
    shutil.copytree(written, f"{base}/events/batch=0/attempt=astopped", ignore=shutil.ignore_patterns("kind=done"))
    assert released_sales(spark.read.parquet(f"{base}/events")).count() == titles
