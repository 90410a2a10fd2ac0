"""Staging, workbooks and partitioned export round trips."""

import datetime as dt
import os
import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from marquee import schemas
from marquee.plans import exports, royalty
from marquee.sources import staging, workbooks
from marquee.sources.workbooks import read_workbooks, write_workbooks
from tests.compare import assert_same_bag, spark_pandas


def test_stage_reused_only_when_complete(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{root}/sales"
    # A stopped run leaves part files but no commit marker.
    os.makedirs(path)
    spark.range(3).write.parquet(f"{root}/junk")
    for name in os.listdir(f"{root}/junk"):
        if name.endswith(".parquet"):
            os.link(f"{root}/junk/{name}", f"{path}/{name}")
    assert not staging.is_complete(spark, path)
    first = exports.stage_sales(spark, sf001, path, reuse=True)
    assert staging.is_complete(spark, path)
    second = exports.stage_sales(spark, sf001, path, reuse=True)
    plan = second._jdf.queryExecution().executedPlan().toString()
    assert "apple_feed" not in plan and "sales" in plan
    expected = spark_pandas(royalty.ingest_sales_feeds(spark, sf001))
    assert_same_bag(spark_pandas(second), expected, rel=0, abs_=0)
    assert first.schema == schemas.SALES


def test_workbooks_round_trip_odd_values(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up rows with accents, blanks, numeric-looking text and nulls.
    rows = [
        ("Ação Filmes", "0012", 1.5, dt.datetime(2016, 1, 5, 13, 45, 7), dt.date(2016, 1, 1), 3),
        ("Ação Filmes", None, None, None, None, None),
        ("B. & C. <Ltd>", "7890000000002", -0.1, dt.datetime(2013, 1, 1), dt.date(2013, 1, 1), 1),
        (None, "x", 2.0, dt.datetime(2019, 12, 31, 23, 59, 59), dt.date(2019, 12, 1), 2),
    ]
    schema = ("holder string, code string, amount double, at timestamp_ntz, month date, "
              "n bigint")
    df = spark.createDataFrame(rows, schema)
    cols = [(c, c) for c in df.columns]
    manifest = write_workbooks(df, root, "holder", cols).collect()
    assert sorted(r["rows"] for r in manifest) == [1, 1, 2]
    assert len({r["file"] for r in manifest}) == 3
    back = read_workbooks(spark, root, df.schema, {c: c for c in df.columns})
    assert_same_bag(spark_pandas(back.drop("source_file", "row_seq")), spark_pandas(df),
                    rel=0, abs_=0)


def test_holder_workbooks_manifest(spark, sf001):
    manifest = {r["rights_holder"]: r["rows"]
                for r in exports.holder_workbooks(spark, sf001).collect()}
    report = royalty.accrual_report(spark, sf001)
    counts = {r["rights_holder"]: r["count"] for r in report.groupBy("rights_holder").count()
              .collect()}
    assert manifest == counts


def test_partitioned_export(spark, sf001):
    report = royalty.accrual_report(spark, sf001)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    exports.export_partitioned(report, f"{root}/a", "month").collect()
    manifest = exports.export_partitioned(report, f"{root}/a", "month")
    counts = {r["month"]: r["count"] for r in report.groupBy("month").count().collect()}
    assert {r["month"]: r["rows"] for r in manifest.collect()} == counts
    back = spark.read.schema(report.schema).parquet(f"{root}/a")
    assert back.count() == report.count()
    assert back.select(F.min("month")).first()[0] == report.select(F.min("month")).first()[0]


def test_workbook_goes_on_in_further_sheets(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.range(11).selectExpr("'h' as holder", "id")
    columns = [("holder", "Holder"), ("id", "Id")]
    assert write_workbooks(df, root, "holder", columns, order_by=["id"], max_rows=5).first()["rows"] == 11
    headers = {"Holder": "holder", "Id": "id"}
    back = read_workbooks(spark, root, df.schema, headers, max_rows=5).orderBy("row_seq").collect()
    assert [(r["id"], r["row_seq"]) for r in back] == [(i, i + 1) for i in range(11)]
    second = read_workbooks(spark, root, df.schema, headers, sheet="Sheet1 (2)", strict=True).collect()
    assert sorted(r["id"] for r in second) == [4, 5, 6, 7]
    with pytest.raises(Exception, match="no sheet 'Titles'"):
        read_workbooks(spark, root, df.schema, headers, sheet="Titles").collect()
    with pytest.raises(Exception, match="no column Other"):
        read_workbooks(spark, root, df.schema, {"Holder": "holder", "Other": "id"}, strict=True).collect()


def test_holder_statements_read_back(spark, sf001):
    manifest = exports.holder_statement_workbooks(spark, sf001)
    folder = os.path.dirname(manifest.inputFiles()[0].removeprefix("file://")).removesuffix("/manifest")
    statement = royalty.holder_monthly_statement(spark, sf001)
    back = read_workbooks(spark, f"{folder}/books", statement.schema, {c: c for c in statement.columns})
    assert_same_bag(spark_pandas(back.drop("source_file", "row_seq")), spark_pandas(statement))
    assert manifest.agg(F.sum("rows")).first()[0] == statement.count()


def test_recurring_texts_are_escaped_once(monkeypatch):
    escaped = []
    monkeypatch.setattr(workbooks, "_escaped", lambda text: escaped.append(text) or text)
    cells = workbooks._contents(pd.Series(["a", None, "b", "a"] * 100))
    assert sorted(escaped) == ["a", "b"]
    assert cells[0] == cells[3] != cells[2] and cells[1] == ""


def test_sheets_longer_than_a_piece_are_read_whole(tmp_path):
    path, moment = f"{tmp_path}/long.xlsx", dt.datetime(2015, 3, 7, 13, 5, 9)
    writer = workbooks.WorkbookWriter(path, ["Name", "Number", "Time"])
    for n in range(5000):
        writer.append([workbooks._content(value) for value in (f"né <{n}>" if n % 7 else None, n / 8, moment)])
    assert writer.close() == 5000
    schema = StructType([StructField("name", StringType()), StructField("number", DoubleType()), StructField("time", TimestampNTZType())])
    rows = workbooks.parse_workbook(Path(path).read_bytes(), schema, {"Name": "name", "Number": "number", "Time": "time"})
    assert rows == [[f"né <{n}>" if n % 7 else None, n / 8, moment] for n in range(5000)]
