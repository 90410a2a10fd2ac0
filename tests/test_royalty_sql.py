"""Each royalty query against its reference SQL, on the small tables and the odd ones."""

import os
import tempfile

import pytest

from marquee.plans import reference_sql, royalty, sql_names
from tests.compare import assert_same_bag, duckdb_result, spark_pandas

ROYALTY = [n for n in sql_names() if hasattr(royalty, n)]


@pytest.fixture(scope="module")
def odd_dated(spark, odd_dir) -> str:
    """The odd tables without undated cost entries, which must fail every query that reads costs."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(odd_dir):
        if name != "recoup_costs.parquet":
            os.symlink(os.path.join(odd_dir, name), os.path.join(folder, name))
    costs = spark.read.parquet(f"{odd_dir}/recoup_costs.parquet").where("entry_date is not null").toPandas()
    costs.to_parquet(f"{folder}/recoup_costs.parquet", index=False)
    return folder


@pytest.mark.parametrize("name", ROYALTY)
def test_matches_reference_sql(spark, sf001, name):
    compare(spark, sf001, name)


@pytest.mark.parametrize("name", ROYALTY)
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, odd_dated, name):
    try:
        compare(spark, odd_dir, name)
    except Exception as err:
        if "null entry_date" not in str(err):
            raise
        compare(spark, odd_dated, name)


def compare(spark, folder: str, name: str) -> None:
    expected = duckdb_result(folder, reference_sql(name))
    actual = spark_pandas(getattr(royalty, name)(spark, folder))
    assert list(actual.columns) == list(expected.columns)
    assert_same_bag(actual, expected)
