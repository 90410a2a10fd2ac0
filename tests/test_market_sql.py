"""Each market query against its reference SQL, on the small tables and the odd ones."""

import os

import pytest

from marquee.plans import market, reference_sql, sql_names
from tests.compare import assert_same_bag, duckdb_result, spark_pandas

MARKET = [n for n in sql_names() if hasattr(market, n)]


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", MARKET)
def test_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    expected = duckdb_result(folder, reference_sql(name))
    actual = spark_pandas(getattr(market, name)(spark, folder))
    assert list(actual.columns) == list(expected.columns)
    assert_same_bag(actual, expected, rel=1e-9, abs_=1e-9)
