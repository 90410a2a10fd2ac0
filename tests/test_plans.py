"""Plan shape: relational operators stay in the JVM and scale out; results ignore partitioning."""

import pytest

from marquee.plans import market, royalty
from tests.compare import assert_same_bag, spark_pandas

RELATIONAL = [
    royalty.clean_sales,
    royalty.sales_with_fx,
    royalty.royalty_split,
    royalty.payment_owed,
    royalty.accrual_report,
    royalty.title_running_totals,
    royalty.top_titles_per_month,
    royalty.unrecouped_balances,
    market.pairwise_correlations,
    market.mean_normalized_features,
    market.training_table,
]
PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroups")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", RELATIONAL, ids=lambda q: q.__name__)
def test_no_python_in_relational_plans(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize(
    "query", [royalty.payment_owed, royalty.title_running_totals, royalty.top_titles_per_month],
    ids=lambda q: q.__name__,
)
def test_windows_are_partitioned(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for line in plan.splitlines():
        if "Window [" in line:
            # A window node lists its partition keys after the function list.
            assert "], [" in line and "], []," not in line, line


def test_date_filter_reaches_every_feed_scan(spark, sf001):
    plan = _plan(royalty.clean_sales(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 3
    for scan, column in zip(scans, ["download_date", "download_date", "transaction_date"]):
        assert f"DataFilters: [isnotnull({column}" in scan, scan


@pytest.mark.parametrize("query", [royalty.payment_owed, royalty.accrual_report],
                         ids=lambda q: q.__name__)
def test_results_do_not_depend_on_partitioning(spark, sf001, query):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_pandas(query(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_pandas(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_bag(few, many)
