"""Staging parsed inputs so that reruns skip parsing.

A staged table is plain Parquet. Spark's file committer writes the ``_SUCCESS`` marker
only after every task's output is committed, so a folder without it is a run that stopped
part way; such a folder is never reused and is overwritten by the next run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.session import hadoop_path_exists

SUCCESS_MARKER = "_SUCCESS"


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a fully committed table."""
    return hadoop_path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def staged(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    schema: StructType,
    reuse: bool,
) -> DataFrame:
    """The table at ``path`` when ``reuse`` is on and it is complete; else build and stage it.

    Reading back with the declared schema keeps types identical between runs.
    """
    if not (reuse and is_complete(spark, path)):
        build().write.mode("overwrite").parquet(path)
    return spark.read.schema(schema).parquet(path)
