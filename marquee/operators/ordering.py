"""Global row positions without funnelling rows through one task.

A window ordered over a whole table runs in a single partition. Here rows are range
partitioned by the order key, numbered inside each partition, and offset by the sizes of
the partitions before them; only one count per partition reaches the driver.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import shared_dir


def positions(df: DataFrame, key: str, name: str = "position") -> tuple[DataFrame, int]:
    """``(key, position)`` for a unique ``key``: its 0-based rank in ascending order.

    Returns the table and the number of rows. The numbered keys are checkpointed to the
    shared folder, so the partition counts and the numbering always agree even if a
    stage is recomputed.
    """
    spark = df.sparkSession
    shared_dir(spark)
    keys = df.select(key).repartitionByRange(F.col(key)).sortWithinPartitions(key)

    def number(batches):
        part = TaskContext.get().partitionId()
        seen = 0
        for pdf in batches:
            out = pdf.assign(_part=part, _local=range(seen, seen + len(pdf)))
            seen += len(pdf)
            yield out

    schema = f"`{key}` {dict(keys.dtypes)[key]}, _part int, _local long"
    numbered = keys.mapInPandas(number, schema).checkpoint(eager=True)
    counts = sorted(
        (r["_part"], r["count"]) for r in numbered.groupBy("_part").count().collect()
    )
    offsets, total = [], 0
    for part, count in counts:
        offsets.append((part, total))
        total += count
    offset_df = spark.createDataFrame(offsets, "_part int, _offset long")
    placed = numbered.join(F.broadcast(offset_df), "_part").select(
        key, (F.col("_offset") + F.col("_local")).alias(name)
    )
    return placed, total


def contiguous_folds(position: str, n: int, k: int) -> F.Column:
    """Fold number 1..k of a 0-based position when n rows are cut into k contiguous folds.

    The first ``n mod k`` folds hold one extra row.
    """
    q, m = divmod(n, k)
    pos = F.col(position)
    big = (q + 1) * m
    if q == 0:
        return (pos + 1).cast("int")
    return F.when(pos < big, F.floor(pos / (q + 1)) + 1).otherwise(
        F.floor((pos - big) / q) + m + 1
    ).cast("int")
