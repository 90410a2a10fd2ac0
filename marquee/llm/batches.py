"""Shared plumbing: Python code over Arrow batches of texts, and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee.session import run_dir, ship_package

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}

Columns = dict[str, Sequence]


def texts_of(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's values as UTF-8 bytes; null counts as empty.

    ``bytes.split`` and ``bytes.lower`` treat exactly the ASCII white space and the letters
    A-Z, which is what a word and its lower case mean in this package.
    """
    values = batch.column(batch.schema.get_field_index(column))
    return [value or b"" for value in values.cast(pa.binary()).to_pylist()]


def add_columns(
    df: DataFrame,
    new: dict[str, str],
    compute: Callable[[pa.RecordBatch], Columns],
    drop: Sequence[str] = (),
) -> DataFrame:
    """``df`` with the columns ``new`` (name to SQL type) that ``compute`` returns per batch.

    Spark cuts batches by rows and bytes, so a task holds a bounded piece of the table. A new
    column replaces an input column of the same name; ``drop`` names inputs to leave out.
    """
    ship_package(df.sparkSession)
    kept = [f for f in df.schema.fields if f.name not in new and f.name not in drop]
    names = [f.name for f in kept] + list(new)
    schema = T.StructType(kept + T._parse_datatype_string(", ".join(f"`{k}` {v}" for k, v in new.items())).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(batch)
            arrays = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            arrays += [pa.array(made[name], ARROW_TYPES[kind]) for name, kind in new.items()]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return df.mapInArrow(run, schema)


def stage(df: DataFrame, job: str, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    That cuts the lineage, so what follows neither repeats this work nor loses it with an
    executor.
    """
    spark = spark or df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
