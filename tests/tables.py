"""Write small hand-built tables as Parquet, named and typed like the real inputs."""

from __future__ import annotations

import tempfile

from marquee import schemas


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows with its declared schema; returns the folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, schema in schemas.INPUTS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
