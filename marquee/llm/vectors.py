"""Vectors of whole numbers, and bounded portions of queries that executors compare with all of them.

Components are scaled and rounded down first. Inner products are then whole numbers, so a score is the
same on every machine and ties are real ties.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256


def whole_vectors(df: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``df`` with ``vector`` replaced by ``whole``: every component times ``scale``, rounded down.

    Rows without a vector, or with a component that is null or not finite, take no part.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return df.where(F.col(vector).isNotNull() & finite).withColumn("whole", whole).drop(vector)


def squared_length(whole: str = "whole") -> Column:
    return F.aggregate(whole, F.lit(0.0), lambda total, x: total + x.cast("double") * x)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector, ``width`` wide; what a shorter vector lacks counts as 0."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``left`` with every row of ``right``."""
    largest = [float(np.abs(side).max(initial=0)) for side in (left, right)]
    if largest[0] * largest[1] * left.shape[1] < 2**53:
        # Up to here floating point holds every whole number, and multiplies much faster.
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left @ right.T


def in_portions(queries: DataFrame, key: str, at_once: int) -> Iterator[pa.Table]:
    """The rows of ``queries``, about ``at_once`` at a time, sorted by ``key``.

    ``key`` must be unique, as portions are dealt by its hash. Read ``queries`` from a stored table.
    """
    portions = ceil(queries.count() / at_once)
    for portion in range(portions):
        rows = queries.where(F.pmod(F.xxhash64(key), F.lit(portions)) == portion).toArrow()
        if len(rows):
            yield rows.combine_chunks().sort_by(key)
