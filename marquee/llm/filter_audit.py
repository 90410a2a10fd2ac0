"""How filters interact: what each one removes in every order in which they could be applied.

A document's fate depends only on which filters it fails, its mask. Every mask stands for one wide integer
with a field for each step of each order, 1 where that step removes the document. Adding up these integers
counts all steps at once, and as a field is as wide as any count can be, none runs over into the next.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, stage, texts_of
from marquee.session import ship_package

#: Short, repetitive, shouting, marked up, and a copy; in the order of a mask's bits.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
FIELD_BYTES = 8
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MARKS = b"#$%&*|"
RESULT = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, unique_fails bigint, "
    "good_lost bigint, toxic_lost bigint, shapley bigint"
)


def failed_filters(text: bytes, code_points: int) -> int:
    """The mask of the filters that look at one text only.

    It fails A with under 50 words, B with under 65 distinct words in a hundred, C with over 5 letters A-Z in
    a hundred characters, and D with any of the characters ``#$%&*|``.
    """
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * capitals > 5 * code_points, text != text.translate(None, MARKS)
    return sum(1 << bit for bit, failed in enumerate(fails) if failed)


def document_masks(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the mask of failed filters, for each of ``docs``.

    ``part`` is the document's source. A document fails E if the same text stands under a smaller id anywhere
    in the table. A null text counts as empty, a null source as an empty name, and a row without an id never
    fails E.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        texts = texts_of(batch, "text")
        sizes = pc.fill_null(pc.utf8_length(batch.column(batch.schema.get_field_index("text"))), 0).to_pylist()
        return {"failed": list(map(failed_filters, texts, sizes)), "digest": [sha256(text).digest() for text in texts]}

    named = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text")
    masks = stage(add_columns(named, {"failed": "int", "digest": "binary"}, compute, drop=("text",)), "filter_audit")
    # The smallest id of a text is found with partial sums and joined back by id, so copies in any number
    # never meet in one task.
    first = masks.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(COPY))
    copy = F.when(F.col("doc_id").isNull() | F.col("first").isNotNull(), 0).otherwise(COPY)
    return masks.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter removes from each source, at each step of each order of the filters.

    ``docs`` has ``doc_id, text, source``; ``labels`` has ``doc_id, quality, toxic``, and a document counts as good
    or toxic if any of its labels is 1. Returns a row per ``part`` (source), ``filter_order`` and ``step``: documents ``kept`` after
    the step and ``removed`` by it; ``redundant``, failing its filter but gone before; ``unique_fails``, failing
    no other filter; ``good_lost`` and ``toxic_lost`` of those removed; and ``shapley``, what the filter removes summed over all
    orders. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    marked = labels.groupBy("doc_id").agg(*[F.max((F.col(name) == 1).cast("int")).alias(name) for name in ("quality", "toxic")])
    counts = (
        document_masks(docs).join(marked, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("docs"), *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("quality", "toxic")])
    )
    return counts.groupBy("part").applyInPandas(_steps_of_part, RESULT)


@cache
def outcomes() -> tuple[list[str], list[int]]:
    """All orders of the filters, and the wide integer of each mask."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    wide = []
    for mask in range(1 << len(FILTERS)):
        # The first filter of an order that the document fails removes it.
        steps = [next((step for step, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None) for order in orders]
        wide.append(sum(1 << 8 * FIELD_BYTES * (i * len(FILTERS) + step) for i, step in enumerate(steps) if step is not None))
    return orders, wide


def unpack(total: int) -> np.ndarray:
    """The fields of a sum of wide integers: a row per order, a column per step."""
    orders, _ = outcomes()
    return np.frombuffer(total.to_bytes(len(orders) * len(FILTERS) * FIELD_BYTES, "little"), "<i8").reshape(len(orders), -1)


def _steps_of_part(counts: pd.DataFrame) -> pd.DataFrame:
    """One row per order and step, from one part's documents counted by mask."""
    orders, wide = outcomes()
    removed, good, toxic = (unpack(sum(int(n) * wide[mask] for mask, n in zip(counts["failed"], counts[name]))) for name in ("docs", "quality", "toxic"))
    filters = np.array([[FILTERS.index(name) for name in order] for order in orders])
    failing = np.array([counts["docs"][counts["failed"] & 1 << f > 0].sum() for f in range(len(FILTERS))])
    alone = np.array([counts["docs"][counts["failed"] == 1 << f].sum() for f in range(len(FILTERS))])
    shapley = np.bincount(filters.ravel(), removed.ravel(), len(FILTERS)).astype(np.int64)
    columns = {
        "kept": counts["docs"].sum() - removed.cumsum(1),
        "removed": removed,
        "redundant": failing[filters] - removed,
        "unique_fails": alone[filters],
        "good_lost": good,
        "toxic_lost": toxic,
        "shapley": shapley[filters],
    }
    steps = np.tile(np.arange(1, len(FILTERS) + 1), len(orders))
    rows = {"part": counts["part"].iloc[0], "filter_order": np.repeat(orders, len(FILTERS)), "step": steps}
    return pd.DataFrame(rows | {name: values.ravel() for name, values in columns.items()})
