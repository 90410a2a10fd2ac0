"""Winnowed fingerprints of documents, and how alike two fingerprints are.

A fingerprint lists hashes of ``GRAM`` code points, one at least per ``WINDOW`` of them, each with
its position. Any stretch of ``GRAM + WINDOW - 1`` code points that two texts share gives both a
common hash, wherever it stands; sharing less than ``GRAM`` code points gives none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns, texts_of
from marquee.llm.winnowing import picks, rolling_hashes, scrambled
from marquee.session import ship_package

GRAM = 20
WINDOW = 40
#: Stands for a null id, so that null ids come first.
LOWEST = -(2**63)


def fingerprint(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits) and positions of the picked grams, in text order.

    A text shorter than ``gram`` is one gram of its own; an empty text has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = rolling_hashes(scrambled(points.astype(np.uint64) + np.uint64(1)), min(gram, max(len(points), 1)))
    chosen = np.unique(picks(hashes, window))
    return (hashes[chosen] >> np.uint64(32)).astype(np.uint32), chosen


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints' hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    if not len(a) and not len(b):
        return 1.0
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def written(hashes: np.ndarray, positions: np.ndarray) -> str:
    """A fingerprint as text: twelve hex digits per pick.

    Eight are the hash and four the step from the pick before, which is never over the window.
    """
    records = np.empty(len(hashes), [("hash", ">u4"), ("step", ">u2")])
    records["hash"], records["step"] = hashes, np.diff(positions, prepend=0)
    return records.tobytes().hex()


def add_fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with a ``fingerprint`` of each ``text``; a null text counts as empty."""

    def compute(batch: pa.RecordBatch) -> dict:
        texts = (text.decode("utf-8", "replace") for text in texts_of(batch, "text"))
        return {"fingerprint": [written(*fingerprint(text, gram, window)) for text in texts]}

    return add_columns(docs, {"fingerprint": "string"}, compute)


def half_replaced(text: str, donor: str) -> str:
    """``text`` with its second half replaced by as many first code points of ``donor``, or all."""
    half = len(text) // 2
    return text[: len(text) - half] + donor[:half]


COMPARED = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}
COMPARED_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Fingerprint each text and an edited copy of it, and tell how alike they are.

    The edited copy has the second half replaced by the start of the next document's text, in
    ascending ``doc_id``; the first follows the last. ``near_edited`` and ``near_next`` are the
    likeness to the edited copy and to the next document. Null texts are empty, null ids come
    first, and rows that share an id are ordered by text. A single document follows itself.

    Texts are shuffled once. Ids are cut into ranges at their quantiles, one per shuffle
    partition. The first document of each range is also sent, as a guest, to the end of the range
    before it. Each sorted range then streams through one pass that holds two texts at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST)).alias("key"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)] or [1.0]
    cuts = sorted(set(docs.agg(F.percentile_approx("key", shares, 20 * ranges)).first()[0] or []))
    placed = docs.withColumn(
        "part", F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda low: low <= F.col("key")))
    )
    firsts = dict(sorted(placed.groupBy("part").agg(F.min("key")).collect()))
    filled = list(firsts)
    before = [0] * (len(cuts) + 1)
    for i, number in enumerate(filled):
        before[number] = filled[i - 1]
    own = F.struct("part", F.lit(False).alias("guest"))
    visit = F.struct(F.get(F.array(*map(F.lit, before)), F.col("part")).alias("part"), F.lit(True).alias("guest"))
    streams = (
        placed.withColumn("seat", F.explode(F.when(F.col("key").isin(list(firsts.values())), F.array(own, visit)).otherwise(F.array(own))))
        .select("doc_id", "key", "text", "seat.part", "seat.guest")
        .repartitionById(ranges, "part")
        .sortWithinPartitions("part", "guest", "key", "text")
        .select("doc_id", "text", "part", "guest")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            texts = (text.decode("utf-8", "replace") for text in texts_of(batch, "text"))
            for doc_id, text, part, guest in zip(batch.column(0).to_pylist(), texts, *(batch.column(i).to_pylist() for i in (2, 3))):
                own = fingerprint(text, gram, window)
                if held and held[3] == part and not held[4]:
                    rows.append(_compared(*held[:3], text, own, gram, window))
                held = (doc_id, text, own, part, guest)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), COMPARED.values())], list(COMPARED))

    return streams.mapInArrow(compare, COMPARED_SCHEMA)


def _compared(doc_id, text, own, next_text, following, gram, window) -> tuple:
    edited = half_replaced(text, next_text)
    changed = fingerprint(edited, gram, window)
    return (
        doc_id,
        len(text),
        hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        written(*own),
        written(*changed),
        likeness(own[0], changed[0]),
        likeness(own[0], following[0]),
    )
