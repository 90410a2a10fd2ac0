"""Cut passages that already stand earlier in the corpus, by seed and extend.

A passage of ``WINDOW`` words that occurs twice holds the same winnowed seed both times: the
smallest hash among its runs of ``SEED`` words. So documents first meet on seeds, about one in
seven words. A seed that occurs once ends there. Around every other seed the match is extended to
both sides, to all passages of ``WINDOW`` words that picked this seed, and these meet on their own
hashes. What overlaps joins up to maximal repeats; a passage stays where it occurs first.

Neither step pairs occurrences with each other. Each hash keeps its first place and a count, which
Spark sums up before it shuffles, so a passage that a third of all documents share costs one row per
task. The result goes back to its own document alone, and the others know by its absence that they
hold a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.batches import add_columns, texts_of
from marquee.llm.winnowing import picks, rolling_hashes
from marquee.session import ship_package

WINDOW = 20
SEED = 8


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, text.split()), np.uint64)


def seed_of_passages(words: np.ndarray, window: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``seed`` words, and where the seed of each passage starts."""
    hashes = rolling_hashes(words, seed)
    if len(words) < window:
        return hashes, np.empty(0, np.int64)
    return hashes, picks(hashes, window - seed + 1)


def _places(batch: pa.RecordBatch, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """``(hash, doc_id, at)`` rows from the hashes and places found in each row of ``batch``."""
    row = np.repeat(np.arange(len(found)), [len(places) for _, places in found])
    hashes = np.concatenate([h for h, _ in found] or [np.empty(0, np.uint64)]).view(np.int64)
    places = np.concatenate([p for _, p in found] or [np.empty(0, np.int64)])
    ids = batch.column(batch.schema.get_field_index("doc_id")).take(pa.array(row))
    return pa.RecordBatch.from_arrays([pa.array(hashes), ids, pa.array(places.astype(np.int32))], ["hash", "doc_id", "at"])


def _as_array(batch: pa.RecordBatch, column: str) -> list[np.ndarray]:
    values = batch.column(batch.schema.get_field_index(column))
    return [np.empty(0, np.int32) if v.values is None else v.values.to_numpy() for v in values]


def _by_document(firsts: DataFrame, name: str) -> DataFrame:
    return firsts.groupBy(F.col("first.doc_id").alias(f"{name}_id")).agg(F.collect_list("first.at").alias(name))


def cut_repeats(docs: DataFrame, window: int = WINDOW, seed: int = SEED) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_words`` and ``n_removed``.

    A word goes if it lies in a passage of ``window`` consecutive words that also starts earlier:
    in a document with a smaller ``doc_id``, or further up in the same one. Passages are judged on
    the input, not on what is left. Between words that stay neighbours the white space is kept;
    where something was cut, and nowhere else, one line break or space joins the parts. Texts from
    which nothing is cut stay as they are; a null text has no words and becomes empty.

    Ids are meant to be unique. Rows that repeat one count as one document: equal texts are all kept.
    A null id comes before all others. Other columns are passed on.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("n_words", "n_removed")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in texts_of(batch, "text"):
                hashes, chosen = seed_of_passages(word_hashes(text), window, seed)
                places = np.unique(chosen)
                found.append((hashes[places], places))
            yield _places(batch, found)

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, single in zip(texts_of(batch, "text"), _as_array(batch, "single")):
                words = word_hashes(text)
                starts = _shared(words, single, window, seed)
                found.append((rolling_hashes(words, window)[starts], starts))
            yield _places(batch, found)

    def cut(batch: pa.RecordBatch) -> dict:
        out = {"text": [], "n_words": [], "n_removed": []}
        for text, single, first in zip(texts_of(batch, "text"), _as_array(batch, "single"), _as_array(batch, "first")):
            words = word_hashes(text)
            gone = np.setdiff1d(_shared(words, single, window, seed), first)
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, gone, 1)
            np.add.at(edges, gone + window, -1)
            removed = np.cumsum(edges[:-1]) > 0
            out["text"].append(_without(text, removed) if len(gone) else text)
            out["n_words"].append(len(words))
            out["n_removed"].append(int(removed.sum()))
        return out

    place = f"hash long, doc_id {id_type}, at int"
    first = F.min(F.struct("doc_id", "at")).alias("first")
    single = _by_document(
        docs.select("doc_id", "text").mapInArrow(seeds, place).groupBy("hash").agg(first, F.count("*").alias("n")).where("n = 1"), "single"
    )
    marked = docs.join(single, F.col("doc_id").eqNullSafe(F.col("single_id")), "left").drop("single_id")
    earliest = _by_document(marked.mapInArrow(passages, place).groupBy("hash").agg(first), "first")
    judged = marked.join(earliest, F.col("doc_id").eqNullSafe(F.col("first_id")), "left").drop("first_id")
    return add_columns(judged, {"text": "string", "n_words": "bigint", "n_removed": "bigint"}, cut, drop=("single", "first")).select(
        *docs.columns, "n_words", "n_removed"
    )


def _shared(words: np.ndarray, single: np.ndarray, window: int, seed: int) -> np.ndarray:
    """Starts of the passages whose seed occurs more than once."""
    _, chosen = seed_of_passages(words, window, seed)
    alone = np.zeros(len(words) + 1, bool)
    alone[single] = True
    return np.flatnonzero(~alone[chosen])


def _without(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the removed words, what is left between them as it was."""
    raw = np.frombuffer(text, np.uint8)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    ends = np.flatnonzero(~blank & np.concatenate([blank[1:], [True]])) + 1
    kept = np.concatenate([[False], ~removed, [False]])
    heads, tails = np.flatnonzero(kept[1:-1] & ~kept[:-2]), np.flatnonzero(kept[1:-1] & ~kept[2:])
    parts = [text[starts[a] : ends[b]] for a, b in zip(heads, tails)]
    gaps = [b"\n" if b"\n" in text[ends[b] : starts[a]] else b" " for b, a in zip(tails, heads[1:])]
    return b"".join(x for pair in zip(parts, [*gaps, b""]) for x in pair)


def removal_digests(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256``: the digest is of the kept words joined by one space."""
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut_repeats(docs.select("doc_id", "text"), window).select(
        "doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256")
    )
