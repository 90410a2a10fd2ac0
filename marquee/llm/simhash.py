"""Near-duplicates by SimHash: fingerprints, links at a small bit distance, and their components.

Texts that share most word shingles get fingerprints that differ in few bits. Close fingerprints
are found by the pigeonhole principle: cut 64 bits into ``distance + 2`` blocks, and two
fingerprints at most ``distance`` bits apart agree on two whole blocks at least. So fingerprints are
joined on every pair of blocks, and the bit distance of what meets is checked.

Only distinct fingerprints are compared, so exact copies cost nothing. Where many distinct ones
agree on a pair of blocks, the remaining bits are cut into blocks by the same rule and joined on
those too, until a group cannot be large; no pair is lost on the way.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marquee.llm.batches import add_columns, stage, texts_of
from marquee.llm.components import smallest_reachable

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: A group of fingerprints that agree on some blocks is compared pair by pair up to this size.
GROUP_LIMIT = 256


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over word shingles, repeats included; 0 for a text without words.

    A text of fewer words than a shingle is one shingle. A bit is set if more than half of the
    shingles' hashes have it.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65_536):
        piece = np.ascontiguousarray(hashes[start : start + 65_536]).view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(piece, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def add_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``simhash``, a signed long with the fingerprint's bits."""

    def compute(batch: pa.RecordBatch) -> dict:
        prints = np.array([simhash(text, shingle_words) for text in texts_of(batch, "text")], np.uint64)
        return {"simhash": prints.view(np.int64)}

    return add_columns(docs.select(*keep, "text"), {"simhash": "bigint"}, compute, drop=("text",))


def _bits(positions) -> int:
    """A signed 64-bit mask of the given bit positions."""
    mask = sum(1 << p for p in positions)
    return mask - (1 << 64) if mask >> 63 else mask


def block_masks(positions: list[int], distance: int) -> list[int]:
    """Masks of every pair of blocks when ``positions`` are cut into ``distance + 2`` blocks."""
    blocks = [part.tolist() for part in np.array_split(np.array(positions), distance + 2)]
    return [_bits(a + b) for a, b in combinations(blocks, 2)]


def _free(mask: int) -> list[int]:
    return [p for p in range(64) if not mask >> p & 1]


def close_pairs(prints: DataFrame, distance: int = MAX_DISTANCE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """``(a, b)`` with ``a < b``: all pairs of distinct fingerprints at most ``distance`` bits apart.

    ``prints`` has one row per distinct ``simhash``. A fingerprint has a bounded number of possible
    neighbours, so pairs grow in proportion to fingerprints, whatever the size of a group.
    """
    masks = block_masks(list(range(64)), distance)
    members = prints.select("simhash", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    pairs = None
    while masks:
        members = members.withColumn("shared", F.col("simhash").bitwiseAND(F.col("mask")))
        sizes = members.groupBy("mask", "shared").count().where("count > 1")
        grouped = stage(members.join(sizes, ["mask", "shared"]), "simhash")
        finer = {mask: block_masks(_free(mask), distance) for mask in masks if len(_free(mask)) > 2 * (distance + 2)}
        small = grouped.where((F.col("count") <= group_limit) | ~F.col("mask").isin(list(finer)))
        a, b = small.select("mask", "shared", F.col("simhash").alias("a")), small.select("mask", "shared", F.col("simhash").alias("b"))
        apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        found = a.join(b, ["mask", "shared"]).where((F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")
        pairs = found if pairs is None else pairs.union(found)
        large = grouped.where((F.col("count") > group_limit) & F.col("mask").isin(list(finer)))
        present = [row[0] for row in large.select("mask").distinct().collect()]
        masks = sorted({mask | more for mask in present for more in finer[mask]})
        if masks:
            more = F.create_map(*(x for mask in present for x in (F.lit(mask), F.array(*(F.lit(mask | m) for m in finer[mask])))))
            members = large.select("simhash", F.explode(more[F.col("mask")]).alias("mask"))
    return pairs.distinct()


def _with_components(docs: DataFrame, shingle_words: int, distance: int, keep: tuple[str, ...]) -> DataFrame:
    """The columns ``keep`` of ``docs``, ``simhash``, ``root`` (one per component) and ``component_id``."""
    hashed = stage(add_simhash(docs, shingle_words, keep), "simhash")
    classes = hashed.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    pairs = close_pairs(classes.select("simhash"), distance)
    roots = smallest_reachable(pairs)
    merged = stage(
        classes.join(roots, classes.simhash == roots.node, "left").select("simhash", "first", F.coalesce("root", "simhash").alias("root")),
        "simhash",
    )
    named = merged.join(merged.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("simhash", "root", "component_id")
    return hashed.join(named, "simhash")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, simhash, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach. Null, empty and blank texts share
    fingerprint 0 and are linked like any other. A null ``doc_id`` never names a component unless
    all its members' ids are null.
    """
    return _with_components(docs, shingle_words, distance, ("doc_id",)).select("doc_id", "simhash", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` reduced to one row per component, that with the smallest ``doc_id``.

    Columns are unchanged. Null ids come last. Of rows that repeat the smallest id one stays, whether
    their texts are equal or not; a repeated id never costs another component its row.
    """
    # Ids may repeat with other texts, so a row is known by its id and a hash of its text.
    row = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    members = _with_components(docs.select("doc_id", "text", row.alias("_row")), shingle_words, distance, ("doc_id", "_row"))
    survivors = members.groupBy("root").agg(F.min(F.struct(F.isnull("doc_id"), "_row")).alias("least")).select("least._row")
    return docs.withColumn("_row", row).join(survivors, "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)
