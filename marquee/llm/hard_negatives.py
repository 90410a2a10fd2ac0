"""Hard negatives: vectors of other labels that are nearly as close to an anchor as its positives.

All vectors are packed into cover trees, a bounded number in each, and written to the shared folder.
Anchors go to every tree in bounded portions: first for their positives, the closest vectors of the same
label, then for vectors of other labels whose score falls into the window below each positive's.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import stage
from marquee.llm.cover_tree import Best, CoverTree, descend
from marquee.llm.vectors import in_portions, matrix
from marquee.session import run_dir, ship_package

TREE_SIZE = 2048
ANCHORS_AT_ONCE = 8192
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"

Windows = tuple[np.ndarray, np.ndarray]


def plant_trees(vectors: DataFrame) -> DataFrame:
    """Cover trees over all ``vectors`` (``vec_id, label, whole``), one ``tree`` a row."""
    width = vectors.agg(F.max(F.size("whole"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TREE_SIZE):
                ids, labels, whole = batch.slice(start, TREE_SIZE).columns
                tree = CoverTree.build(ids.to_numpy(zero_copy_only=False), labels.to_numpy(zero_copy_only=False), matrix(whole, width))
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tree)], pa.binary())], ["tree"])

    # Vectors of one label stand together, so that most trees have a single label and can be left out whole.
    return vectors.sortWithinPartitions("label").mapInArrow(run, "tree binary")


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 5, margin: tuple[int, int] = (80, 100)) -> DataFrame:
    """The ``k`` hardest negatives for each of the ``positives`` closest vectors of an anchor's label.

    Both tables have ``vec_id, label, whole``, the last a vector of whole numbers; other columns are ignored.
    The score is the inner product with the anchor. A negative has another label and a score from
    ``margin[0]`` to ``margin[1]`` hundredths of the positive's. Higher scores come first, then smaller ids.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; a positive without
    negatives gives no row. Rows with a null take no part. An anchor id that occurs again is used once, with
    the greatest of its labels; vectors with the anchor's own id are never its matches, and another vector that
    occurs again counts again.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    columns = F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "whole"
    trees = stage(plant_trees(vectors.select(*columns).dropna()), "hard_negatives")
    once = anchors.select(*columns).dropna().groupBy("vec_id").agg(F.max(F.struct("label", "whole")).alias("at"))
    anchors = stage(once.select("vec_id", "at.*"), "hard_negatives")
    found, target = [], run_dir(spark, "hard_negatives")
    for portion in in_portions(anchors, "vec_id", ANCHORS_AT_ONCE):
        any_score = np.full((len(portion), 1), -(2**62)), np.full((len(portion), 1), 2**62)
        near = _best(_search(trees, portion, any_score, positives, same_label=True), positives).toPandas()
        windows = _windows(near, len(portion), positives, margin)
        negatives = _best(_search(trees, portion, windows, k, same_label=False), k)
        near["anchor_id"] = portion["vec_id"].to_numpy()[near["anchor"]]
        near["window"] = near["rank"] - 1
        pairs = spark.createDataFrame(
            near[["anchor", "window", "anchor_id", "vec_id", "score"]], "anchor int, window int, anchor_id bigint, positive_id bigint, positive_score bigint"
        )
        found.append(f"{target}/{len(found)}")
        negatives.join(F.broadcast(pairs), ["anchor", "window"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        ).write.parquet(found[-1])
    return spark.read.schema(RESULT).parquet(*found) if found else spark.createDataFrame([], RESULT)


def _windows(near, many: int, positives: int, margin: tuple[int, int]) -> Windows:
    """The scores that a negative may have for each anchor and positive; none where there is no positive."""
    low, high = np.ones((many, positives), np.int64), np.zeros((many, positives), np.int64)
    at = near["anchor"], near["rank"] - 1
    score = near["score"].to_numpy(np.int64)
    low[at], high[at] = -(-margin[0] * score // 100), margin[1] * score // 100
    return low, high


def _search(trees: DataFrame, portion: pa.Table, windows: Windows, k: int, same_label: bool) -> DataFrame:
    """Each task's ``k`` best matches per anchor (its place in ``portion``) and window."""
    whole = portion["whole"].chunk(0)
    asked = matrix(whole, int(whole.value_lengths().to_numpy(zero_copy_only=False).max()))
    held = trees.sparkSession.sparkContext.broadcast((portion["vec_id"].to_numpy(), portion["label"].to_numpy(), asked, *windows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, asked, low, high = held.value
        best = [Best(*window, k) for window in zip(low, high)]
        for batch in batches:
            for packed in batch.column(0):
                tree = pickle.loads(packed.as_py())
                present = np.unique(tree.labels)
                # A tree without any label that is asked for is left out whole.
                useful = np.isin(labels, present) if same_label else (labels != present[0]) | (len(present) > 1)
                for i in np.flatnonzero(useful):
                    descend(tree, asked[i], ids[i], labels[i], same_label, best[i])
        found = [(i, w, *match) for i, anchor in enumerate(best) for w, matches in enumerate(anchor.found) for match in matches.T]
        rows = np.array(found, np.int64).reshape(-1, 4).T
        kinds = pa.int32(), pa.int32(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(row, kind) for row, kind in zip(rows, kinds)], ["anchor", "window", "vec_id", "score"])

    return trees.mapInArrow(run, "anchor int, window int, vec_id bigint, score bigint")


def _best(matches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all tasks' matches, ranked from 1."""
    best_first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
