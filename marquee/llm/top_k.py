"""Exact search for the best-scoring vectors of many queries, by histograms of the scores.

Every query is scored against every vector, but scores are never kept. Each task counts them in a
histogram per query; the histograms' sum tells in which bin the k-th best score lies, and the next pass
divides that bin further. Once few enough scores reach the bin's lower edge, a last pass returns the
vectors from there on. Each task passes on its k best at most, so ties in any number stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import stage
from marquee.llm.vectors import in_portions, matrix, products, squared_length
from marquee.session import run_dir, ship_package

#: Queries whose histograms a task holds together.
QUERIES_AT_ONCE = 4096
BINS = 256
#: A last pass follows when at most this many times k scores are left; saves passes, changes no result.
FEW = 16
#: Scores computed together in a task.
CELLS = 2_000_000
NEVER = np.iinfo(np.int64).min // 2
RESULT = "query_id bigint, rank int, vec_id bigint, score bigint"


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with the vectors, ties to the smaller ``vec_id``.

    Both tables have ``vec_id`` and ``whole``, a vector of whole numbers (``vectors.whole_vectors``); other
    columns are ignored. Returns ``query_id, rank, vec_id, score``. A vector with the query's own id is no
    match; with fewer than ``k`` others, all are returned. Rows without an id take no part. A query id that
    occurs again is asked once, with the greatest of its vectors; a vector that occurs again counts again.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = stage(vectors.select(F.col("vec_id").cast("bigint"), "whole").dropna(), "top_matches")
    queries = queries.select(F.col("vec_id").cast("bigint"), "whole").dropna()
    queries = stage(queries.groupBy("vec_id").agg(F.max("whole").alias("whole")), "top_matches")
    most = vectors.agg(F.max(F.size("whole")), F.max(squared_length())).first()
    found, target = [], run_dir(spark, "top_matches")
    for portion in in_portions(queries, "vec_id", QUERIES_AT_ONCE) if most[0] else ():
        ids, asked = portion["vec_id"].to_numpy(), matrix(portion["whole"].chunk(0), most[0])
        least = _thresholds(vectors, ids, asked, k, float(most[1]))
        found.append(f"{target}/{len(found)}")
        _reaching(vectors, ids, asked, least, k).write.parquet(found[-1])
    return spark.read.schema(RESULT).parquet(*found) if found else spark.createDataFrame([], RESULT)


def _scores(batches: Iterator[pa.RecordBatch], ids: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids of some vectors and their scores, a row per query, until all of a task's vectors are through."""
    step = max(CELLS // len(ids), 1)
    for batch in batches:
        for start in range(0, len(batch), step):
            some = batch.slice(start, step)
            others = some.column(0).to_numpy(zero_copy_only=False)
            scores = products(asked, matrix(some.column(1), asked.shape[1]))
            at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
            own = np.flatnonzero(ids[at] == others)
            scores[at[own], own] = NEVER
            yield others, scores


def _thresholds(vectors: DataFrame, ids: np.ndarray, asked: np.ndarray, k: int, longest: float) -> np.ndarray:
    """For each query a score that at least ``k`` vectors reach, and few more unless they tie."""
    spark = vectors.sparkSession
    # No inner product exceeds the product of both lengths.
    reach = np.ceil(np.sqrt((asked.astype(float) ** 2).sum(1) * longest) * (1 + 1e-9)).astype(np.int64) + 1
    low, high, above = -reach, reach, np.zeros(len(ids), np.int64)
    shift = np.ceil(np.log2((2 * reach + 1) / BINS)).clip(0).astype(np.int64)
    open_ = np.ones(len(ids), bool)
    while open_.any():
        at = np.flatnonzero(open_)
        held = spark.sparkContext.broadcast((ids, asked, at, low[at], high[at], shift[at], k - above[at]))
        bins = vectors.mapInArrow(lambda batches, held=held: _histograms(batches, *held.value), "query int, bin int, many bigint")
        from_top = Window.partitionBy("query").orderBy(F.desc("bin"))
        reached = (
            bins.groupBy("query", "bin").agg(F.sum("many").alias("many"))
            .withColumn("total", F.sum("many").over(from_top))
            .join(F.broadcast(spark.createDataFrame(enumerate((k - above[at]).tolist()), "query int, needed bigint")), "query")
            .where("total >= needed")
            .groupBy("query").agg(F.max_by(F.struct("bin", "many", "total"), "bin").alias("at"))
            .select("query", "at.*")
            .toPandas()
        )
        held.unpersist()
        open_[:] = False  # a query with fewer than k vectors takes them all
        who = at[reached["query"].to_numpy(np.int64)]
        low[who] += reached["bin"].to_numpy(np.int64) << shift[who]
        high[who] = np.minimum(high[who], low[who] + (1 << shift[who]))
        from_here = above[who] + reached["total"].to_numpy(np.int64)
        above[who] = from_here - reached["many"].to_numpy(np.int64)
        open_[who] = (shift[who] > 0) & (from_here > FEW * k)
        shift[who] = np.maximum(shift[who] - int(np.log2(BINS)), 0)
    return low


def _histograms(batches: Iterator[pa.RecordBatch], ids, asked, at, low, high, shift, needed) -> Iterator[pa.RecordBatch]:
    """Scores counted by bin. Bins below a task's own k-th best can't hold that of all, and are left out."""
    counts = np.zeros(len(at) * BINS, np.int64)
    for _, scores in _scores(batches, ids, asked):
        scores = scores[at]
        query, vector = np.nonzero((scores >= low[:, None]) & (scores < high[:, None]))
        bins = (scores[query, vector] - low[query]) >> shift[query]
        counts += np.bincount(query * BINS + bins, minlength=len(counts))
    counts = counts.reshape(-1, BINS)
    better = np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
    query, bin_ = np.nonzero((counts > 0) & (better < needed[:, None]))
    yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(bin_, pa.int32()), pa.array(counts[query, bin_])], ["query", "bin", "many"])


def _reaching(vectors: DataFrame, ids: np.ndarray, asked: np.ndarray, least: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best of the vectors whose score is at least the query's threshold."""
    held = vectors.sparkSession.sparkContext.broadcast((ids, asked, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, least = held.value
        best = np.zeros((3, 0), np.int64)
        for others, scores in _scores(batches, ids, asked):
            query, vector = np.nonzero(scores >= least[:, None])
            best = np.hstack([best, [query, others[vector], scores[query, vector]]])
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            place = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
            best = best[:, place < k]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["query_id", "vec_id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        vectors.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
