"""Mix sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to ``MAX_EPOCHS``
times. A document leaves its queue at a virtual finish time: the words its source has sent by
then, divided by the source's target. The mix takes documents in order of finish time until
the budget is spent, so that every source gets its target to within about a document.

No queue is sorted in one task. The shuffle order is a hash, cut into ``BUCKETS`` ranges per
source, and finish times are cut into slices; sums over those place every document without a
window over a whole source or the whole mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import stage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
BUCKETS = 4096
SLICE_BITS = 10


def word_count(text: str) -> Column:
    """Words of a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``(source, source_size, target)`` from one ``(source, source_size)`` row per source.

    Sources in code point order, null last, take ``weights`` in turn and share all words by
    weight. No target exceeds ``MAX_EPOCHS`` times its source: what a source cannot take is
    shared among the others by weight. Sources are met in order of limit per weight. One is held
    at its limit if its fair part of what is still left is no smaller; every later one then
    shares what the held ones leave.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (in_turn % len(weights) + 1).cast("int"))
    limit = (F.col("source_size") * MAX_EPOCHS).cast("double")
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
        .withColumn("total", F.sum("source_size").over(everything).cast("double"))
        .withColumn("level", level)
        .withColumn("held", F.col("limit") <= F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("held"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("held"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"),
        )
    )


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored. One row comes
    back for every input row. A null or blank text has size 0 and is never taken; a null source is
    a source of its own. Rows that repeat a ``doc_id`` are queued side by side and share its fate.
    The same rows give the same mix, however they are partitioned.
    """
    sized = stage(
        docs.select("doc_id", "source", word_count("text").alias("size")).withColumn(
            "slot", F.xxhash64(F.lit(seed), "doc_id")
        ),
        "mixing",
    )
    sized = sized.withColumn("bucket", F.pmod(F.shiftright("slot", 40), F.lit(BUCKETS)).cast("int"))
    targets = stage(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "mixing"
    )

    in_source = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sized.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source", "bucket", F.coalesce(F.sum("words").over(in_source), F.lit(0)).alias("offset"))
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
    )
    in_bucket = (
        Window.partitionBy("source", "bucket").orderBy("slot", "doc_id").rangeBetween(Window.unboundedPreceding, 0)
    )
    queued = stage(
        sized.withColumn("sent", F.sum("size").over(in_bucket))
        .join(
            offsets.withColumnRenamed("source", "of").withColumnRenamed("bucket", "at"),
            F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")),
        )
        .withColumn("sent", F.col("sent") + F.col("offset"))
        .select("doc_id", "source", "size", "source_size", "target", "sent"),
        "mixing",
    )

    epochs = [_finish_tick(epoch) for epoch in range(MAX_EPOCHS)]
    last = _last_tick(
        queued.where("size > 0").select("size", F.explode(F.array(*epochs)).alias("tick")),
        queued.agg(F.sum("size")).first()[0] or 0,
    )
    copies = sum((F.when(tick <= last, 1).otherwise(0) for tick in epochs), F.lit(0))
    return queued.select(
        "doc_id", "source", "size", "source_size", "target", F.when(F.col("size") > 0, copies).otherwise(0).alias("copies")
    )


def _finish_tick(epoch: int) -> Column:
    """Virtual finish time of a document's copy in one pass over its source, in whole ticks."""
    finish = (F.col("source_size") * epoch + F.col("sent")) / F.col("target")
    return F.floor(finish * 2 ** (3 * SLICE_BITS))


def _last_tick(entries: DataFrame, budget: int) -> int:
    """The last finish time at which what has been sent still fits the budget.

    Three passes over ``(size, tick)``, each over a slice of the one before: the words of up to
    ``2 ** SLICE_BITS`` slices per unit of time are summed, and the slice in which the budget
    runs out is cut finer. So the global order needs no sort of all entries.
    """
    left, found = budget, None
    for level in (2, 1, 0):
        inside = entries
        if found is not None:
            inside = entries.where(F.shiftright("tick", SLICE_BITS * (level + 1)) == found)
        row = (
            inside.groupBy(F.shiftright("tick", SLICE_BITS * level).alias("slice"))
            .agg(F.sum("size").alias("words"))
            .withColumn("running", F.sum("words").over(Window.orderBy("slice")))
            .where(F.col("running") > left)
            .orderBy("slice")
            .first()
        )
        if row is None:
            return 2**62
        left -= row["running"] - row["words"]
        found = row["slice"]
    return found - 1


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it, columns unchanged.

    Rows that repeat a ``doc_id`` in one source are taken equally often, those in different sources
    as often as each source needs. Texts without words are left out.
    """
    taken = (
        mix_sources(docs, weights)
        .where("copies > 0")
        .select(F.col("doc_id").alias("_taken_id"), F.col("source").alias("_taken_source"), F.col("copies").alias("_copies"))
        .distinct()
    )
    same = F.col("doc_id").eqNullSafe(F.col("_taken_id")) & F.col("source").eqNullSafe(F.col("_taken_source"))
    return (
        docs.where(F.col("text").rlike(WORD))
        .join(taken, same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(*docs.columns)
    )
