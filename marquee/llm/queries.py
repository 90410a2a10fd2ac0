"""The operators applied to the whole tables of a folder, as ``(spark, folder)`` functions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import bpe, filter_audit, fingerprints, html_text, mixing, quality, simhash, substrings, top_k, toxicity, vectors, warc
from marquee.session import run_dir

VOCABULARY = "word_bpe_49k.json"
CRAWLED_AT = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, next to its source's target."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to deduplicated WARC archives, read these back, and summarise the records."""
    target = run_dir(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages").select("page_id", "url", "html"), target, CRAWLED_AT)
    return warc.payload_summary(warc.read_archives(spark, target))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the labels, chosen by id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    machine = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.add_toxicity(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages, html_text.train(pages))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return quality.judge(docs, model).drop("text")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare them."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the component of near-duplicates that it is in."""
    found = simhash.near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode it again, and keep digests of both."""
    return bpe.token_digests(_table(spark, folder, "documents").select("doc_id", "text"), vocabulary_path())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus from every document, and keep digests."""
    return substrings.removal_digests(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes, in every order of the filters."""
    return filter_audit.filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def closest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    whole = vectors.whole_vectors(_table(spark, folder, "embeddings"))
    return top_k.top_matches(whole, whole.where("vec_id % 50 = 0"))
