"""The corpus operators over the tables of a data folder, with the parameters used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.llm import (curve_packing, language_id, line_dedup, near_copies, sharding, source_mixing, top_k_search,
                         toxicity, warc, whitening)
from airshed.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without lines that occur elsewhere first, and how many lines went."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    pieces = curve_packing.pack(_table(spark, sf_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash of every document and the group of near copies that it belongs to."""
    groups = near_copies.near_copy_groups(_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in a stream that keeps its sources at their target weights."""
    return source_mixing.mix(_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth of the labels."""
    docs = _table(spark, sf_dir, "documents")
    scores = toxicity.score(docs, toxicity.fit(docs, _table(spark, sf_dir, "labels")))
    return scores.select("doc_id", toxicity.held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned without the held-out quarter."""
    docs = _table(spark, sf_dir, "documents")
    found = language_id.identify(docs, language_id.fit(docs))
    return found.select("doc_id", toxicity.held_out(F.col("doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """24 shards of near-equal bytes, with equal texts in one shard."""
    dealt = sharding.shard_documents(_table(spark, sf_dir, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches by inner product of every fiftieth vector among all vectors."""
    vectors = _table(spark, sf_dir, "embeddings").select("vec_id", top_k_search.quantised(F.col("embedding")).alias("weights"))
    return top_k_search.search(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the eight leading principal components, each with unit variance."""
    vectors = _table(spark, sf_dir, "embeddings")
    fitted = whitening.fit(vectors)
    found = whitening.whiten(vectors, fitted)
    error = whitening.identity_error(vectors, fitted) if fitted else None
    return found.select("vec_id", "component", F.lit(fitted and fitted.n).cast("long").alias("n"), "deviation", "whitened",
                        "explained", F.lit(error).cast("double").alias("identity_error"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What WARC archives of all pages hold of each, read back after writing them."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, sf_dir, "pages"), path)
    return warc.page_digests(warc.read_records(spark, path))
