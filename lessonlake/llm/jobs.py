"""The operators over a folder of Parquet tables, with production parameters and digests of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlake.llm import (chat, hash_search, language, line_dedup, mixing, ngram_join, norm_search, packing,
                            token_files, toxicity, vector_blocks, warc)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vectors(spark: SparkSession, folder: str) -> DataFrame:
    rows = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return rows.filter(vector_blocks.usable(F.col("vector")))


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest exact inner products of every hundredth embedding with all others, on a grid of 1/1024."""
    grid = F.transform("vector", lambda x: F.floor(x * 1024).cast("double"))
    vectors = _vectors(spark, folder).select("vec_id", grid.alias("vector"))
    return norm_search.top_products(vectors, vectors.filter("vec_id % 100 = 0"), 10)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), 3, 90)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit(docs.filter(~held_out))
    return language.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    pages = warc.read_archives(warc.write_archives(_table(spark, folder, "pages")))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents written to compact files and read back."""
    files = token_files.write_token_files(_table(spark, folder, "documents"))
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of passages of fifty words and more."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents"))


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest neighbours of every twentieth embedding."""
    vectors = _vectors(spark, folder).filter(F.exists("vector", lambda x: x != 0))
    return hash_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def chat_job(conversations: DataFrame) -> DataFrame:
    """All conversations as chat training texts, read back."""
    return chat.read_back(chat.format_trees(chat.thread_as_tree(conversations)))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is; a fifth of the documents is held out from learning."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.fit(docs, labels.filter(~held_out).select("doc_id", F.col("toxic").alias("label")))
    return toxicity.predict(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
