"""A training corpus from raw documents: language, repeated passages, near copies, source mix, packed sequences.

Every stage takes (spark, docs, sf_dir) and works on all rows that the stage
before it kept. ``run`` stores each stage's result below the cluster's shared
folder, so a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lessonlake.llm import language, line_dedup, mixing, ngram_join, packing
from lessonlake.sources.storage import cut_lineage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that read like one of the labelled languages; those without any letter go."""
    found = language.predict(docs, language.fit(docs))
    return found.filter("lang_pred <> 'und' and score >= 0.5").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deletes later copies of passages, and documents of which nothing else is left."""
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.filter("removed_lines = 0 or trim(text) <> ''").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of every group of near copies."""
    groups = ngram_join.similar_documents(docs)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or thins the documents of each source to its share of the mix."""
    return mixing.repeated(mixing.mix(docs)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lays the token ids of all documents into training sequences."""
    return packing.pack(docs)


STAGES = [("language", known_language), ("line dedup", without_repeats), ("near duplicates", one_of_each_group),
          ("source mix", mixed_sources), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder, each one's result written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
