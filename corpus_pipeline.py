"""From raw documents to packed training sequences.

Each stage reads what the one before it kept: poor texts go, then texts that
fail the quality rules, then near duplicates, then passages that repeat across
documents; what is left is packed into sequences.  Between stages the rows are
stored as Parquet below the session's checkpoint folder, until the next stage is
through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import ngram_join, packing, quality_classifier, quality_rules, repeated_text
from tillwise.session import materialize, scratch_tables
from tillwise.sources.tables import read_table


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.drop_poor_documents(docs, read_table(spark, sf_dir, "labels"))


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose source does."""
    return quality_rules.filter_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has as well."""
    return repeated_text.remove_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all documents out in training sequences, with their tokens."""
    return packing.pack(packing.token_pieces(docs, with_ids=True))


STAGES = [
    ("quality classifier", classify),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    read: list[str] = []
    for name, stage in STAGES:
        with scratch_tables(spark) as made:
            docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            written = made.pop()
            made += read
            read = [written]
    return docs
