"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it has written and keeps
their columns; the last one places their tokens in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.line_runs import delete_repeated_lines
from easel.llm.packing import pack_documents
from easel.llm.quality_rules import good_documents
from easel.llm.secret_scan import redact_secrets
from easel.llm.similar_documents import one_of_each
from easel.llm.tables import read_table, saved
from easel.llm.word_bpe import vocabulary_path


def _as_before(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs, with the length of a text that has changed."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that fail the quality rules."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without line runs that earlier documents hold, and without documents of which nothing else is left."""
    changed = delete_repeated_lines(docs)
    return _as_before(changed.where("n_removed_lines = 0 OR text RLIKE '[^ \\\\t-\\\\r]'"), docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With secrets redacted."""
    return _as_before(redact_secrets(docs), docs)


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("n-gram Jaccard join", near_copies),
    ("secret scans", secrets),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
