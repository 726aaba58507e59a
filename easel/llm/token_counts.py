"""Token totals of a corpus for every context limit, from one exact histogram of lengths."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.llm.tables import read_table, saved
from easel.llm.word_bpe import library_encoder, vocabulary_path

# Lengths in one block of the histogram; blocks are summed apart and then joined.
BLOCK = 4096


def length_histogram(docs: DataFrame, path: str) -> DataFrame:
    """How many documents have each encoded length: (n_tokens, n_docs).

    A null or blank text has length 0. Every row counts, repeated ones too. Of an
    empty table the histogram is empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(path)
        lengths: Counter[int] = Counter()
        for batch in batches:
            lengths.update(len(encoder.encode(text.as_py())) // 4 for text in batch.column(0))
        yield pa.RecordBatch.from_pydict({"n_tokens": pa.array(lengths.keys(), pa.int64()), "n_docs": pa.array(lengths.values(), pa.int64())})

    partial = docs.select("text").mapInArrow(count, "n_tokens long, n_docs long")
    return partial.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit.

    For limit n_tokens: docs_longer and tokens_longer are the documents beyond
    it and their tokens; tokens_kept is what is left of the corpus when every
    document is cut there; share_whole is the share of documents that fit, so
    the q-quantile of lengths is the first n_tokens whose share_whole is >= q.
    """
    histogram = saved(histogram, "lengths").withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    blocks = histogram.groupBy("block").agg(F.sum("n_docs").alias("block_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("block_tokens"))
    # One row per block: a few even for documents of millions of tokens.
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_docs").over(above), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("block_tokens").over(above), F.lit(0)).alias("tokens_above"),
        F.sum("block_docs").over(whole).alias("docs"),
        F.sum("block_tokens").over(whole).alias("tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        histogram.withColumn("docs_longer", F.coalesce(F.sum("n_docs").over(longer), F.lit(0)))
        .withColumn("tokens_longer", F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0)))
        .join(blocks, "block")
        .select(
            "n_tokens",
            "n_docs",
            (F.col("docs_longer") + F.col("docs_above")).alias("docs_longer"),
            (F.col("tokens_longer") + F.col("tokens_above")).alias("tokens_longer"),
            "docs",
            "tokens",
        )
        .withColumn("tokens_kept", F.col("tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("n_tokens"))
        .withColumn("share_whole", 1 - F.col("docs_longer") / F.col("docs"))
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    return limit_totals(length_histogram(read_table(spark, folder, "documents"), vocabulary_path()))
