"""Surrogate keys computed without a single-task window.

Rows are cut into buckets by a deterministic function of their key, so every
pass over the input puts a row in the same bucket.  Each bucket is numbered
on its own (a window partitioned by bucket) and offset by the row counts of
the buckets before it; only one count per bucket reaches the small offsets
table.  This stays correct when tasks are retried or executors are lost,
because no step depends on how a shuffle happened to sample its input.

* `assign_positions` keeps a global order (load order): buckets are key
  ranges cut at approximate quantiles of the numeric order column.  Whole
  numbers that lie close together, as line numbers do, need no buckets: a bit
  per number tells a row its position, and no row moves.
* `assign_ids` only needs unique ids (dimension keys): buckets are hash
  ranges of the key, which also spreads a skewed key space evenly.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "_pos_bucket"
_LOCAL = "_pos_local"
_OFFSET = "_pos_offset"

# 64 neighbouring numbers share a word of bits, and 64 words a block.
WORD_BITS = 6
BLOCK_BITS = 12
# Blocks with gaps that are kept as bits, at most 2.5 KB each; with more of them, rows are numbered by bucket.
MAX_BLOCKS_WITH_GAPS = 32_768


def _buckets(df: DataFrame, buckets: int | None) -> int:
    """Default: four buckets per shuffle partition, so hashing buckets onto
    partitions leaves no task with much more than its share."""
    return buckets or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _number(bucketed: DataFrame, order: list[Column], id_col: str, start: int) -> DataFrame:
    counts = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_pos_n"))
    # One row per bucket: a single-task window over at most `buckets` rows.
    below = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("_pos_n").over(below), F.lit(0)).alias(_OFFSET))
    local = Window.partitionBy(_BUCKET).orderBy(*order)
    return (
        bucketed.withColumn(_LOCAL, F.row_number().over(local))
        .join(F.broadcast(offsets), _BUCKET)
        .withColumn(id_col, (F.lit(start) + F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
        .drop(_BUCKET, _LOCAL, _OFFSET)
    )


def _numbers_in_use(df: DataFrame, order: str) -> DataFrame:
    """One row per block of numbers in column `order`: its rows, its distinct numbers, and their bits by word.

    A full block needs no bits.  Only counts and bits are shuffled.
    """
    value = F.col(order)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int"))
    words = df.groupBy(F.shiftright(value, WORD_BITS).alias("_word")).agg(F.count(F.lit(1)).alias("_n"), F.bit_or(bit).alias("_bits"))
    words = words.withColumn("_block", F.shiftright("_word", BLOCK_BITS - WORD_BITS))
    earlier = Window.partitionBy("_block").orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    entry = F.when(F.col("_word").isNotNull(), F.struct("_word", F.struct("_before", "_bits")))
    return words.groupBy("_block").agg(
        F.sum("_n").alias("_rows"), F.sum(F.bit_count("_bits")).alias("_numbers"), F.collect_list(entry).alias("_words")
    ).withColumn("_words", F.when(F.col("_rows") < 1 << BLOCK_BITS, F.map_from_entries("_words")))


def _count_below(df: DataFrame, used: DataFrame, order: str, id_col: str, start: int) -> DataFrame:
    """Number the rows by how many of the numbers in use are smaller; each number is used once."""
    below = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per 4096 numbers, short unless some of them are missing.
    blocks = used.select("_block", "_words", F.coalesce(F.sum("_rows").over(below), F.lit(0)).alias(_OFFSET))
    value = F.col(order)
    word = F.try_element_at("_words", F.shiftright(value, WORD_BITS))
    smaller = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), value.bitwiseAND(F.lit((1 << WORD_BITS) - 1)).cast("int")))
    in_block = F.when(F.col("_words").isNull(), value.bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))).otherwise(
        word["_before"] + F.bit_count(word["_bits"].bitwiseAND(smaller))
    )
    return (
        df.withColumn("_block", F.shiftright(value, BLOCK_BITS))
        .join(F.broadcast(blocks), "_block")
        .withColumn(id_col, (F.lit(start + 1) + F.col(_OFFSET) + in_block).cast("long"))
        .drop("_block", "_words", _OFFSET)
    )


def assign_positions(
    df: DataFrame, order: str, id_col: str, start: int = 0, buckets: int | None = None
) -> DataFrame:
    """Add `id_col` = start + the row's 1-based position when sorted by column `order`.

    `order` (a number) should identify rows (ties are numbered in an
    unspecified order); NULL sorts first.  Distinct whole numbers close together
    are numbered in place.  Otherwise, or with `buckets`, bucket bounds come from approximate
    quantiles, so buckets hold similar numbers of rows.
    """
    if buckets is None and df.schema[order].dataType == T.LongType():
        used = _numbers_in_use(df, order)
        # A NULL has no bit, so the numbers are fewer than the rows then too.
        found = used.agg(F.sum("_rows").alias("rows"), F.sum("_numbers").alias("numbers"), F.count("_words").alias("with_gaps")).first()
        if found["rows"] and found["numbers"] == found["rows"] and found["with_gaps"] <= MAX_BLOCKS_WITH_GAPS:
            return _count_below(df, used, order, id_col, start)
    n = _buckets(df, buckets)
    key = F.coalesce(F.col(order).cast("double"), F.lit(float("-inf")))
    keyed = df.withColumn("_pos_key", key)
    probs = [i / n for i in range(1, n)]
    bounds = keyed.approxQuantile("_pos_key", probs, 1.0 / (10 * n)) if n > 1 else []
    # Quantiles of an empty input come back empty or NaN; infinities are the outer splits.
    splits = sorted({b for b in bounds if b == b and b not in (float("inf"), float("-inf"))})
    if splits:
        bucketizer = Bucketizer(splits=[float("-inf"), *splits, float("inf")], inputCol="_pos_key", outputCol=_BUCKET)
        bucketed = bucketizer.transform(keyed).drop("_pos_key")
    else:  # one distinct key value, or no rows: a single bucket
        bucketed = keyed.withColumn(_BUCKET, F.lit(0.0)).drop("_pos_key")
    return _number(bucketed, [F.col(order).asc_nulls_first()], id_col, start)


def assign_ids(
    df: DataFrame, key: str, id_col: str, start: int = 0, buckets: int | None = None
) -> DataFrame:
    """Add unique ids `start + 1 ...` to rows with distinct values of `key`.

    Ids follow (hash bucket of the key, key); their values carry no meaning
    beyond uniqueness and stay the same for the same input.
    """
    n = _buckets(df, buckets)
    bucketed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(F.col(key)), F.lit(n)))
    return _number(bucketed, [F.col(key).asc_nulls_first()], id_col, start)


def keep_first(df: DataFrame, key: Column, order: list[str | Column]) -> DataFrame:
    """One row per key: the first in `order`.  NULL keys form one group.

    Planned with a partial WindowGroupLimit before the shuffle, so a key that
    holds a large share of the rows is cut to one row per input partition
    before it moves.
    """
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_first_rn", F.row_number().over(w)).where(F.col("_first_rn") == 1).drop("_first_rn")
