"""Compares all members of large buckets with each other in units of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members that are compared at once; larger buckets are dealt out in pairs of such blocks.
BLOCK = 512


def in_blocks(places: DataFrame, size: int = BLOCK) -> DataFrame:
    """places (id, bucket, members, ...) with block, other and unit.

    members is the size of the bucket, size that of a block. Every two blocks of a bucket meet in one
    unit, and each block meets itself, so a row recurs once per block.
    """
    dealt = places.withColumn("blocks", F.ceil(F.col("members") / size)).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    return dealt.withColumn("unit", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")))


def meet(block: np.ndarray, other: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows a and b of a unit are to be compared there: each pair is in one unit only."""
    return (block[a] != block[b]) | (other[a] == block[a])


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of a sorted key together, however batches cut them."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()] if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            if held and keys[start] != current:
                yield pa.Table.from_batches(held)
                held = []
            current = keys[start]
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
