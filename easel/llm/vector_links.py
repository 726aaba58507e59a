"""Finds near-equal embeddings by the sides of random hyperplanes on which they lie."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.blocks import in_blocks, meet, runs
from easel.llm.components import connected
from easel.llm.tables import read_table, saved

LEAST_COSINE = 0.98
# Chance that a pair at exactly the least cosine meets in no table; closer pairs miss far less often.
MISSED = 1e-6
SEED = 20


def table_shape(vectors: int, least_cosine: float, missed: float) -> tuple[int, int]:
    """Hyperplanes per table and number of tables.

    With as many hyperplanes as the count has binary digits, unrelated vectors
    seldom meet, at any size; the tables make up for near pairs that a plane parts.
    """
    planes = min(60, max(8, vectors.bit_length()))
    together = (1 - math.acos(least_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log1p(-together))


def _signed(planes: int, tables: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(planes, dtype=np.int64)
        for batch in batches:
            packed, codes = [], []
            for vector in batch.column("embedding"):
                x = np.array(vector.as_py())
                if len(x) not in drawn:
                    drawn[len(x)] = np.random.default_rng([SEED, len(x)]).standard_normal((tables * planes, len(x)))
                sides = (drawn[len(x)] @ (x / np.abs(x).max())).reshape(tables, planes) > 0
                codes.append((sides @ weights).tolist())
                packed.append(x.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), batch.column("copies"), pa.array(packed, pa.binary()), pa.array(codes, pa.list_(pa.int64()))],
                ["id", "label", "copies", "vector", "codes"],
            )

    return sign


def _compared(least_cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            if unit.num_rows < 2:
                continue
            ids, copies, number, block = (unit.column(c).to_numpy() for c in ("id", "copies", "number", "block"))
            vectors = [np.frombuffer(v) for v in unit.column("vector").to_pylist()]
            if len({len(v) for v in vectors}) > 1:
                continue  # two buckets with one hash; vectors of other lengths are in other labels' buckets
            x = np.array(vectors)
            x /= np.abs(x).max(axis=1)[:, None]
            x /= np.sqrt((x * x).sum(axis=1))[:, None]
            a, b = np.nonzero(np.triu(x @ x.T >= least_cosine, 1))
            label, codes = unit.column("label").to_numpy(), np.array(unit.column("codes").to_pylist())
            # A pair may meet in several tables and blocks: it counts in the first table, where its blocks meet.
            here = (label[a] == label[b]) & ((codes[a] == codes[b]).argmax(axis=1) == number[a])
            here &= meet(block, unit.column("other").to_numpy(), a, b)
            a, b = a[here], b[here]
            if not len(a):
                continue
            links = np.zeros(len(ids), dtype=np.int64)
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            root = ids.copy()
            while True:
                before = root.copy()
                least = np.minimum(root[a], root[b])
                np.minimum.at(root, a, least)
                np.minimum.at(root, b, least)
                if (root == before).all():
                    break
            linked = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(root[linked])], ["id", "links", "root"])

    return compare


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, missed: float = MISSED) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of vectors (vec_id, label, embedding).

    Two vectors are linked if their labels are equal and their cosine is at
    least least_cosine. n_links counts the other ids linked directly;
    component_id is the smallest id reached through links; kept marks it. A
    vector that is null, zero, or holds a null or non-finite part, and one
    without label or id, links with nothing. Rows with an equal id, label and
    embedding count as one vector.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    good = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x != 0) "
        "AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    # Equal vectors are compared once.
    distinct = vectors.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies"))
    distinct = saved(distinct, "distinct-vectors")
    planes, tables = table_shape(distinct.count(), least_cosine, missed)
    signed = saved(distinct.mapInArrow(_signed(planes, tables), "id long, label long, copies long, vector binary, codes array<long>"), "signed")

    places = signed.select("id", F.posexplode("codes").alias("number", "code"), "label", F.octet_length("vector").alias("size"))
    places = places.select("id", "number", F.xxhash64("label", "size", "number", "code").alias("bucket"))
    buckets = saved(places.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    dealt = in_blocks(places.join(buckets, "bucket")).select("id", "number", "block", "other", "unit")
    units = dealt.join(signed, "id").repartition("unit").sortWithinPartitions("unit")
    found = saved(units.mapInArrow(_compared(least_cosine), "id long, links long, root long"), "vector-links")

    component = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    of_distinct = distinct.join(links, "id", "left").join(component, "id", "left")
    of_distinct = saved(of_distinct.select("label", "embedding", "copies", "links", F.coalesce("component", "id").alias("component")), "vector-classes")
    return (
        vectors.withColumn("good", good)
        .join(of_distinct.withColumn("good", F.lit(True)), ["good", "label", "embedding"], "left")
        .select("vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def near_equal_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
