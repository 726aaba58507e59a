"""Completes the artist table from the paintings.

Artists that only paintings name are added and linked to their paintings, and
empty fields of stored artists are filled with what their paintings say most
often.  Values that are there never change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.names import name_key
from easel.functions.text import first_year
from easel.operators.identity import assign_ids
from easel.operators.storage import Warehouse
from easel.plans.art import _drop_dir

TEXTS = ["nationality", "movement", "paintingSchool"]
YEARS = ["firstYear", "lastYear"]


def _blank(c: str) -> Column:
    return F.coalesce(F.trim(F.col(c).cast("string")) == "", F.lit(True))


def offered_values(paintings: DataFrame) -> DataFrame:
    """Per name key of the paintings' artists: the spelling, texts and years that the paintings offer.

    Texts are the most frequent non-blank ones, the binary-smallest of equally
    frequent ones; years are the smallest and largest, without 0.  Equal texts are
    counted before a name's rows meet, so a prolific artist costs no more than others.
    """
    named = paintings.where(~_blank("artistName"))
    year = F.nullif(first_year("dateYear"), F.lit(0))
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ["artistName", *TEXTS]]))
    counts = (
        named.select(name_key("artistName").alias("key"), year.alias("year"), stacked.alias("f"))
        .where("trim(f.value) <> ''")
        .groupBy("key", "f.field", "f.value")
        .agg(F.count(F.lit(1)).alias("n"), F.min("year").alias("first"), F.max("year").alias("last"))
    )
    of = lambda field, value: F.when(F.col("field") == field, value)
    return counts.groupBy("key").agg(
        F.min(of("artistName", F.col("value"))).alias("spelling"),
        F.sum(of("artistName", F.col("n"))).alias("paintings"),
        F.min(of("artistName", F.col("first"))).alias("new_firstYear"),
        F.max(of("artistName", F.col("last"))).alias("new_lastYear"),
        *[F.min(of(c, F.struct(-F.col("n"), F.col("value").alias("value"))))["value"].alias(f"new_{c}") for c in TEXTS],
    )


def backfill_artists(wh: Warehouse) -> DataFrame:
    """Write the completed artist table and link the paintings of created artists; the artists created or filled.

    A movement that was filled in links the artist to the stored movement of that name, if there is one.
    """
    commits = wh.commits()
    b = wh.next_batch()
    stage = wh.path(f"_stage/backfill-{uuid.uuid4().hex}")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{stage}/{name}")
        return wh.spark.read.schema(df.schema).parquet(f"{stage}/{name}")

    try:
        artists = wh.read("Artists", commits=commits).drop("batch").withColumn("key", name_key("artistName"))
        paintings = wh.read("Paintings", commits=commits)
        movements = wh.read("Movements", commits=commits).select(name_key("movementName").alias("_movement"), F.col("movementId").alias("_movementId"))
        offers = staged(offered_values(paintings), "offers")

        new = offers.join(artists.select("key"), "key", "left_anti")
        new = assign_ids(new, "key", "artistId", start=wh.high_marks()["max_artist"]).withColumnRenamed("spelling", "artistName")
        every = artists.withColumn("created", F.lit(False)).unionByName(new.select("key", "artistId", "artistName", F.lit(True).alias("created")), allowMissingColumns=True)
        every = every.join(offers.drop("spelling"), "key", "left")
        fills = {c: _blank(c) & F.col(f"new_{c}").isNotNull() for c in [*TEXTS, *YEARS]}
        filled = F.lit(False)
        for fill in fills.values():
            filled = filled | fill
        every = every.withColumns({"filled": filled, **{c: F.when(fill, F.col(f"new_{c}")).otherwise(F.col(c)) for c, fill in fills.items()}})
        every = every.join(movements, name_key("movement") == F.col("_movement"), "left").withColumn("movementId", F.coalesce("movementId", "_movementId"))
        every = staged(every, "artists")
        completed = every.where("created OR filled")
        wh.write("ArtistCompletions", completed, b)
        if completed.isEmpty():
            return wh.read("ArtistCompletions", batches=[b])

        wh.write("Artists", every, b)
        replaces = {"Artists": wh.batches_of("Artists", commits)}
        links = every.where("created").select("key", "artistId")
        linked = paintings.withColumn("key", name_key("artistName")).join(links, "key", "left")
        # Only the batches with a painting of a created artist are written anew.
        replaces["Paintings"] = [r["batch"] for r in linked.where("artistId IS NOT NULL").select("batch").distinct().collect()]
        linked = linked.where(F.col("batch").isin(replaces["Paintings"])).withColumn("artist_artistId", F.coalesce("artist_artistId", "artistId"))
        wh.write("Paintings", linked, b)
        wh.commit_all([{"batch": b, "writer": "backfill", "source": b, "replaces": replaces}], seen=len(commits))
    finally:
        _drop_dir(wh.spark, stage)
    return wh.read("ArtistCompletions", batches=[b])
