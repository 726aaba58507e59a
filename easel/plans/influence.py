"""Ranks artists by their influence on others, direct and indirect."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from easel.functions.names import name_key
from easel.functions.text import list_items
from easel.session import work_dir

# Columns of the artist file that list an artist's influencers, and those the artist influenced.
INFLUENCERS = ["influencedBy", "teachers"]
INFLUENCED = ["influencedOn", "pupils"]


def influence_pairs(artists: DataFrame) -> DataFrame:
    """Distinct (influencer, influenced) artist ids, whichever of the two artists lists the other."""
    others = F.concat(*[
        F.transform(F.coalesce(list_items(c, trim=True), F.array().cast("array<string>")), lambda x: F.struct(F.lit(c in INFLUENCERS).alias("above"), x.alias("name")))
        for c in [*INFLUENCERS, *INFLUENCED]
    ])
    listed = artists.select("artistId", F.explode(others).alias("other")).where("other.name <> ''")
    named = artists.select(name_key("artistName").alias("key"), F.col("artistId").alias("otherId"))
    pairs = listed.select("artistId", "other.above", name_key("other.name").alias("key")).join(named, "key").where("artistId <> otherId")
    return pairs.select(
        F.when(F.col("above"), F.col("otherId")).otherwise(F.col("artistId")).alias("influencer"),
        F.when(F.col("above"), F.col("artistId")).otherwise(F.col("otherId")).alias("influenced"),
    ).distinct()


def influence_rank(artists: DataFrame, passed_on: float = 0.85, tolerance: float = 1e-12) -> DataFrame:
    """(artistId, artistName, influencers, influenced, score) of all artists in some pair; scores sum to 1.

    Every artist starts with the same credit and passes a share of it on to the
    influencers in equal parts; they pass on a share of what they receive, and so
    forth.  The score is all the credit an artist ever had.  Credit that an artist
    without influencers cannot pass on belongs to all alike, so scaling the sum to
    1 accounts for it.  Rounds end when what is still under way is less than
    `tolerance` of the total.  Each round is written to the shared folder: a later
    one never repeats it, and only artists that still receive something are in it.
    """
    spark = artists.sparkSession
    folder = work_dir(spark, "influence", uuid.uuid4().hex)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = stored(influence_pairs(artists), "pairs")
    ends = pairs.selectExpr("influencer AS artistId", "0 AS above", "1 AS below").unionAll(pairs.selectExpr("influenced", "1", "0"))
    degrees = stored(ends.groupBy("artistId").agg(F.sum("above").alias("influencers"), F.sum("below").alias("influenced")), "artists")
    shares = degrees.where("influencers > 0").select(F.col("artistId").alias("influenced"), (F.lit(passed_on) / F.col("influencers")).alias("share"))
    links = stored(pairs.join(shares, "influenced"), "links")

    credit = stored(degrees.select("artistId", F.lit(1.0).alias("credit")), "credit/round=0")
    total = under_way = degrees.count()
    n = 0
    while under_way * passed_on > tolerance * total * (1 - passed_on):
        n += 1
        received = credit.join(links, credit.artistId == links.influenced).groupBy(F.col("influencer").alias("artistId"))
        passed = received.agg(F.sum(F.col("credit") * F.col("share")).alias("credit"))
        sum_ = Observation()
        credit = stored(passed.observe(sum_, F.sum("credit").alias("credit")), f"credit/round={n}")
        under_way = sum_.get["credit"] or 0.0
        total += under_way
    rounds = spark.read.schema("artistId long, credit double").parquet(f"{folder}/credit")
    scores = rounds.groupBy("artistId").agg((F.sum("credit") / F.lit(float(total or 1))).alias("score"))
    return degrees.join(scores, "artistId").join(artists.select("artistId", "artistName"), "artistId").select(
        "artistId", "artistName", "influencers", "influenced", "score"
    )
