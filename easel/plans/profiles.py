"""Profiles of styles and institutions, and suggestions for misspelt artist names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from easel.functions.names import name_key
from easel.functions.text import first_year

# Names up to this many edits apart are taken for spellings of one another.
MAX_EDITS = 2


def _dated(year: str) -> Column:
    """The year of a free-text date; 0 counts as undated."""
    return F.nullif(first_year(year), F.lit(0))


def style_profiles(facts: DataFrame) -> DataFrame:
    """Per style: its paintings and artists, and its most common nationality, movement and decade.

    A painting counts once per style.  Every trait value is counted on its own
    first, so that a style with many paintings reaches its final row as a few
    counts.  Ties go to the first name key, or the earliest decade.
    """
    paintings = (
        facts.where(F.col("Style").isNotNull())
        .groupBy("PaintingID", "Style")
        .agg(*[F.first(c).alias(c) for c in ("Artist", "Nationality", "Movement", "Year")])
    )
    decade = F.floor(_dated("Year") / 10) * 10

    def trait(kind: str, key: Column, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), key.alias("key"), value.cast("string").alias("value"))

    traits = paintings.select(
        "Style",
        F.inline(
            F.array(
                trait("painting", F.lit(""), F.lit("")),
                trait("artist", F.col("Artist"), F.col("Artist")),
                trait("nationality", name_key("Nationality"), F.col("Nationality")),
                trait("movement", name_key("Movement"), F.col("Movement")),
                trait("decade", F.lpad(decade.cast("string"), 4, "0"), decade),
            )
        ),
    )
    competes = F.col("kind").isin("painting", "artist") | (F.trim("value") != "")
    counts = traits.where(F.col("key").isNotNull() & competes).groupBy("Style", "kind", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("value")
    )

    def commonest(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("n"), "key", "value")))["value"]

    return counts.groupBy("Style").agg(
        F.sum(F.when(F.col("kind") == "painting", F.col("n"))).alias("paintings"),
        F.count(F.when(F.col("kind") == "artist", 1)).alias("artists"),
        commonest("nationality").alias("nationality"),
        commonest("movement").alias("movement"),
        commonest("decade").cast("int").alias("decade"),
    )


def institution_focus(facts: DataFrame) -> DataFrame:
    """Per institution and century: its paintings, its leading style, and the leading style before."""
    year = _dated("Year")
    dated = facts.where(F.col("Institution").isNotNull() & F.col("Style").isNotNull() & year.isNotNull()).select(
        "Institution", (F.floor(year / 100) * 100).cast("int").alias("century"), "Style", "PaintingID"
    )
    period = ["Institution", "century"]
    # Fact rows are unique per painting, institution and style.
    per_style = dated.groupBy(*period, "Style").agg(F.count(F.lit(1)).alias("n"))
    leading = per_style.groupBy(*period).agg(
        F.min(F.struct(-F.col("n"), name_key("Style"), "Style", "n")).alias("top")
    )
    totals = dated.groupBy(*period).agg(F.count_distinct("PaintingID").alias("paintings"))
    # At most one row per century, so an institution's window stays small.
    earlier = Window.partitionBy("Institution").orderBy("century")
    return (
        totals.join(leading, period)
        .select(*period, "paintings", F.col("top.Style").alias("style"), F.col("top.n").alias("style_paintings"))
        .withColumn("previous_style", F.lag("style").over(earlier))
    )


def artist_suggestions(unmatched: DataFrame, artists: DataFrame) -> DataFrame:
    """The nearest artist for each unmatched name (artistName, paintings) within two edits.

    An artist's key is cut into one part more than there may be edits, so one
    part must survive in the misspelt name, moved by two characters at most.
    Names meet on such parts, and only those pairs are compared.
    """
    parts = MAX_EDITS + 1

    def filled(df: DataFrame) -> DataFrame:
        return df.withColumn("key", name_key("artistName")).where(F.trim("key") != "").withColumn("size", F.length("key"))

    begin, width = f"(size * part div {parts})", f"(size * (part + 1) div {parts} - size * part div {parts})"
    known = (
        filled(artists.select("artistId", "artistName"))
        .select("artistId", F.col("artistName").alias("suggestion"), F.col("key").alias("near"), "size", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        .withColumn("piece", F.expr(f"substring(near, int({begin} + 1), int({width}))"))
    )
    around = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    wanted = (
        filled(unmatched)
        .withColumnRenamed("size", "own")
        .withColumn("size", F.explode(F.transform(around, lambda d: F.col("own") + d)))
        .where("size > 0")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("shift", F.explode(around))
        .where(f"{begin} + shift >= 0 AND {begin} + shift + {width} <= own")
        .select("artistName", "paintings", "key", "size", "part", F.expr(f"substring(key, int({begin} + shift + 1), int({width}))").alias("piece"))
        .distinct()
    )
    pairs = (
        wanted.join(known, ["size", "part", "piece"])
        .withColumn("distance", F.levenshtein("key", "near", MAX_EDITS))
        .where("distance > 0")
        .select("artistName", "paintings", "artistId", "suggestion", "distance")
        .distinct()
    )
    per_distance = pairs.groupBy("artistName", "paintings", "distance").agg(
        F.min(F.struct("artistId", "suggestion")).alias("first"), F.count(F.lit(1)).alias("candidates")
    )
    nearest = per_distance.groupBy("artistName", "paintings").agg(F.min(F.struct("distance", "first", "candidates")).alias("n"))
    return nearest.select("artistName", "paintings", "n.first.suggestion", "n.first.artistId", "n.distance", "n.candidates")
