"""Keeps years and origins right: recomputes the dimensions and carries what changed into the fact rows.

Ingest stores new names without years or origins, and later paintings can widen
the years of old ones.  The refresh writes new versions of the three dimensions
and of the fact batches that hold a changed row, all in one batch whose commit
replaces the old versions, so readers see the state before or after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from easel.functions.names import name_key
from easel.functions.text import first_year
from easel.operators.dimensions import year_span
from easel.operators.relational import enrich
from easel.operators.storage import Warehouse
from easel.plans.art import Sources, _drop_dir
from easel.plans.marts import grouped_paintings, keeps_marts

# Per kind of dimension: its table and columns, and the fact columns of name, first year and location.
# Institutions have no years.
DIMENSIONS = {
    "movement": ("Movements", ["movementName", "periodStart", "periodEnd", "majorLocation"], ["Movement", "EarliestYearOfMovement", "MovementOrigin"]),
    "style": ("Styles", ["styleName", "firstDate", "lastDate", "majorLocation"], ["Style", "EarliestYearOfStyle", "StyleOrigin"]),
    "institution": ("Institutions", ["institutionName", None, None, "institutionLocation"], ["Institution", None, "InstitutionLocation"]),
}
VALUES = {"first_year": "int", "last_year": "int", "location": "string"}


def _painted_years(facts: DataFrame) -> DataFrame:
    """(kind, name, first_year, last_year) of movements and styles.

    A painting has fact rows for each of its styles and its artist's movement, so one scan gives all years.
    """
    names = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(DIMENSIONS[kind][2][0]).alias("name")) for kind in ("movement", "style")])
    dated = facts.select(first_year("Year").alias("year"), F.explode(names).alias("of")).where("of.name IS NOT NULL")
    return year_span(dated, "of", "year", "first_year", "last_year").select("of.*", "first_year", "last_year")


def _versions(stored: dict[str, DataFrame], years: DataFrame, origins: dict[str, DataFrame]) -> DataFrame:
    """(kind, name, first_year, last_year, location) of every stored name, each value also as stored (old_*)."""
    out = None
    for kind, (_, columns, _) in DIMENSIONS.items():
        old = [(F.col(c) if c else F.lit(None)).cast(t).alias(f"old_{v}") for c, (v, t) in zip(columns[1:], VALUES.items())]
        names = stored[kind].select(F.lit(kind).alias("kind"), F.col(columns[0]).alias("name"), *old)
        named = enrich(names, name_key("name"), origins[kind], name_key("name"), "origin", "location")
        out = named if out is None else out.unionByName(named)
    return out.join(years, ["kind", "name"], "left")


def _with_new_values(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """facts with the new years and locations, and `touched`: the names by which a row changed."""
    touched = []
    for kind, (_, _, (name, first, location)) in DIMENSIONS.items():
        new = changes.where(F.col("kind") == kind).select(F.col("name").alias(name), F.struct("first_year", "location").alias(f"_{kind}"))
        facts = facts.join(new, name, "left")
        same = F.col(f"_{kind}.location").eqNullSafe(F.col(location))
        if first:
            same = same & F.col(f"_{kind}.first_year").eqNullSafe(F.col(first))
        touched.append(F.when(F.col(f"_{kind}").isNotNull() & ~same, F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"))))
    facts = facts.withColumn("touched", F.array_compact(F.array(*touched)))
    values = {
        column: F.when(F.col(f"_{kind}").isNotNull(), F.col(f"_{kind}.{value}")).otherwise(F.col(column))
        for kind, (_, _, (_, first, location)) in DIMENSIONS.items()
        for column, value in [(first, "first_year"), (location, "location")]
        if column
    }
    return facts.withColumns(values)


def refresh_dimensions(wh: Warehouse, src: Sources) -> DataFrame:
    """Refresh all years and origins; one row per name with a changed value, with the number of its fact rows that changed.

    Refreshing again changes nothing.  Stored marts follow.
    """
    commits = wh.commits()
    b = wh.next_batch()
    stored = {kind: wh.read(table, commits=commits) for kind, (table, _, _) in DIMENSIONS.items()}
    facts = wh.read("PaintData", commits=commits)
    origins = {"movement": src.movement_origins, "style": src.style_origins, "institution": src.institution_origins}
    stage = wh.path(f"_stage/refresh-{uuid.uuid4().hex}")

    def staged(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{stage}/{name}")
        return wh.spark.read.schema(df.schema).parquet(f"{stage}/{name}")

    try:
        versions = staged(_versions(stored, _painted_years(facts), origins), "versions")
        same = F.lit(True)
        for value in VALUES:
            same = same & F.col(value).eqNullSafe(F.col(f"old_{value}"))
        changes = versions.where(~same)
        renewed = _with_new_values(facts, changes)
        touched = staged(renewed.select("batch", F.explode("touched").alias("of")).groupBy("batch", "of.kind", "of.name").agg(F.count(F.lit(1)).alias("n")), "touched")
        counted = touched.groupBy("kind", "name").agg(F.sum("n").alias("fact_rows"))
        wh.write("DimensionChanges", changes.join(counted, ["kind", "name"], "left").fillna(0, ["fact_rows"]), b)
        if wh.read("DimensionChanges", batches=[b]).isEmpty():
            return wh.read("DimensionChanges", batches=[b])

        replaces = {}
        for kind, (table, (name, *columns), _) in DIMENSIONS.items():
            new = versions.where(F.col("kind") == kind).select(F.col("name").alias(name), *[F.col(v).alias(c) for c, v in zip(columns, VALUES) if c])
            wh.write(table, stored[kind].drop(*[c for c in columns if c]).join(new, name), b)
            replaces[table] = wh.batches_of(table, commits)
        # Only the batches with a changed row are written anew.
        replaces["PaintData"] = [r["batch"] for r in touched.select("batch").distinct().collect()]
        wh.write("PaintData", renewed.where(F.col("batch").isin(replaces["PaintData"])), b)
        if keeps_marts(commits):
            replaces["GroupedPaintings"] = wh.batches_of("GroupedPaintings", commits)
            wh.write("GroupedPaintings", grouped_paintings(renewed), b)
        wh.commit_all([{"batch": b, "writer": "refresh", "source": b, "replaces": replaces}], seen=len(commits))
    finally:
        _drop_dir(wh.spark, stage)
    return wh.read("DimensionChanges", batches=[b])
