"""The art warehouse: its configuration and the bulk build.

Inputs are the artist file, two painting sources and three name-to-country
lookups.  The build writes eight tables into a Warehouse namespace:

    Artists      one per artist name key, the first line kept, integers typed
    Paintings    one per painting line of both sources, source A first
    Movements    distinct artist movements, with dated span and origin
    Styles       distinct items 1-3 of the painting style lists, span, origin
    Institutions distinct items 1-6 of the artist school lists, location
    PaintingStyles, ArtistInstitutions   bridges matched on untrimmed items
    PaintData    painting x artist institution x painting style, 16 columns

Plan shape: the painting lines are numbered in load order where they lie and
shuffled once to meet their artist by name key (unless the artist side is
small enough to broadcast).  The files of the painting table are written after
that join and keep the artist's attributes beside each painting, so the bridges,
spans and the fact table all derive from them with narrow steps and broadcast
joins to the name dimensions; only paintings that may have no style meet the
links again.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.functions.names import name_key
from easel.functions.text import first_year, list_item, non_blank, whole_number, whole_number_text
from easel.operators.dimensions import (
    build_bridge,
    build_dimension,
    list_rows,
    stop_filter,
    year_span,
)
from easel.operators.identity import assign_positions, keep_first
from easel.operators.relational import enrich, union_sources
from easel.operators.storage import BULK, Warehouse
from easel.sources.csv import read_csv
from easel.sources.schemas import ARCHIVE_FIELDS, ARTIST_FIELDS, ARTIST_INT_FIELDS, GALLERY_FIELDS
from easel.sources.tables import read_input, read_lookup

# Only the first three style items and six school items create dimension rows.
STYLE_CAP = 3
SCHOOL_CAP = 6
# Style items that never become styles.
STYLE_STOP = ["", "Unknown"]
# School items that are junk rather than institutions, and a junk pattern.
INSTITUTION_STOP = [
    "", "Painting", "Painting.", "S", "Portugal1914", "p.120", "1882",
    "February 25", "No.1314", "Vol. XXVI",
]
INSTITUTION_STOP_LIKE = ["%daguerreobase%"]

FACT_COLUMNS = [
    "PaintingID", "Year", "Artist", "Gender", "BirthYear", "Nationality", "Citizenship",
    "Movement", "EarliestYearOfMovement", "MovementOrigin", "Institution",
    "InstitutionLocation", "Style", "EarliestYearOfStyle", "StyleOrigin", "TagsOfPainting",
]
# What a fact row takes from its painting and the painting's artist.
FACT_INPUTS = [
    "paintingId", "dateYear", "tags", "a_name", "a_gender", "a_birthYear", "a_nationality",
    "a_citizenship", "movementId", "institutionIds", "seq",
]
# Kept beside the painting table while the warehouse is built from it: its artist's attributes and its year.
BESIDE_PAINTINGS = (
    "a_name STRING, a_gender STRING, a_birthYear INT, a_nationality STRING, a_citizenship STRING, "
    "movementId BIGINT, institutionIds ARRAY<BIGINT>, year INT"
)
PAINTING_COLUMNS = [
    "paintingId", "artistName", "style", "genre", "movement", "tags", "nationality",
    "paintingSchool", "dateYear", "influencedBy", "influencedOn", "pupils", "locations",
    "teachers", "friendsAndCoworkers", "artist_artistId",
]
ARTIST_COLUMNS = ["artistId", *ARTIST_FIELDS, "movementId"]


@dataclass
class Sources:
    painter_rows: DataFrame
    gallery: DataFrame
    archive: DataFrame
    style_origins: DataFrame
    movement_origins: DataFrame
    institution_origins: DataFrame


def read_sources(spark: SparkSession, root: str) -> Sources:
    """The six bulk inputs under `root`, each with its declared schema."""
    return Sources(
        painter_rows=read_input(spark, root, "painter_rows"),
        gallery=read_input(spark, root, "gallery_paintings"),
        archive=read_input(spark, root, "archive_paintings"),
        style_origins=read_lookup(spark, root, "style_origins", "name", "origin"),
        movement_origins=read_lookup(spark, root, "movement_origins", "name", "origin"),
        institution_origins=read_lookup(spark, root, "institution_origins", "name", "origin"),
    )


def read_csv_sources(spark: SparkSession, root: str) -> Sources:
    """The six bulk inputs as CSV files with headers: `root`/<table> is a file or a folder of files."""
    def lookup(name: str) -> DataFrame:
        rows = read_csv(spark, os.path.join(root, name), ["name", "origin"])
        return rows.select(F.trim("name").alias("name"), F.trim("origin").alias("origin"))

    return Sources(
        painter_rows=read_csv(spark, os.path.join(root, "painter_rows"), ARTIST_FIELDS),
        gallery=read_csv(spark, os.path.join(root, "gallery_paintings"), GALLERY_FIELDS),
        archive=read_csv(spark, os.path.join(root, "archive_paintings"), ARCHIVE_FIELDS),
        style_origins=lookup("style_origins"),
        movement_origins=lookup("movement_origins"),
        institution_origins=lookup("institution_origins"),
    )


def with_arrivals(src: Sources, arrivals: DataFrame) -> Sources:
    """The sources as if the arrivals had come in the files: each seq once, after all stored lines."""
    once = arrivals.dropDuplicates(["seq"])

    def after(lines: DataFrame, kind: str, fields: dict[str, str]) -> DataFrame:
        last = lines.agg(F.max("line_no")).first()[0] or 0
        numbered = assign_positions(once.where(F.col("kind") == kind), "seq", "line_no", start=last)
        more = numbered.select("line_no", *[F.col(f).alias(name) for f, name in fields.items()])
        return lines.unionByName(more, allowMissingColumns=True)

    artist = ["artistName", "nationality", "citizenship", "gender", "movement", "birthYear", "paintingSchool"]
    painting = {
        "artistName": "authorName", "movement": "artMovement", "tags": "tag",
        **{f: f for f in ["style", "genre", "nationality", "paintingSchool", "dateYear", "seq"]},
    }
    return replace(
        src,
        painter_rows=after(src.painter_rows, "artist", {f: f for f in artist}),
        archive=after(src.archive, "painting", painting),
    )


# ---- building blocks (pure DataFrame -> DataFrame) ---------------------------


def kept_artists(painter_rows: DataFrame) -> DataFrame:
    """First line per artist name key, numbered by position among all lines; integers typed."""
    positioned = assign_positions(painter_rows, "line_no", "artistId")
    kept = keep_first(positioned, name_key("artistName"), ["line_no"])
    typed = kept.withColumns({c: whole_number(c) for c in ARTIST_INT_FIELDS})
    return typed.withColumnRenamed("line_no", "source_line")


def rejected_years(painter_rows: DataFrame) -> DataFrame:
    """Integer fields whose text is neither blank nor a whole number (they load as NULL)."""
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in ARTIST_INT_FIELDS]
    stacked = painter_rows.select("line_no", F.inline(F.array(*fields)))
    accepted = F.col("value").isNull() | (F.trim("value") == "") | whole_number_text("value")
    return stacked.where(~accepted)


def painting_lines(gallery: DataFrame, archive: DataFrame) -> DataFrame:
    """Both sources stacked by name, numbered in load order: source A by line, then B.

    Source B's numbers start after the row count of source A, which Parquet
    answers from file footers.  `seq` names the arrival of lines that came with the feed.
    """
    first = assign_positions(gallery, "line_no", "paintingId")
    second = assign_positions(archive, "line_no", "paintingId", start=gallery.count())
    stacked = union_sources(
        [(first, {}), (second, {"authorName": "artistName", "artMovement": "movement", "tag": "tags"})]
    )
    if "seq" not in stacked.columns:
        stacked = stacked.withColumn("seq", F.lit(None).cast("long"))
    return stacked.drop("line_no")


def movement_dimension(artists: DataFrame, origins: DataFrame) -> DataFrame:
    """Distinct non-blank artist movements, neither split nor trimmed, with origin."""
    dim = build_dimension(artists.where(non_blank("movement")), "movement", "movementName", "movementId")
    return enrich(dim, name_key("movementName"), origins, name_key("name"), "origin", "majorLocation")


def institution_dimension(artists: DataFrame, origins: DataFrame) -> DataFrame:
    """Trimmed school items 1-6 of the kept artists, junk removed, with location."""
    items = list_rows(artists, "artistId", "paintingSchool", trim=True, max_items=SCHOOL_CAP)
    items = items.where(stop_filter(F.col("item"), INSTITUTION_STOP, INSTITUTION_STOP_LIKE))
    dim = build_dimension(items, "item", "institutionName", "institutionId")
    return enrich(dim, name_key("institutionName"), origins, name_key("name"), "origin", "institutionLocation")


def style_dimension(paintings: DataFrame, origins: DataFrame) -> DataFrame:
    """Trimmed style items 1-3 of every painting, without '' and 'Unknown', with origin."""
    items = list_rows(paintings, "paintingId", "style", trim=True, max_items=STYLE_CAP)
    items = items.where(stop_filter(F.col("item"), STYLE_STOP))
    dim = build_dimension(items, "item", "styleName", "styleId")
    return enrich(dim, name_key("styleName"), origins, name_key("name"), "origin", "majorLocation")


def resolve_artists(paintings: DataFrame, artist_side: DataFrame) -> DataFrame:
    """Attach the artist whose name key equals the painting's; NULL or unmatched names get NULLs.

    The painting side is large and skewed (one artist may own a third of the
    lines); AQE splits the hot key of a shuffled join, and a small artist side
    is broadcast instead.
    """
    keyed = paintings.withColumn("_key", name_key("artistName"))
    side = artist_side.withColumn("_key", name_key("_artistName")).drop("_artistName")
    return keyed.join(side, "_key", "left").drop("_key")


def paintings_by_style(staged: DataFrame, links: DataFrame, styles: DataFrame) -> DataFrame:
    """Each painting once per linked style, or once with a NULL styleId when it has none.

    Styles are matched where the painting lies.  Only a painting whose first item
    is no style can have none, so only those are compared with the links.
    """
    base = staged.select(*FACT_INPUTS, "style")
    linked = build_bridge(base, "paintingId", "style", styles, "styleName", "styleId", trim=False, carry=FACT_INPUTS[1:])
    keyed = base.withColumn("_key", name_key(list_item("style", 1)))
    unsure = keyed.join(styles.select(name_key("styleName").alias("_key")), "_key", "left_anti")
    return linked.unionByName(unsure.join(links, "paintingId", "left_anti").drop("_key", "style"), allowMissingColumns=True)


def fact_rows(staged: DataFrame, links: DataFrame | None, movements, styles, institutions, carry: list[str] = ()) -> DataFrame:
    """The wide fact rows: painting x artist institution x linked style, with columns of the painting to `carry`.

    A painting without artist, institutions or styles keeps one row with NULLs,
    so each painting yields max(1, i) x max(1, s) rows.  Without `links`, staged
    holds a row per painting and style already.
    """
    if links is None:
        with_styles = staged
    else:
        with_styles = staged.select(*FACT_INPUTS, *carry).join(links.select("paintingId", "styleId"), "paintingId", "left")
    # Institutions come last, as they multiply the rows.
    rows = (
        with_styles.join(movements.select("movementId", "movementName", "periodStart", F.col("majorLocation").alias("movementOrigin")), "movementId", "left")
        .join(styles.select("styleId", "styleName", "firstDate", F.col("majorLocation").alias("styleOrigin")), "styleId", "left")
        .withColumn("institutionId", F.explode_outer("institutionIds"))
        .join(institutions.select("institutionId", "institutionName", "institutionLocation"), "institutionId", "left")
    )
    return rows.select(
        F.col("paintingId").alias("PaintingID"),
        F.col("dateYear").alias("Year"),
        F.col("a_name").alias("Artist"),
        F.col("a_gender").alias("Gender"),
        F.col("a_birthYear").alias("BirthYear"),
        F.col("a_nationality").alias("Nationality"),
        F.col("a_citizenship").alias("Citizenship"),
        F.col("movementName").alias("Movement"),
        F.col("periodStart").alias("EarliestYearOfMovement"),
        F.col("movementOrigin").alias("MovementOrigin"),
        F.col("institutionName").alias("Institution"),
        F.col("institutionLocation").alias("InstitutionLocation"),
        F.col("styleName").alias("Style"),
        F.col("firstDate").alias("EarliestYearOfStyle"),
        F.col("styleOrigin").alias("StyleOrigin"),
        F.col("tags").alias("TagsOfPainting"),
        "seq", *carry,
    )


# ---- the build ----------------------------------------------------------------


def _drop_dir(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this build created."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def build_warehouse(spark: SparkSession, src: Sources, wh: Warehouse) -> Warehouse:
    """Reset the namespace and build all eight tables from the sources (batch -1)."""
    wh.reset()
    stage_root = os.path.join(wh.root, "_stage", uuid.uuid4().hex)

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(stage_root, name)
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    try:
        wh.write("RejectedYears", rejected_years(src.painter_rows), BULK)
        # Artists, their movement and their institutions (artist grain).
        artists0 = stage("artists", kept_artists(src.painter_rows))
        movements0 = stage("movements", movement_dimension(artists0, src.movement_origins))
        movement_keys = movements0.select(name_key("movementName").alias("_mkey"), "movementId")
        artists = artists0.withColumn("_mkey", name_key("movement")).join(movement_keys, "_mkey", "left").drop("_mkey")
        wh.write("Artists", artists, BULK)
        artists = wh.read("Artists", batches=[BULK])

        institutions = stage("institutions", institution_dimension(artists, src.institution_origins))
        wh.write("Institutions", institutions, BULK)
        artist_links = build_bridge(
            artists, "artistId", "paintingSchool", institutions,
            "institutionName", "institutionId", trim=False,
        )
        wh.write("ArtistInstitutions", artist_links, BULK)
        artist_links = wh.read("ArtistInstitutions", batches=[BULK])

        # Artist side of the painting join: attributes plus the institution id list.
        per_artist = artist_links.groupBy("artistId").agg(F.collect_list("institutionId").alias("institutionIds"))
        artist_side = stage(
            "artist_side",
            artists.join(per_artist, "artistId", "left").select(
                F.col("artistId").alias("artist_artistId"),
                F.col("artistName").alias("_artistName"),
                F.col("artistName").alias("a_name"),
                F.col("gender").alias("a_gender"),
                F.col("birthYear").alias("a_birthYear"),
                F.col("nationality").alias("a_nationality"),
                F.col("citizenship").alias("a_citizenship"),
                "movementId",
                "institutionIds",
            ),
        )

        # Paintings in load order, each with its artist (the one big join).
        paintings = resolve_artists(painting_lines(src.gallery, src.archive), artist_side)
        wh.write("Paintings", paintings.withColumn("year", first_year("dateYear")), BULK, beside=BESIDE_PAINTINGS)
        staged = wh.read("Paintings", batches=[BULK], beside=BESIDE_PAINTINGS)

        # Two independent branches over the staged paintings run as concurrent Spark jobs.
        def styles_tables() -> None:
            # Names from items 1-3, links on all untrimmed items; the painting's year is kept beside
            # each link, so spans need no join back to the paintings.
            styles0 = stage("styles", style_dimension(staged, src.style_origins))
            dated = build_bridge(
                staged, "paintingId", "style", styles0, "styleName", "styleId",
                trim=False, carry=["year"],
            )
            wh.write("PaintingStyles", dated, BULK, beside="year INT")
            spans = year_span(wh.read("PaintingStyles", batches=[BULK], beside="year INT"), "styleId", "year", "firstDate", "lastDate")
            wh.write("Styles", styles0.join(spans, "styleId", "left"), BULK)

        def movements_table() -> None:
            # Movement span over the paintings of the movement's artists.
            mspans = year_span(staged.where(F.col("movementId").isNotNull()), "movementId", "year", "periodStart", "periodEnd")
            wh.write("Movements", movements0.join(mspans, "movementId", "left"), BULK)

        with ThreadPoolExecutor(max_workers=2) as pool:
            for done in [pool.submit(step) for step in (styles_tables, movements_table)]:
                done.result()
        links = wh.read("PaintingStyles", batches=[BULK])
        styles = wh.read("Styles", batches=[BULK])
        facts = fact_rows(
            paintings_by_style(staged, links, styles),
            None,
            wh.read("Movements", batches=[BULK]),
            styles,
            wh.read("Institutions", batches=[BULK]),
        )
        wh.write("PaintData", facts, BULK)
        wh.commit(BULK, build=uuid.uuid4().hex)
    finally:
        _drop_dir(spark, stage_root)
    return wh
