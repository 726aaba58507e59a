"""Quality and profiling reports over the inputs and the warehouse.

Each report returns the offending or interesting rows as a DataFrame, so a
data team can store it beside the loaded tables as a quarantine or record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.names import name_key
from easel.functions.text import first_year, list_items, list_length
from easel.operators.checks import duplicates, orphans
from easel.operators.dimensions import list_rows, stop_filter
from easel.plans.art import FACT_COLUMNS, INSTITUTION_STOP, INSTITUTION_STOP_LIKE, SCHOOL_CAP, STYLE_CAP, STYLE_STOP
from easel.sources.schemas import ARCHIVE_FIELDS, GALLERY_FIELDS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---- inputs ---------------------------------------------------------------


def duplicate_artist_names(painter_rows: DataFrame) -> DataFrame:
    """Artist names on two or more lines, by name key, before deduplication."""
    groups = painter_rows.groupBy(name_key("artistName").alias("_key")).agg(
        F.min("artistName").alias("artistName"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("artistName").alias("spellings"),
        F.min("line_no").alias("first_line_no"),
    )
    return groups.where(F.col("lines") >= 2).drop("_key")


def artist_name_variants(painter_rows: DataFrame) -> DataFrame:
    """Every spelling of names that occur under two or more exact spellings."""
    per_spelling = (
        painter_rows.where(F.col("artistName").isNotNull())
        .groupBy(name_key("artistName").alias("_key"), F.col("artistName").alias("spelling"))
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))
    )
    groups = per_spelling.groupBy("_key").agg(
        F.min("spelling").alias("canonical"), F.count(F.lit(1)).alias("_spellings")
    )
    return (
        per_spelling.join(groups.where(F.col("_spellings") >= 2), "_key")
        .select("canonical", "spelling", "lines", "first_line_no")
    )


def unmatched_painting_artists(gallery: DataFrame, archive: DataFrame, painter_rows: DataFrame) -> DataFrame:
    """Painting artist names that no artist line has (by key), with their line counts.

    Lines are counted per name before the join, so a name with many paintings moves as one row.
    The optimiser would move an anti join below the count, so a marked left join does its work.
    """
    names = gallery.select("artistName").unionByName(archive.select(F.col("authorName").alias("artistName")))
    counted = (
        names.where(F.col("artistName").isNotNull())
        .groupBy(name_key("artistName").alias("_key"))
        .agg(F.min("artistName").alias("artistName"), F.count(F.lit(1)).alias("paintings"))
    )
    lines = painter_rows.where(F.col("artistName").isNotNull())
    known = lines.groupBy(name_key("artistName").alias("_key")).agg(F.count(F.lit(1)).alias("_lines"))
    return counted.join(known, "_key", "left").where(F.col("_lines").isNull()).select("artistName", "paintings")


def max_list_lengths(gallery: DataFrame, archive: DataFrame, painter_rows: DataFrame) -> DataFrame:
    """The longest comma list of the painting style columns and the artist school column."""
    def one(df: DataFrame, table: str, column: str) -> DataFrame:
        return df.agg(F.max(list_length(column)).alias("max_items")).select(
            F.lit(table).alias("source_table"), F.lit(column).alias("column"), "max_items"
        )

    return _union(
        [
            one(gallery, "gallery_paintings", "style"),
            one(archive, "archive_paintings", "style"),
            one(painter_rows, "painter_rows", "paintingSchool"),
        ]
    )


def duplicate_painting_lines(gallery: DataFrame, archive: DataFrame) -> DataFrame:
    """Painting lines repeated verbatim within a source (every field but line_no)."""
    def one(df: DataFrame, source: str, fields: list[str]) -> DataFrame:
        return (
            df.groupBy(*fields)
            .agg(F.min("line_no").alias("first_line_no"), F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.lit(source).alias("source"), "first_line_no", "copies")
        )

    return _union([one(gallery, "A", GALLERY_FIELDS), one(archive, "B", ARCHIVE_FIELDS)])


def lookup_rows(style_origins: DataFrame, movement_origins: DataFrame, institution_origins: DataFrame) -> DataFrame:
    """The three lookups stacked with their kind, names and origins trimmed."""
    return _union(
        [
            df.select(F.lit(kind).alias("kind"), "name", "origin")
            for kind, df in [
                ("style", style_origins),
                ("movement", movement_origins),
                ("institution", institution_origins),
            ]
        ]
    )


def origin_lookups(lookups: DataFrame) -> DataFrame:
    """One origin per lookup and name key, as the dimensions use them."""
    return (
        lookups.where(F.col("name") != "")
        .groupBy("kind", name_key("name").alias("_key"))
        .agg(F.min("name").alias("name"), F.min("origin").alias("origin"))
        .drop("_key")
    )


def lookup_conflicts(lookups: DataFrame) -> DataFrame:
    """Names listed more than once in a lookup, with their number of distinct origins."""
    return (
        lookups.groupBy("kind", name_key("name").alias("_key"))
        .agg(
            F.min("name").alias("name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("origin").alias("origins"),
        )
        .where(F.col("rows") >= 2)
        .drop("_key")
    )


# ---- warehouse --------------------------------------------------------------


def style_list_items(paintings: DataFrame) -> DataFrame:
    """Every style item of every painting with its position, raw and trimmed."""
    rows = list_rows(paintings, "paintingId", "style", trim=False)
    return rows.select("paintingId", "pos", "item", F.trim("item").alias("trimmed"))


def painting_first_years(paintings: DataFrame) -> DataFrame:
    """The year read from each dated painting's free text (0 kept)."""
    return paintings.where(F.col("dateYear").isNotNull()).select(
        "paintingId", "dateYear", first_year("dateYear").alias("year")
    )


def unlinked_style_items(paintings: DataFrame, styles: DataFrame) -> DataFrame:
    """Painting-style pairs that only trimming would link."""
    def keys(trim: bool) -> Column:
        return F.transform(list_items("style", trim), lambda x: name_key(x))

    missed = paintings.select("paintingId", F.explode(F.array_except(keys(True), keys(False))).alias("_key"))
    return missed.join(styles.select(name_key("styleName").alias("_key"), "styleName"), "_key").select("paintingId", "styleName")


def style_items_beyond_cap(paintings: DataFrame) -> DataFrame:
    """Style names that occur only after the third item of the lists, so no style row exists."""
    items = list_rows(paintings, "paintingId", "style", trim=True)
    items = items.where(stop_filter(F.col("item"), STYLE_STOP))
    names = items.groupBy(name_key("item").alias("_key")).agg(
        F.min("item").alias("item"), F.count_distinct("paintingId").alias("paintings"), F.min("pos").alias("_first")
    )
    return names.where(F.col("_first") > STYLE_CAP).select("item", "paintings")


def rejected_institution_items(artists: DataFrame) -> DataFrame:
    """School items 1-6 that the institution dimension drops as junk, with artist counts."""
    items = list_rows(artists, "artistId", "paintingSchool", trim=True, max_items=SCHOOL_CAP)
    rejected = items.where(~stop_filter(F.col("item"), INSTITUTION_STOP, INSTITUTION_STOP_LIKE))
    return rejected.groupBy("item").agg(F.count_distinct("artistId").alias("artists"))


def names_without_origin(movements: DataFrame, styles: DataFrame, institutions: DataFrame) -> DataFrame:
    """Dimension names whose origin the lookups do not give."""
    return _union(
        [
            movements.where(F.col("majorLocation").isNull()).select(F.lit("movement").alias("kind"), F.col("movementName").alias("name")),
            styles.where(F.col("majorLocation").isNull()).select(F.lit("style").alias("kind"), F.col("styleName").alias("name")),
            institutions.where(F.col("institutionLocation").isNull()).select(F.lit("institution").alias("kind"), F.col("institutionName").alias("name")),
        ]
    )


def style_movement_name_clashes(movements: DataFrame, styles: DataFrame) -> DataFrame:
    """Movement and style names equal by key; their pairs drop out of the movement-style marts."""
    m = movements.select(name_key("movementName").alias("_key"), "movementName")
    s = styles.select(name_key("styleName").alias("_key"), "styleName")
    return m.join(s, "_key").select("movementName", "styleName")


def artists_without_paintings(artists: DataFrame, paintings: DataFrame) -> DataFrame:
    """Kept artists that no painting links to."""
    linked = paintings.where(F.col("artist_artistId").isNotNull()).select(F.col("artist_artistId").alias("artistId"))
    return artists.join(linked.distinct(), "artistId", "left_anti").select("artistId", "artistName")


def paintings_without_styles(paintings: DataFrame, links: DataFrame) -> DataFrame:
    """Paintings linked to no style, with their raw style text."""
    return paintings.join(links.select("paintingId"), "paintingId", "left_anti").select("paintingId", "style")


def fact_fanout_per_painting(paintings: DataFrame, artist_links: DataFrame, links: DataFrame, facts: DataFrame) -> DataFrame:
    """Per painting: its artist's institutions, its styles and its fact rows.

    Paintings meet the artist links themselves, not counts of them, so that both
    inputs of the join come straight from a shuffle and a prolific artist is
    split at run time.  One aggregation then counts all three.
    """
    def ones(df: DataFrame, id_col: str, name: str, one: Column) -> DataFrame:
        marks = {n: one if n == name else F.lit(0) for n in ("institutions", "styles", "fact_rows")}
        return df.select(F.col(id_col).alias("paintingId"), *[c.cast("long").alias(n) for n, c in marks.items()])

    schools = paintings.select("paintingId", F.col("artist_artistId").alias("artistId")).join(artist_links, "artistId", "left")
    stacked = _union(
        [
            ones(schools, "paintingId", "institutions", F.col("institutionId").isNotNull()),
            ones(links, "paintingId", "styles", F.lit(1)),
            ones(facts, "PaintingID", "fact_rows", F.lit(1)),
        ]
    )
    return stacked.groupBy("paintingId").agg(*[F.sum(c).alias(c) for c in ("institutions", "styles", "fact_rows")])


def _of_changed_paintings(rows: DataFrame) -> DataFrame:
    """Rows whose PaintingID has other fact rows on one side (`_n` = 1) than on the other (`_n` = -1).

    Two checksums of 40 bits a row tell the rows of a painting apart.  The paintings
    that differ are broadcast as bits, 64 neighbouring ids in a number.
    """
    # Hashes pass over NULLs, so their places are hashed too.
    values = [*[F.col(c) for c in FACT_COLUMNS], *[F.col(c).isNull() for c in FACT_COLUMNS]]
    sums = [F.sum(F.shiftright(F.xxhash64(F.lit(seed), *values), 24) * F.col("_n")) for seed in (1, 2)]
    changed = rows.where(F.col("PaintingID").isNotNull()).groupBy("PaintingID").agg(
        (F.sum("_n") != 0).alias("more"), *[(total != 0).alias(f"other_{i}") for i, total in enumerate(sums)]
    ).where("more OR other_0 OR other_1")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("PaintingID").bitwiseAND(F.lit(63)).cast("int"))
    word = F.shiftright("PaintingID", 6).alias("_word")
    words = changed.groupBy(word).agg(F.bit_or(bit).alias("_bits"))
    return rows.withColumn("_word", word).join(F.broadcast(words), "_word").where(F.col("_bits").bitwiseAND(bit) != 0).drop("_word", "_bits")


def fact_differences(kept: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Fact rows that one side holds more often than the other: `side`, the row, and how many more.

    Painting ids of arrivals depend on how the feed was cut, so `seq` identifies
    those paintings instead.  The others are first compared by checksums of their
    rows; only rows of paintings that differ are shuffled whole.
    """
    def rows(facts: DataFrame, sign: int) -> DataFrame:
        bulk_id = F.when(F.col("seq").isNull(), F.col("PaintingID"))
        return facts.select(*[c for c in FACT_COLUMNS if c != "PaintingID"], "seq", bulk_id.alias("PaintingID"), F.lit(sign).alias("_n"))

    both = rows(kept, 1).unionByName(rows(rebuilt, -1))
    suspects = _of_changed_paintings(both).unionByName(both.where(F.col("PaintingID").isNull()))
    balance = suspects.groupBy("seq", *FACT_COLUMNS).agg(F.sum("_n").alias("_n"))
    side = F.when(F.col("_n") > 0, "ingest_only").otherwise("rebuild_only")
    return balance.where(F.col("_n") != 0).select(side.alias("side"), "seq", *FACT_COLUMNS, F.abs("_n").alias("rows"))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its row count."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    )


def duplicate_keys(t: dict[str, DataFrame]) -> DataFrame:
    """Names stored twice by key (NULL as one key) and link pairs stored twice."""
    def pairs(table: str, a: str, b: str) -> DataFrame:
        # Nearly all pairs differ, so they are counted as numbers and only repeated ones become text.
        counted = t[table].groupBy(a, b).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
        return counted.select(F.lit(table).alias("table_name"), F.concat_ws(",", a, b).alias("value"), "rows")

    return _union(
        [
            duplicates(t["Artists"], name_key("artistName"), F.col("artistName"), "Artists"),
            duplicates(t["Movements"], name_key("movementName"), F.col("movementName"), "Movements"),
            duplicates(t["Styles"], name_key("styleName"), F.col("styleName"), "Styles"),
            duplicates(t["Institutions"], name_key("institutionName"), F.col("institutionName"), "Institutions"),
            pairs("PaintingStyles", "paintingId", "styleId"),
            pairs("ArtistInstitutions", "artistId", "institutionId"),
        ]
    )


def orphan_keys(t: dict[str, DataFrame]) -> DataFrame:
    """Foreign-key values without a parent row."""
    return _union(
        [
            orphans(t["Artists"], "movementId", t["Movements"], "movementId", "Artists"),
            orphans(t["Paintings"], "artist_artistId", t["Artists"], "artistId", "Paintings"),
            orphans(t["PaintingStyles"], "paintingId", t["Paintings"], "paintingId", "PaintingStyles"),
            orphans(t["PaintingStyles"], "styleId", t["Styles"], "styleId", "PaintingStyles"),
            orphans(t["ArtistInstitutions"], "artistId", t["Artists"], "artistId", "ArtistInstitutions"),
            orphans(t["ArtistInstitutions"], "institutionId", t["Institutions"], "institutionId", "ArtistInstitutions"),
        ]
    )


def arrival_replays(arrivals: DataFrame) -> DataFrame:
    """Feed rows delivered more than once."""
    return (
        arrivals.groupBy("seq")
        .agg(F.any_value("kind").alias("kind"), F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )
