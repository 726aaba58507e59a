"""Declared schemas of the raw inputs.  Fields bind by position; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 fields of an artist line, in file order.
ARTIST_FIELDS = [
    "artistName", "nationality", "citizenship", "gender", "styles", "movement",
    "movementsAlt", "birthPlace", "deathPlace", "birthYear", "deathYear", "firstYear",
    "lastYear", "picturesCount", "locations", "locationsWithYears", "stylesExtended",
    "stylesCount", "stylesYears", "occupations", "paintingsExhibitedAt",
    "paintingsExhibitedAtCount", "paintingSchool", "influencedBy", "influencedOn",
    "pupils", "teachers", "friendsAndCoworkers", "contemporary", "artMovement",
    "occupationType",
]
# Artist fields that load as integers.
ARTIST_INT_FIELDS = ["birthYear", "deathYear", "firstYear", "lastYear", "picturesCount"]

# Painting source A: name, style list, genre, movement, tags.
GALLERY_FIELDS = ["artistName", "style", "genre", "movement", "tags"]
# Painting source B: 14 fields with a free-text date.
ARCHIVE_FIELDS = [
    "authorName", "genre", "style", "nationality", "paintingSchool", "artMovement",
    "dateYear", "influencedBy", "influencedOn", "tag", "pupils", "locations",
    "teachers", "friendsAndCoworkers",
]
ARRIVAL_TEXT_FIELDS = [
    "artistName", "nationality", "citizenship", "gender", "movement", "birthYear",
    "paintingSchool", "style", "genre", "tags", "dateYear",
]


def _strings(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


def lined(fields: list[str]) -> T.StructType:
    """Schema of a parsed source: its line number, then its text fields."""
    return T.StructType([T.StructField("line_no", T.LongType(), True), *_strings(fields)])


PAINTER_ROWS = lined(ARTIST_FIELDS)
GALLERY_PAINTINGS = lined(GALLERY_FIELDS)
ARCHIVE_PAINTINGS = lined(ARCHIVE_FIELDS)
STYLE_ORIGINS = T.StructType(_strings(["styleName", "originCountry"]))
MOVEMENT_ORIGINS = T.StructType(_strings(["movementName", "originCountry"]))
INSTITUTION_ORIGINS = T.StructType(_strings(["institutionName", "originCountry"]))
ARRIVALS = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("kind", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("created_at", T.TimestampType(), True),
        *_strings(ARRIVAL_TEXT_FIELDS),
    ]
)
LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
# The CSV layout of an artist file: 31 text fields bound by position.
ARTIST_CSV = T.StructType(_strings(ARTIST_FIELDS))

# Table name -> declared schema, for the parsed inputs stored as Parquet.
INPUTS = {
    "painter_rows": PAINTER_ROWS,
    "gallery_paintings": GALLERY_PAINTINGS,
    "archive_paintings": ARCHIVE_PAINTINGS,
    "style_origins": STYLE_ORIGINS,
    "movement_origins": MOVEMENT_ORIGINS,
    "institution_origins": INSTITUTION_ORIGINS,
    "arrivals": ARRIVALS,
    "landing_lines": LANDING_LINES,
}
