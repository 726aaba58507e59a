"""Reference SQL (DuckDB dialect) for the quality and profiling reports."""

from __future__ import annotations

from easel.plans.art_sql import INSTITUTION_STOP, WAREHOUSE_CTES, key, whole, year

_INST_STOP = ", ".join("'" + s.lower().replace("'", "''") + "'" for s in INSTITUTION_STOP)
_INT_FIELDS = ["birthYear", "deathYear", "firstYear", "lastYear", "picturesCount"]


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{select}"


def _lookups() -> str:
    return " UNION ALL ".join(
        f"SELECT '{kind}' AS kind, trim({n}, ' ') AS name, trim(originCountry, ' ') AS origin FROM {t}"
        for kind, n, t in [
            ("style", "styleName", "style_origins"),
            ("movement", "movementName", "movement_origins"),
            ("institution", "institutionName", "institution_origins"),
        ]
    )


DUPLICATE_ARTIST_NAMES_SQL = f"""SELECT min(artistName) AS artistName, count(*) AS lines,
       count(DISTINCT artistName) AS spellings, min(line_no) AS first_line_no
FROM painter_rows GROUP BY {key("artistName")} HAVING count(*) >= 2"""

ARTIST_NAME_VARIANTS_SQL = f"""WITH s AS (
  SELECT {key("artistName")} AS k, artistName AS spelling, count(*) AS lines, min(line_no) AS first_line_no
  FROM painter_rows WHERE artistName IS NOT NULL GROUP BY 1, 2),
g AS (SELECT k, min(spelling) AS canonical FROM s GROUP BY k HAVING count(*) >= 2)
SELECT g.canonical, s.spelling, s.lines, s.first_line_no FROM s JOIN g USING (k)"""

UNMATCHED_PAINTING_ARTISTS_SQL = f"""WITH names AS (
  SELECT artistName FROM gallery_paintings UNION ALL SELECT authorName FROM archive_paintings)
SELECT min(artistName) AS artistName, count(*) AS paintings FROM names
WHERE artistName IS NOT NULL
  AND {key("artistName")} NOT IN (SELECT {key("artistName")} FROM painter_rows WHERE artistName IS NOT NULL)
GROUP BY {key("artistName")}"""


def _max_items(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS source_table, '{column}' AS \"column\", "
        f"max(length({column}) - length(replace({column}, ',', '')) + 1)::INTEGER AS max_items FROM {table}"
    )


MAX_LIST_LENGTHS_SQL = " UNION ALL ".join(
    [_max_items("gallery_paintings", "style"), _max_items("archive_paintings", "style"), _max_items("painter_rows", "paintingSchool")]
)

YEAR_TEXT_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT line_no, '{c}' AS field, {c} AS value FROM painter_rows WHERE {c} IS NOT NULL "
    f"AND trim({c}, ' ') != '' AND NOT regexp_full_match(trim({c}, ' '), '[0-9]+(\\.0)?')"
    for c in _INT_FIELDS
)

DUPLICATE_PAINTING_LINES_SQL = """SELECT 'A' AS source, min(line_no) AS first_line_no, count(*) AS copies
FROM gallery_paintings GROUP BY artistName, style, genre, movement, tags HAVING count(*) >= 2
UNION ALL
SELECT 'B', min(line_no), count(*) FROM archive_paintings
GROUP BY authorName, genre, style, nationality, paintingSchool, artMovement, dateYear, influencedBy,
         influencedOn, tag, pupils, locations, teachers, friendsAndCoworkers HAVING count(*) >= 2"""

ORIGIN_LOOKUPS_SQL = f"""SELECT kind, min(name) AS name, min(origin) AS origin FROM ({_lookups()})
WHERE name != '' GROUP BY kind, {key("name")}"""

LOOKUP_CONFLICTS_SQL = f"""SELECT kind, min(name) AS name, count(*) AS rows, count(DISTINCT origin) AS origins
FROM ({_lookups()}) GROUP BY kind, {key("name")} HAVING count(*) >= 2"""

ARRIVAL_REPLAYS_SQL = """SELECT seq, any_value(kind) AS kind, count(*) AS deliveries FROM arrivals
GROUP BY seq HAVING count(*) > 1"""

STYLE_LIST_ITEMS_SQL = _with(
    """SELECT paintingId, generate_subscripts(string_split(style, ','), 1)::INTEGER AS pos,
       unnest(string_split(style, ',')) AS item, trim(unnest(string_split(style, ',')), ' ') AS trimmed
FROM paintings WHERE style IS NOT NULL"""
)

PAINTING_FIRST_YEARS_SQL = _with(
    f"SELECT paintingId, dateYear, {year('dateYear')} AS year FROM paintings WHERE dateYear IS NOT NULL"
)

UNLINKED_STYLE_ITEMS_SQL = _with(
    f"""SELECT DISTINCT t.paintingId, s.styleName FROM style_items t JOIN style_names s ON {key("t.item")} = s.k
EXCEPT SELECT paintingId, styleName FROM painting_styles"""
)

STYLE_ITEMS_BEYOND_CAP_SQL = _with(
    f"""SELECT min(item) AS item, count(DISTINCT paintingId) AS paintings FROM style_items
WHERE pos > 3 AND {key("item")} NOT IN ('', 'unknown')
  AND {key("item")} NOT IN (SELECT {key("item")} FROM style_items WHERE pos <= 3)
GROUP BY {key("item")}"""
)

REJECTED_INSTITUTION_ITEMS_SQL = _with(
    f"""SELECT item, count(DISTINCT artistId) AS artists FROM school_items
WHERE pos <= 6 AND ({key("item")} IN ({_INST_STOP}) OR lower(item) LIKE '%daguerreobase%')
GROUP BY item"""
)

NAMES_WITHOUT_ORIGIN_SQL = _with(
    """SELECT 'movement' AS kind, movementName AS name FROM movements WHERE majorLocation IS NULL
UNION ALL SELECT 'style', styleName FROM styles WHERE majorLocation IS NULL
UNION ALL SELECT 'institution', institutionName FROM institutions WHERE institutionLocation IS NULL"""
)

STYLE_MOVEMENT_NAME_CLASHES_SQL = _with(
    "SELECT m.movementName, s.styleName FROM movement_names m JOIN style_names s ON m.k = s.k"
)

ARTISTS_WITHOUT_PAINTINGS_SQL = _with(
    """SELECT artistId, artistName FROM artists
WHERE artistId NOT IN (SELECT artist_artistId FROM paintings WHERE artist_artistId IS NOT NULL)"""
)

PAINTINGS_WITHOUT_STYLES_SQL = _with(
    "SELECT paintingId, style FROM paintings WHERE paintingId NOT IN (SELECT paintingId FROM painting_styles)"
)

PAINTING_STYLES_BRIDGE_TRIMMED_SQL = _with(
    f"SELECT DISTINCT t.paintingId, s.styleName FROM style_items t JOIN style_names s ON {key('t.item')} = s.k"
)

ARTIST_INSTITUTIONS_BRIDGE_TRIMMED_SQL = _with(
    f"SELECT DISTINCT t.artistId, i.institutionName FROM school_items t JOIN institution_names i ON {key('t.item')} = i.k"
)

FACT_FANOUT_PER_PAINTING_SQL = _with(
    """SELECT p.paintingId,
       coalesce((SELECT count(*) FROM artist_institutions ai WHERE ai.artistId = p.artist_artistId), 0) AS institutions,
       coalesce((SELECT count(*) FROM painting_styles ps WHERE ps.paintingId = p.paintingId), 0) AS styles,
       (SELECT count(*) FROM paint_data f WHERE f.PaintingID = p.paintingId) AS fact_rows
FROM paintings p"""
)

APPROX_PAINTINGS_PER_STYLE_EXACT_SQL = _with(
    "SELECT Style, count(DISTINCT PaintingID)::DOUBLE AS paintings_estimate FROM paint_data WHERE Style IS NOT NULL GROUP BY 1"
)
APPROX_ARTISTS_PER_INSTITUTION_EXACT_SQL = _with(
    "SELECT Institution, count(DISTINCT Artist)::DOUBLE AS artists_estimate FROM paint_data "
    "WHERE Institution IS NOT NULL AND Artist IS NOT NULL GROUP BY 1"
)
