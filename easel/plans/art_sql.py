"""Reference SQL (DuckDB dialect) stating what the bulk build and its marts return.

Used as an independent check of the DataFrame plans: the inputs are
registered as views under their table names and each statement must return
the same rows as its query.  Names compare by the same key as the library
(lower case, Latin accents removed), spelled out with `translate`.
"""

from __future__ import annotations

from easel.functions.names import ACCENTED, UNACCENTED
from easel.plans.art import INSTITUTION_STOP


def key(expr: str) -> str:
    """SQL for the name key of `expr`."""
    return f"translate(lower({expr}), '{ACCENTED}', '{UNACCENTED}')"


def whole(expr: str) -> str:
    """SQL for whole-number text (optionally '.0') as an integer, else NULL."""
    t = f"trim({expr}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[0-9]+(\\.0)?') "
        f"THEN TRY_CAST(regexp_extract({t}, '^([0-9]+)', 1) AS INTEGER) END"
    )


def year(expr: str) -> str:
    """SQL for the first run of four digits as an integer, else NULL."""
    return f"TRY_CAST(nullif(regexp_extract({expr}, '[0-9]{{4}}'), '') AS INTEGER)"


_INST_STOP = ", ".join("'" + s.lower().replace("'", "''") + "'" for s in INSTITUTION_STOP)
_INT_FIELDS = ["birthYear", "deathYear", "firstYear", "lastYear", "picturesCount"]

# The whole bulk warehouse as common table expressions.
WAREHOUSE_CTES = f"""
pr AS (SELECT *, row_number() OVER (ORDER BY line_no) AS artistId FROM painter_rows),
kept AS (
  SELECT * REPLACE ({", ".join(f"{whole(c)} AS {c}" for c in _INT_FIELDS)})
  FROM pr QUALIFY row_number() OVER (PARTITION BY {key("artistName")} ORDER BY line_no) = 1
),
movement_lookup AS (
  SELECT {key("trim(movementName, ' ')")} AS k, min(trim(originCountry, ' ')) AS origin
  FROM movement_origins GROUP BY 1
),
style_lookup AS (
  SELECT {key("trim(styleName, ' ')")} AS k, min(trim(originCountry, ' ')) AS origin
  FROM style_origins GROUP BY 1
),
institution_lookup AS (
  SELECT {key("trim(institutionName, ' ')")} AS k, min(trim(originCountry, ' ')) AS origin
  FROM institution_origins GROUP BY 1
),
movement_names AS (
  SELECT row_number() OVER (ORDER BY k) AS movementId, k, movementName FROM (
    SELECT {key("movement")} AS k, min(movement) AS movementName FROM kept WHERE movement != '' GROUP BY 1)
),
artists AS (
  SELECT kept.* EXCLUDE (line_no), m.movementId
  FROM kept LEFT JOIN movement_names m ON {key("kept.movement")} = m.k
),
painting_lines AS (
  SELECT 0 AS src, line_no, artistName, style, genre, movement, tags,
         NULL::VARCHAR AS nationality, NULL::VARCHAR AS paintingSchool, NULL::VARCHAR AS dateYear,
         NULL::VARCHAR AS influencedBy, NULL::VARCHAR AS influencedOn, NULL::VARCHAR AS pupils,
         NULL::VARCHAR AS locations, NULL::VARCHAR AS teachers, NULL::VARCHAR AS friendsAndCoworkers
  FROM gallery_paintings
  UNION ALL
  SELECT 1, line_no, authorName, style, genre, artMovement, tag, nationality, paintingSchool,
         dateYear, influencedBy, influencedOn, pupils, locations, teachers, friendsAndCoworkers
  FROM archive_paintings
),
paintings AS (
  SELECT row_number() OVER (ORDER BY p.src, p.line_no) AS paintingId,
         p.artistName, p.style, p.genre, p.movement, p.tags, p.nationality, p.paintingSchool,
         p.dateYear, p.influencedBy, p.influencedOn, p.pupils, p.locations, p.teachers,
         p.friendsAndCoworkers, a.artistId AS artist_artistId
  FROM painting_lines p LEFT JOIN artists a ON {key("p.artistName")} = {key("a.artistName")}
),
style_items AS (
  SELECT paintingId, trim(unnest(string_split(style, ',')), ' ') AS item,
         generate_subscripts(string_split(style, ','), 1) AS pos
  FROM paintings WHERE style IS NOT NULL
),
style_names AS (
  SELECT row_number() OVER (ORDER BY k) AS styleId, k, styleName FROM (
    SELECT {key("item")} AS k, min(item) AS styleName FROM style_items
    WHERE pos <= 3 AND {key("item")} NOT IN ('', 'unknown') GROUP BY 1)
),
painting_styles AS (
  SELECT DISTINCT r.paintingId, s.styleId, s.styleName FROM (
    SELECT paintingId, unnest(string_split(style, ',')) AS raw FROM paintings WHERE style IS NOT NULL) r
  JOIN style_names s ON {key("r.raw")} = s.k
),
painting_years AS (
  SELECT paintingId, {year("dateYear")} AS y FROM paintings
),
styles AS (
  SELECT s.styleId, s.styleName, nullif(sp.lo, 0) AS firstDate, nullif(sp.hi, 0) AS lastDate,
         l.origin AS majorLocation
  FROM style_names s
  LEFT JOIN (SELECT ps.styleId, min(y) AS lo, max(y) AS hi FROM painting_styles ps
             JOIN painting_years USING (paintingId) WHERE y IS NOT NULL GROUP BY 1) sp USING (styleId)
  LEFT JOIN style_lookup l ON l.k = s.k
),
movements AS (
  SELECT m.movementId, m.movementName, nullif(sp.lo, 0) AS periodStart, nullif(sp.hi, 0) AS periodEnd,
         l.origin AS majorLocation
  FROM movement_names m
  LEFT JOIN (SELECT a.movementId, min(y) AS lo, max(y) AS hi FROM paintings p
             JOIN painting_years USING (paintingId) JOIN artists a ON p.artist_artistId = a.artistId
             WHERE y IS NOT NULL GROUP BY 1) sp USING (movementId)
  LEFT JOIN movement_lookup l ON l.k = m.k
),
school_items AS (
  SELECT artistId, trim(unnest(string_split(paintingSchool, ',')), ' ') AS item,
         generate_subscripts(string_split(paintingSchool, ','), 1) AS pos
  FROM artists WHERE paintingSchool IS NOT NULL
),
institution_names AS (
  SELECT row_number() OVER (ORDER BY k) AS institutionId, k, institutionName FROM (
    SELECT {key("item")} AS k, min(item) AS institutionName FROM school_items
    WHERE pos <= 6 AND {key("item")} NOT IN ({_INST_STOP}) AND lower(item) NOT LIKE '%daguerreobase%'
    GROUP BY 1)
),
institutions AS (
  SELECT i.institutionId, i.institutionName, l.origin AS institutionLocation
  FROM institution_names i LEFT JOIN institution_lookup l ON l.k = i.k
),
artist_institutions AS (
  SELECT DISTINCT r.artistId, i.institutionId, i.institutionName FROM (
    SELECT artistId, unnest(string_split(paintingSchool, ',')) AS raw FROM artists
    WHERE paintingSchool IS NOT NULL) r
  JOIN institution_names i ON {key("r.raw")} = i.k
),
paint_data AS (
  SELECT p.paintingId AS PaintingID, p.dateYear AS Year, a.artistName AS Artist, a.gender AS Gender,
         a.birthYear AS BirthYear, a.nationality AS Nationality, a.citizenship AS Citizenship,
         m.movementName AS Movement, m.periodStart AS EarliestYearOfMovement,
         m.majorLocation AS MovementOrigin, i.institutionName AS Institution,
         i.institutionLocation AS InstitutionLocation, s.styleName AS Style,
         s.firstDate AS EarliestYearOfStyle, s.majorLocation AS StyleOrigin, p.tags AS TagsOfPainting
  FROM paintings p
  LEFT JOIN artists a ON p.artist_artistId = a.artistId
  LEFT JOIN movements m ON a.movementId = m.movementId
  LEFT JOIN artist_institutions ai ON ai.artistId = a.artistId
  LEFT JOIN institutions i ON i.institutionId = ai.institutionId
  LEFT JOIN painting_styles ps ON ps.paintingId = p.paintingId
  LEFT JOIN styles s ON s.styleId = ps.styleId
)
"""


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{select}"


_ARTIST_COLS = (
    "artistId, artistName, nationality, citizenship, gender, styles, movement, movementsAlt, "
    "birthPlace, deathPlace, birthYear, deathYear, firstYear, lastYear, picturesCount, locations, "
    "locationsWithYears, stylesExtended, stylesCount, stylesYears, occupations, paintingsExhibitedAt, "
    "paintingsExhibitedAtCount, paintingSchool, influencedBy, influencedOn, pupils, teachers, "
    "friendsAndCoworkers, contemporary, artMovement, occupationType, movementId"
)

ARTISTS_TABLE_SQL = _with(f"SELECT {_ARTIST_COLS} FROM artists")
PAINTINGS_TABLE_SQL = _with("SELECT * FROM paintings")
MOVEMENTS_DIM_SQL = _with("SELECT * FROM movements")
STYLES_DIM_SQL = _with("SELECT * FROM styles")
INSTITUTIONS_DIM_SQL = _with("SELECT * FROM institutions")
PAINTING_STYLES_BRIDGE_SQL = _with("SELECT paintingId, styleName FROM painting_styles")
ARTIST_INSTITUTIONS_BRIDGE_SQL = _with("SELECT artistId, institutionName FROM artist_institutions")
PAINT_DATA_SQL = _with("SELECT * FROM paint_data")

WAREHOUSE_ROW_COUNTS_SQL = _with(
    """SELECT 'Artists' AS table_name, count(*) AS rows FROM artists
UNION ALL SELECT 'Paintings', count(*) FROM paintings
UNION ALL SELECT 'Movements', count(*) FROM movements
UNION ALL SELECT 'Styles', count(*) FROM styles
UNION ALL SELECT 'Institutions', count(*) FROM institutions
UNION ALL SELECT 'PaintingStyles', count(*) FROM painting_styles
UNION ALL SELECT 'ArtistInstitutions', count(*) FROM artist_institutions
UNION ALL SELECT 'PaintData', count(*) FROM paint_data"""
)
