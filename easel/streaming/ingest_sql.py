"""Reference SQL (DuckDB dialect) for applying the whole arrivals feed to the bulk warehouse.

States the ingest rules as one set-based query over the inputs, as a check
of the streamed result; with the feed applied as one batch the painting ids
agree too.
"""

from __future__ import annotations

from easel.plans.art_sql import WAREHOUSE_CTES, key, whole, year


def nkey(expr: str) -> str:
    """Name key where NULL is a key of its own."""
    return f"coalesce('~' || {key(expr)}, '')"


INGEST_CTES = f"""{WAREHOUSE_CTES},
arr AS (SELECT * FROM arrivals QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
cand AS (
  SELECT *, {nkey("artistName")} AS nk FROM arr
  WHERE kind = 'artist' OR (kind = 'painting' AND artistName IS NOT NULL)
),
firsts AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY nk ORDER BY seq) = 1),
bulk_keys AS (SELECT DISTINCT {nkey("artistName")} AS nk FROM artists),
created AS (
  SELECT f.seq, f.kind = 'painting' AS from_painting, f.artistName, f.nationality,
         CASE WHEN f.kind = 'artist' THEN f.citizenship END AS citizenship,
         CASE WHEN f.kind = 'artist' THEN f.gender END AS gender,
         f.movement,
         CASE WHEN f.kind = 'artist' THEN {whole("f.birthYear")} END AS birthYear,
         CASE WHEN f.kind = 'painting' THEN {year("f.dateYear")} END AS firstYear,
         CASE WHEN f.kind = 'painting' THEN {year("f.dateYear")} END AS lastYear,
         f.paintingSchool,
         CASE WHEN f.kind = 'painting' THEN f.style END AS styles
  FROM firsts f WHERE f.nk NOT IN (SELECT nk FROM bulk_keys)
),
new_movements AS (
  SELECT movement AS movementName, seq, {key("movement")} AS k FROM created
  WHERE movement IS NOT NULL AND {key("movement")} NOT IN (SELECT k FROM movement_names)
  QUALIFY row_number() OVER (PARTITION BY {key("movement")} ORDER BY seq) = 1
),
school AS (
  SELECT seq, artistName, trim(unnest(string_split(paintingSchool, ',')), ' ') AS item,
         generate_subscripts(string_split(paintingSchool, ','), 1) AS pos
  FROM created WHERE paintingSchool IS NOT NULL
),
new_institutions AS (
  SELECT item AS institutionName, seq, {key("item")} AS k FROM school
  WHERE {key("item")} NOT IN (SELECT k FROM institution_names)
  QUALIFY row_number() OVER (PARTITION BY {key("item")} ORDER BY seq, pos) = 1
),
all_institutions AS (
  SELECT k, institutionName, institutionLocation FROM institution_names JOIN institutions USING (institutionId, institutionName)
  UNION ALL SELECT k, institutionName, NULL::VARCHAR FROM new_institutions
),
new_artist_links AS (
  SELECT DISTINCT s.seq, s.artistName, i.institutionName, i.institutionLocation
  FROM school s JOIN all_institutions i ON {key("s.item")} = i.k
),
painting_arrivals AS (
  SELECT (SELECT count(*) FROM paintings) + row_number() OVER (ORDER BY seq) AS paintingId, *
  FROM arr WHERE kind = 'painting'
),
pstyle AS (
  SELECT seq, trim(unnest(string_split(style, ',')), ' ') AS item,
         generate_subscripts(string_split(style, ','), 1) AS pos
  FROM painting_arrivals WHERE style IS NOT NULL
),
new_styles AS (
  SELECT item AS styleName, seq, {key("item")} AS k FROM pstyle
  WHERE {key("item")} NOT IN (SELECT k FROM style_names)
  QUALIFY row_number() OVER (PARTITION BY {key("item")} ORDER BY seq, pos) = 1
),
all_styles AS (
  SELECT k, styleName, firstDate, majorLocation FROM styles JOIN style_names USING (styleId, styleName)
  UNION ALL SELECT k, styleName, NULL::INTEGER, NULL::VARCHAR FROM new_styles
),
new_painting_links AS (
  SELECT DISTINCT p.seq, s.styleName FROM pstyle p JOIN all_styles s ON {key("p.item")} = s.k
),
all_movements AS (
  SELECT {key("movementName")} AS k, movementName, periodStart, majorLocation FROM movements
  UNION ALL SELECT k, movementName, NULL::INTEGER, NULL::VARCHAR FROM new_movements
),
all_artists AS (
  SELECT {key("a.artistName")} AS k, a.artistName, a.gender, a.birthYear, a.nationality, a.citizenship,
         m.movementName, m.periodStart, m.majorLocation AS movementOrigin
  FROM artists a LEFT JOIN movements m USING (movementId)
  UNION ALL
  SELECT {key("c.artistName")}, c.artistName, c.gender, c.birthYear, c.nationality, c.citizenship,
         m.movementName, m.periodStart, m.majorLocation
  FROM created c LEFT JOIN all_movements m ON {key("c.movement")} = m.k
),
artist_links_all AS (
  SELECT {key("a.artistName")} AS k, i.institutionName, i.institutionLocation
  FROM artist_institutions ai JOIN artists a USING (artistId) JOIN institutions i USING (institutionId)
  UNION ALL
  SELECT {key("l.artistName")}, l.institutionName, l.institutionLocation FROM new_artist_links l
),
ingest_facts AS (
  SELECT p.seq, p.paintingId AS PaintingID, p.dateYear AS Year, a.artistName AS Artist, a.gender AS Gender,
         a.birthYear AS BirthYear, a.nationality AS Nationality, a.citizenship AS Citizenship,
         a.movementName AS Movement, a.periodStart AS EarliestYearOfMovement, a.movementOrigin AS MovementOrigin,
         il.institutionName AS Institution, il.institutionLocation AS InstitutionLocation,
         s.styleName AS Style, s.firstDate AS EarliestYearOfStyle, s.majorLocation AS StyleOrigin,
         p.tags AS TagsOfPainting
  FROM painting_arrivals p
  LEFT JOIN all_artists a ON {key("p.artistName")} = a.k
  LEFT JOIN artist_links_all il ON il.k = a.k
  LEFT JOIN new_painting_links pl ON pl.seq = p.seq
  LEFT JOIN all_styles s ON {key("pl.styleName")} = s.k
)
"""


def _with(select: str) -> str:
    return f"WITH {INGEST_CTES}\n{select}"


INGEST_NEW_ARTISTS_SQL = _with("SELECT * FROM created")
INGEST_NEW_MOVEMENTS_SQL = _with("SELECT movementName, seq FROM new_movements")
INGEST_NEW_INSTITUTIONS_SQL = _with("SELECT institutionName, seq FROM new_institutions")
INGEST_NEW_STYLES_SQL = _with("SELECT styleName, seq FROM new_styles")
INGEST_PAINTING_STYLE_LINKS_SQL = _with("SELECT seq, styleName FROM new_painting_links")
INGEST_ARTIST_INSTITUTION_LINKS_SQL = _with("SELECT DISTINCT artistName, institutionName FROM new_artist_links")
INGEST_NEW_PAINTINGS_SQL = _with(
    f"""SELECT p.seq, p.paintingId, p.artistName, p.style, p.genre, p.tags, p.dateYear, p.nationality,
       p.movement, p.paintingSchool, a.artistName AS artist
FROM painting_arrivals p LEFT JOIN all_artists a ON {key("p.artistName")} = a.k"""
)
INGEST_IGNORED_ARTIST_ARRIVALS_SQL = _with(
    f"""SELECT seq, artistName, CASE WHEN {nkey("artistName")} IN (SELECT nk FROM bulk_keys) THEN 'bulk' ELSE 'feed' END AS known_from
FROM arr WHERE kind = 'artist' AND seq NOT IN (SELECT seq FROM created)"""
)
INGEST_ARRIVALS_STREAM_SQL = _with("SELECT * FROM ingest_facts")
