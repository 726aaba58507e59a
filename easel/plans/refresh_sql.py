"""Reference SQL (DuckDB dialect) for the refresh of years and origins and for the completed artists."""

from __future__ import annotations

from easel.plans.art_sql import WAREHOUSE_CTES, key, year
from easel.streaming.ingest_sql import INGEST_CTES

# Every stored name with its old values, its years over all stored paintings and links, and its looked-up origin.
DIMENSION_REFRESH_SQL = f"""WITH {INGEST_CTES},
all_facts AS (
  SELECT * FROM paint_data UNION ALL SELECT * EXCLUDE (seq) FROM ingest_facts
),
dated AS (
  SELECT 'style' AS kind, ps.styleName AS name, y FROM painting_styles ps JOIN painting_years USING (paintingId)
  UNION ALL SELECT 'style', l.styleName, {year("p.dateYear")} FROM new_painting_links l JOIN painting_arrivals p USING (seq)
  UNION ALL SELECT 'movement', m.movementName, y FROM paintings p JOIN painting_years USING (paintingId)
            JOIN artists a ON a.artistId = p.artist_artistId JOIN movements m USING (movementId)
  UNION ALL SELECT 'movement', a.movementName, {year("p.dateYear")} FROM painting_arrivals p JOIN all_artists a ON {key("p.artistName")} = a.k
            WHERE a.movementName IS NOT NULL
),
spans AS (SELECT kind, name, nullif(min(y), 0) AS first_year, nullif(max(y), 0) AS last_year FROM dated WHERE y IS NOT NULL GROUP BY ALL),
stored AS (
  SELECT 'movement' AS kind, movementName AS name, periodStart AS old_first, periodEnd AS old_last, majorLocation AS old_location FROM movements
  UNION ALL SELECT 'movement', movementName, NULL, NULL, NULL FROM new_movements
  UNION ALL SELECT 'style', styleName, firstDate, lastDate, majorLocation FROM styles
  UNION ALL SELECT 'style', styleName, NULL, NULL, NULL FROM new_styles
  UNION ALL SELECT 'institution', institutionName, NULL, NULL, institutionLocation FROM institutions
  UNION ALL SELECT 'institution', institutionName, NULL, NULL, NULL FROM new_institutions
),
origins AS (
  SELECT 'movement' AS kind, * FROM movement_lookup UNION ALL SELECT 'style', * FROM style_lookup
  UNION ALL SELECT 'institution', * FROM institution_lookup
),
renewed AS (
  SELECT s.*, p.first_year, p.last_year, o.origin AS location
  FROM stored s LEFT JOIN spans p USING (kind, name) LEFT JOIN origins o ON o.kind = s.kind AND o.k = {key("s.name")}
)
SELECT kind, name, first_year, last_year, location, CASE kind
    WHEN 'movement' THEN (SELECT count(*) FROM all_facts f WHERE f.Movement = name
                          AND (f.EarliestYearOfMovement IS DISTINCT FROM first_year OR f.MovementOrigin IS DISTINCT FROM location))
    WHEN 'style' THEN (SELECT count(*) FROM all_facts f WHERE f.Style = name
                       AND (f.EarliestYearOfStyle IS DISTINCT FROM first_year OR f.StyleOrigin IS DISTINCT FROM location))
    ELSE (SELECT count(*) FROM all_facts f WHERE f.Institution = name AND f.InstitutionLocation IS DISTINCT FROM location)
  END AS fact_rows
FROM renewed
WHERE old_first IS DISTINCT FROM first_year OR old_last IS DISTINCT FROM last_year OR old_location IS DISTINCT FROM location"""


def _most_frequent(column: str) -> str:
    """The most frequent non-blank text of a column per name key, the binary-smallest of equals."""
    return f"""{column}_offer AS (
  SELECT k, {column} AS {column}_new FROM named WHERE trim({column}, ' ') <> '' GROUP BY k, {column}
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, {column}) = 1
)"""


def _after(column: str) -> str:
    return f"CASE WHEN coalesce(trim(a.{column}, ' '), '') = '' THEN coalesce({column}_new, a.{column}) ELSE a.{column} END"


ARTIST_BACKFILL_SQL = f"""WITH {WAREHOUSE_CTES},
named AS (
  SELECT *, {key("artistName")} AS k, nullif({year("dateYear")}, 0) AS y FROM paintings WHERE trim(artistName, ' ') <> ''
),
{_most_frequent("nationality")}, {_most_frequent("movement")}, {_most_frequent("paintingSchool")},
groups AS (SELECT k, min(artistName) AS spelling, min(y) AS lo, max(y) AS hi, count(*) AS paintings FROM named GROUP BY k),
completed AS (
  SELECT coalesce(a.artistName, g.spelling) AS artistName, a.artistId IS NULL AS created,
         {_after("nationality")} AS nationality, {_after("movement")} AS movement, {_after("paintingSchool")} AS paintingSchool,
         coalesce(a.firstYear, g.lo) AS firstYear, coalesce(a.lastYear, g.hi) AS lastYear, g.paintings,
         a.nationality AS n0, a.movement AS m0, a.paintingSchool AS s0, a.firstYear AS f0, a.lastYear AS l0
  FROM groups g LEFT JOIN artists a ON {key("a.artistName")} = g.k
  LEFT JOIN nationality_offer USING (k) LEFT JOIN movement_offer USING (k) LEFT JOIN paintingSchool_offer USING (k)
)
SELECT artistName, created, nationality, movement, paintingSchool, firstYear, lastYear, paintings FROM completed
WHERE created OR (nationality, movement, paintingSchool, firstYear, lastYear) IS DISTINCT FROM (n0, m0, s0, f0, l0)"""
