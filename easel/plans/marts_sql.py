"""Reference SQL (DuckDB dialect) for the marts, over the bulk warehouse of art_sql."""

from __future__ import annotations

from easel.plans.art_sql import WAREHOUSE_CTES, key


def _with(select: str) -> str:
    return f"WITH {WAREHOUSE_CTES}\n{select}"


def _order(c: str, desc: bool = False) -> str:
    d = " DESC" if desc else ""
    return f"{key(c)}{d}, {c}{d}"


def _list(col: str, out: str) -> str:
    return (
        f"(SELECT PaintingID, string_agg(v, ', ' ORDER BY k, v) AS {out} FROM ("
        f"SELECT PaintingID, {key(col)} AS k, min({col}) AS v FROM paint_data WHERE {col} IS NOT NULL "
        f"GROUP BY 1, 2) GROUP BY 1)"
    )


_GROUPED = f"""SELECT g.PaintingID, g.Artist, g.Gender, g.BirthYear, g.Nationality, g.Citizenship, g.Movement,
       g.EarliestYearOfMovement, g.MovementOrigin, i.Institutions, l.InstitutionLocations, s.Styles,
       o.StyleOrigins, g.TagsOfPainting
FROM (SELECT PaintingID, any_value(Artist) AS Artist, any_value(Gender) AS Gender,
             any_value(BirthYear) AS BirthYear, any_value(Nationality) AS Nationality,
             any_value(Citizenship) AS Citizenship, any_value(Movement) AS Movement,
             any_value(EarliestYearOfMovement) AS EarliestYearOfMovement,
             any_value(MovementOrigin) AS MovementOrigin, any_value(TagsOfPainting) AS TagsOfPainting
      FROM paint_data GROUP BY PaintingID) g
LEFT JOIN {_list("Institution", "Institutions")} i USING (PaintingID)
LEFT JOIN {_list("InstitutionLocation", "InstitutionLocations")} l USING (PaintingID)
LEFT JOIN {_list("Style", "Styles")} s USING (PaintingID)
LEFT JOIN {_list("StyleOrigin", "StyleOrigins")} o USING (PaintingID)"""
GROUPED_PAINTINGS_SQL = _with(_GROUPED)

_PAIRS = (
    "SELECT Movement, Style, count(*) AS Amount FROM paint_data WHERE Movement IS NOT NULL "
    f"AND Style IS NOT NULL AND {key('Movement')} != {key('Style')} GROUP BY 1, 2"
)

STYLES_PER_INSTITUTION_SQL = _with(
    "SELECT Institution, Style, count(*) AS Count FROM paint_data "
    "WHERE Institution IS NOT NULL AND Style IS NOT NULL GROUP BY 1, 2 "
    f"ORDER BY {_order('Institution')}, Count DESC, {_order('Style')}"
)
STYLES_PER_MOVEMENT_SQL = _with(f"{_PAIRS} ORDER BY {_order('Movement')}, Amount DESC, {_order('Style')}")
MOVEMENTS_PER_STYLE_SQL = _with(f"{_PAIRS} ORDER BY {_order('Style')}, Amount DESC, {_order('Movement')}")
MOVEMENT_STYLE_PAIRS_SQL = _with(
    f"SELECT Style, Movement, Amount FROM ({_PAIRS}) ORDER BY Amount DESC, {_order('Style')}, {_order('Movement')}"
)
STYLES_PER_MOVEMENT_DISTINCT_PAINTINGS_SQL = _with(
    "SELECT Movement, Style, count(DISTINCT PaintingID) AS Paintings FROM paint_data WHERE Movement IS NOT NULL "
    f"AND Style IS NOT NULL AND {key('Movement')} != {key('Style')} GROUP BY 1, 2 "
    f"ORDER BY {_order('Movement')}, Paintings DESC, {_order('Style')}"
)
PAINTINGS_PER_ARTIST_SQL = _with(
    "SELECT Artist, count(DISTINCT PaintingID) AS Amount FROM paint_data WHERE Artist IS NOT NULL "
    f"GROUP BY 1 ORDER BY Amount DESC, {_order('Artist')}"
)
PAINTINGS_PER_MOVEMENT_SQL = _with(
    "SELECT Movement, count(DISTINCT PaintingID) AS Amount FROM paint_data WHERE Movement IS NOT NULL "
    f"GROUP BY 1 ORDER BY Amount ASC, {_order('Movement')}"
)
STYLES_PER_INSTITUTION_PAGE_SQL = _with(
    "SELECT pos::INTEGER AS pos, Institution, Style, Count FROM ("
    f"SELECT row_number() OVER (ORDER BY {_order('Institution')}, Count DESC, {_order('Style')}) AS pos, * FROM ("
    "SELECT Institution, Style, count(*) AS Count FROM paint_data "
    "WHERE Institution IS NOT NULL AND Style IS NOT NULL GROUP BY 1, 2)) WHERE pos BETWEEN 36 AND 55 ORDER BY pos"
)
MULTI_STYLE_PAINTINGS_SQL = _with(
    f"SELECT PaintingID, Artist, Styles, StyleOrigins FROM ({_GROUPED}) WHERE Styles LIKE '%,%'"
)


def _null_first(c: str) -> str:
    return f"{key(c)} ASC NULLS FIRST, {c} ASC NULLS FIRST"


PAINT_DATA_PREVIEW_SQL = _with(
    "SELECT pos::INTEGER AS pos, * EXCLUDE (pos) FROM ("
    f"SELECT row_number() OVER (ORDER BY PaintingID, {_null_first('Institution')}, {_null_first('Style')}) AS pos, * "
    "FROM paint_data) WHERE pos <= 20 ORDER BY pos"
)
LATEST_PAINTINGS_SQL = _with("SELECT * FROM paintings ORDER BY paintingId DESC LIMIT 5")


def _commonest(kind: str) -> str:
    return f"(SELECT v FROM traits t WHERE t.Style = s.Style AND kind = '{kind}' ORDER BY n DESC, k LIMIT 1)"


YEAR = "nullif(try_cast(nullif(regexp_extract(Year, '[0-9]{4}'), '') AS INT), 0)"
STYLE_PROFILES_SQL = _with(f"""
, p AS (SELECT DISTINCT PaintingID, Style, Artist, Nationality, Movement, {YEAR} // 10 * 10 AS decade
  FROM paint_data WHERE Style IS NOT NULL),
traits AS (
  SELECT Style, 'nationality' AS kind, {key("Nationality")} AS k, min(Nationality) AS v, count(*) AS n FROM p WHERE trim(Nationality) <> '' GROUP BY 1, 2, 3
  UNION ALL SELECT Style, 'movement', {key("Movement")}, min(Movement), count(*) FROM p WHERE trim(Movement) <> '' GROUP BY 1, 2, 3
  UNION ALL SELECT Style, 'decade', lpad(decade::VARCHAR, 4, '0'), decade::VARCHAR, count(*) FROM p WHERE decade IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT Style, paintings, artists, {_commonest("nationality")} AS nationality, {_commonest("movement")} AS movement,
  {_commonest("decade")}::INT AS decade
FROM (SELECT Style, count(*) AS paintings, count(DISTINCT Artist) AS artists FROM p GROUP BY 1) s""")
INSTITUTION_FOCUS_SQL = _with(f"""
, d AS (SELECT Institution, {YEAR} // 100 * 100 AS century, Style, PaintingID FROM paint_data
  WHERE Institution IS NOT NULL AND Style IS NOT NULL AND {YEAR} IS NOT NULL),
s AS (SELECT Institution, century, Style, count(DISTINCT PaintingID) AS n FROM d GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY Institution, century ORDER BY n DESC, {key("Style")}) = 1)
SELECT Institution, century, (SELECT count(DISTINCT PaintingID) FROM d WHERE d.Institution = s.Institution AND d.century = s.century) AS paintings,
  Style AS style, n AS style_paintings, lag(Style) OVER (PARTITION BY Institution ORDER BY century) AS previous_style FROM s""")
