"""Reference SQL (DuckDB dialect) for the feed applied in one batch per day."""

from __future__ import annotations

from easel.plans.art_sql import key
from easel.streaming.ingest_sql import INGEST_CTES

_DAY = "(arrived_at AT TIME ZONE 'UTC')::DATE"
DAILY_CTES = f"""{INGEST_CTES},
days AS (
  SELECT {_DAY} AS day, row_number() OVER (ORDER BY {_DAY}) AS batch, min(seq) AS first_seq, max(seq) AS last_seq,
         count(*) AS deliveries, count(DISTINCT seq) AS applied
  FROM arrivals GROUP BY 1
),
batch_of AS (SELECT a.seq, d.batch FROM arr a JOIN days d ON {_DAY.replace("arrived_at", "a.arrived_at")} = d.day),
facts AS (
  SELECT 0 AS batch, PaintingID, Artist, Movement, Institution, Style FROM paint_data
  UNION ALL SELECT batch, PaintingID, Artist, Movement, Institution, Style FROM ingest_facts JOIN batch_of USING (seq)
),
mart_counts AS (
  SELECT batch, 'styles_per_institution' AS mart, Institution AS name, Style AS style, count(*) AS n FROM facts
  WHERE Institution IS NOT NULL AND Style IS NOT NULL GROUP BY ALL
  UNION ALL SELECT batch, 'movement_style_pairs', Movement, Style, count(*) FROM facts
  WHERE {key("Movement")} <> {key("Style")} GROUP BY ALL
  UNION ALL SELECT batch, 'paintings_per_artist', Artist, NULL, count(DISTINCT PaintingID) FROM facts WHERE Artist IS NOT NULL GROUP BY ALL
  UNION ALL SELECT batch, 'paintings_per_movement', Movement, NULL, count(DISTINCT PaintingID) FROM facts WHERE Movement IS NOT NULL GROUP BY ALL
)
"""


def _rows(table: str) -> str:
    return f"(SELECT count(*) FROM {table} t JOIN batch_of b USING (seq) WHERE b.batch = d.batch)"


INGEST_BATCH_LOG_SQL = f"""WITH {DAILY_CTES}
SELECT batch, first_seq, last_seq, deliveries, applied,
       {_rows("created")} AS artists, {_rows("painting_arrivals")} AS paintings, {_rows("new_movements")} AS movements,
       {_rows("new_styles")} AS styles, {_rows("new_institutions")} AS institutions, {_rows("new_painting_links")} AS painting_styles,
       {_rows("new_artist_links")} AS artist_institutions, {_rows("ingest_facts")} AS paint_data
FROM days d"""
STORED_MART_CHANGES_SQL = f"""WITH {DAILY_CTES}
SELECT batch, mart, name, style, amount - n AS amount_before, amount AS amount_after
FROM (SELECT *, sum(n) OVER (PARTITION BY mart, name, style ORDER BY batch)::BIGINT AS amount FROM mart_counts) WHERE batch > 0"""
