"""Reference SQL (DuckDB dialect) for reading the landing lines as artist records."""

from __future__ import annotations

from easel.sources.schemas import ARTIST_FIELDS

_PARSED = """l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t FROM landing_lines),
p AS (
  SELECT *, CASE WHEN line_no = 1 THEN 'header' WHEN t = '' THEN 'blank' END AS tag,
         list_transform(
           regexp_extract_all(',' || t, ',((?:"[^"]*(?:"|$)|[^,"]+)*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields
  FROM l
),
c AS (
  SELECT *, coalesce(tag, CASE WHEN len(fields) = 31 THEN 'record' ELSE 'rejected' END) AS kind FROM p
)"""

LANDING_CSV_LOAD_SQL = (
    f"WITH {_PARSED}\nSELECT file_name, line_no, "
    + ", ".join(f"fields[{i + 1}] AS {f}" for i, f in enumerate(ARTIST_FIELDS))
    + "\nFROM c WHERE kind = 'record'"
)
LANDING_QUARANTINE_SQL = (
    f"WITH {_PARSED}\nSELECT file_name, line_no, len(fields)::INTEGER AS fields, line FROM c WHERE kind = 'rejected'"
)
LANDING_FILE_SUMMARY_SQL = f"""WITH {_PARSED}
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE kind = 'record') AS records,
       count(*) FILTER (WHERE kind = 'blank') AS blank, count(*) FILTER (WHERE kind = 'rejected') AS rejected
FROM c GROUP BY file_name"""
