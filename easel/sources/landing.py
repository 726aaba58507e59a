"""Landing files: raw artist CSV lines parsed into records, with a quarantine.

A line is split on commas outside double quotes (see `parse_fields`).  Line 1
of every file is its header and empty lines are skipped; a line with exactly
the expected number of fields becomes a record, any other goes to the
quarantine with its field count and raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from easel.sources.csv import parse_fields
from easel.sources.schemas import ARTIST_FIELDS


def classify_lines(lines: DataFrame, fields: list[str] = ARTIST_FIELDS) -> DataFrame:
    """Tag each (file_name, line_no, line) row: header, blank, record or rejected, with its fields."""
    text = F.regexp_replace("line", "\r\\z", "")
    parsed = lines.withColumn("_fields", parse_fields(text)).withColumn(
        "_kind",
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(text == "", F.lit("blank"))
        .when(F.size("_fields") == len(fields), F.lit("record"))
        .otherwise(F.lit("rejected")),
    )
    return parsed


def landing_records(classified: DataFrame, fields: list[str] = ARTIST_FIELDS) -> DataFrame:
    """Accepted lines as records: file_name, line_no and the fields by position, as text."""
    return classified.where(F.col("_kind") == "record").select(
        "file_name", "line_no", *[F.col("_fields")[i].alias(f) for i, f in enumerate(fields)]
    )


def landing_quarantine(classified: DataFrame) -> DataFrame:
    """Lines with a wrong field count: file_name, line_no, fields, line (raw)."""
    return classified.where(F.col("_kind") == "rejected").select(
        "file_name", "line_no", F.size("_fields").cast("int").alias("fields"), "line"
    )


def store_lines(classified: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the records and, beside them, the quarantined lines under `folder`; both read back."""
    stored = []
    for name, rows in [("records", landing_records(classified)), ("quarantine", landing_quarantine(classified))]:
        path = f"{folder}/{name}"
        rows.write.parquet(path)
        stored.append(rows.sparkSession.read.schema(rows.schema).parquet(path))
    return stored[0], stored[1]


def landing_summary(classified: DataFrame) -> DataFrame:
    """Per file: all lines, loaded records, blank lines and rejected lines."""
    def n(kind: str):
        return F.count(F.when(F.col("_kind") == kind, 1))

    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        n("record").alias("records"),
        n("blank").alias("blank"),
        n("rejected").alias("rejected"),
    )


def file_lines(lines: DataFrame, base: str) -> DataFrame:
    """Number lines by file: (path, start, at, line) becomes (file_name, line_no, line).

    `start` is where the part of the file that a task has read begins, and `at`
    counts on from line to line within a part.  `file_name` is the path
    relative to `base`.
    """
    parts = lines.groupBy("path", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    prefix = base.rstrip("/") + "/"
    name = F.when(F.col("path").startswith(prefix), F.substring("path", len(prefix) + 1, 1 << 30)).otherwise(F.col("path"))
    line_no = F.col("before") + F.col("at") - F.col("first") + 1
    return lines.join(parts, ["path", "start"]).select(name.alias("file_name"), line_no.alias("line_no"), "line")
