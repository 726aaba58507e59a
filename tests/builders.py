"""Small hand-made input folders for tests.

All names, places and styles here are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

from easel.sources.schemas import (
    ARCHIVE_FIELDS,
    ARRIVALS,
    ARTIST_FIELDS,
    GALLERY_FIELDS,
    INPUTS,
)


def _rows(fields: list[str], rows: list[dict], default="") -> list[tuple]:
    out = []
    for i, r in enumerate(rows):
        line = r.get("line_no", i + 2)
        out.append((line, *[r.get(f, default) for f in fields]))
    return out


def write_inputs(
    spark: SparkSession,
    painters: list[dict],
    gallery: list[dict] = (),
    archive: list[dict] = (),
    styles: list[tuple] = (),
    movements: list[tuple] = (),
    institutions: list[tuple] = (),
    arrivals: list[dict] = (),
    folder: str | None = None,
) -> str:
    """Write the inputs as `<table>.parquet` files in a fresh folder and return it."""
    folder = folder or tempfile.mkdtemp(prefix="easel-inputs-")
    tables = {
        "painter_rows": _rows(ARTIST_FIELDS, painters),
        "gallery_paintings": _rows(GALLERY_FIELDS, list(gallery)),
        "archive_paintings": _rows(ARCHIVE_FIELDS, list(archive)),
        "style_origins": list(styles),
        "movement_origins": list(movements),
        "institution_origins": list(institutions),
        "arrivals": [tuple(a.get(f.name) for f in ARRIVALS.fields) for a in arrivals],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, INPUTS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
