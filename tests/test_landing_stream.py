"""The landing folder stream loads each file once, across a stop and restart.

The CSV lines are made up for the test, including a cut-short line, a quoted
comma, doubled quotes and carriage returns.
"""

from __future__ import annotations

import os
import tempfile

from easel.sources.landing import classify_lines, landing_quarantine, landing_records
from easel.sources.schemas import ARTIST_FIELDS, LANDING_LINES
from easel.streaming.landing import loaded_records, quarantined_lines, start_landing_stream

HEADER = ",".join(ARTIST_FIELDS)


def record(name: str, school: str = "") -> str:
    fields = [name] + [""] * 21 + [school] + [""] * 8
    return ",".join(fields)


FILES = {
    "drop-1.csv": ["﻿" + HEADER + "\r", record("Ann Example") + "\r", "", record('"Bo, the Elder"', '"A ""B"" School"')],
    "drop-2.csv": [HEADER, record("Cy Sample"), "Cut,short,line"],
    "drop-3.csv": [HEADER, record("Di Person") + ",extra", record("Ed Person")],
}


def _write(folder: str, names: list[str]) -> None:
    for name in names:
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(FILES[name]) + "\n")


def _run(spark, folder, out, ckpt, files=1):
    q = start_landing_stream(spark, folder, out, checkpoint=ckpt, max_files_per_trigger=files)
    q.awaitTermination()
    assert q.exception() is None


def test_stream_equals_batch_load_across_restart(spark):
    folder = tempfile.mkdtemp(prefix="easel-landing-")
    out = tempfile.mkdtemp(prefix="easel-landing-out-")
    ckpt = tempfile.mkdtemp(prefix="easel-landing-ckpt-")
    _write(folder, ["drop-1.csv", "drop-2.csv"])
    _run(spark, folder, out, ckpt)
    _write(folder, ["drop-3.csv"])
    _run(spark, folder, out, ckpt)
    _run(spark, folder, out, ckpt)  # nothing new: loads nothing twice

    rows = [(name, i + 1, line) for name, lines in FILES.items() for i, line in enumerate(lines)]
    classified = classify_lines(spark.createDataFrame(rows, LANDING_LINES))
    want = sorted(tuple(r) for r in landing_records(classified).collect())
    got = sorted(tuple(r) for r in loaded_records(spark, out).select(*landing_records(classified).columns).collect())
    assert got == want
    assert sorted(r[2] for r in want) == ["Ann Example", "Bo, the Elder", "Cy Sample", "Ed Person"]
    bo = [r for r in landing_records(classified).collect() if r["artistName"] == "Bo, the Elder"][0]
    assert bo["paintingSchool"] == 'A "B" School'
    rejected = sorted((r["file_name"], r["line_no"], r["fields"]) for r in quarantined_lines(spark, out).collect())
    assert rejected == [("drop-2.csv", 3, 3), ("drop-3.csv", 2, 32)]
    assert landing_quarantine(classified).count() == 2


def test_lines_of_a_file_read_in_parts_keep_their_numbers(spark):
    folder = tempfile.mkdtemp(prefix="easel-landing-")
    out = tempfile.mkdtemp(prefix="easel-landing-out-")
    names = [f"Person {i}" for i in range(2000)]
    with open(os.path.join(folder, "long.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([HEADER, *map(record, names)]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        _run(spark, folder, out, tempfile.mkdtemp(prefix="easel-landing-ckpt-"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert spark.read.parquet(os.path.join(out, "lines")).select("start").distinct().count() > 1
    got = loaded_records(spark, out).select("line_no", "artistName").collect()
    assert sorted(map(tuple, got)) == [(i + 2, name) for i, name in enumerate(names)]


def test_files_that_wait_can_be_one_batch(spark):
    folder, out, one = (tempfile.mkdtemp(prefix=f"easel-landing-{part}-") for part in ("in", "out", "one"))
    _write(folder, list(FILES))
    _run(spark, folder, out, f"{out}/ckpt")
    _run(spark, folder, one, f"{one}/ckpt", files=None)
    batches = [spark.read.parquet(f"{root}/lines").select("batch").distinct().count() for root in (out, one)]
    assert batches == [3, 1]
    for rows in (loaded_records, quarantined_lines):
        assert sorted(map(str, rows(spark, one).collect())) == sorted(map(str, rows(spark, out).collect()))
