"""Rebuilds, refreshes, CSV inputs and checks of the warehouse, on rows worked out by hand.

All names, places and styles are made up for the tests.
"""

from __future__ import annotations

import csv
import os
from datetime import datetime

from pyspark.sql import functions as F

from builders import write_inputs
from easel.functions.names import name_key
from easel.plans import jobs, marts, profiles, reports
from easel.operators.dimensions import build_bridge
from easel.plans.art import FACT_COLUMNS, FACT_INPUTS, build_warehouse, paintings_by_style, read_sources
from easel.operators.storage import Warehouse
from easel.sources.schemas import ARCHIVE_FIELDS, ARTIST_FIELDS, GALLERY_FIELDS
from easel.streaming.ingest import ingest_all

PAINTERS = [
    {"artistName": "Ada Orlo", "movement": "Mistism", "paintingSchool": "North Hall", "birthYear": "1801"},
    {"artistName": 'Bo "the Elder", jr.', "movement": "Mistism", "birthYear": "c. 1810"},
]
GALLERY = [{"artistName": "ada orlo", "style": "Plain, Folded", "tags": "[a\\b,\n c]"}]
ARCHIVE = [{"authorName": 'Bo "the Elder", jr.', "style": " Plain", "dateYear": "1850"}, {"authorName": "Nobody", "dateYear": "1"}]
WHEN = datetime(2026, 3, 1)


def _painting(seq: int, name: str, **more) -> dict:
    return {"seq": seq, "kind": "painting", "arrived_at": WHEN, "created_at": WHEN, "artistName": name, **more}


def test_dimension_ids_are_unique_and_artists_carry_them(spark, small_dir):
    movements = jobs.movements_dim(spark, small_dir)
    for dim, column in [(movements, "movementId"), (jobs.styles_dim(spark, small_dir), "styleId"), (jobs.institutions_dim(spark, small_dir), "institutionId")]:
        assert dim.select(column).distinct().count() == dim.count() > 0
    linked = jobs.artists_table(spark, small_dir).select("movementId", "movement").join(movements, "movementId")
    assert linked.count() > 0 and linked.where(name_key("movement") != name_key("movementName")).count() == 0


def test_paintings_meet_their_styles_in_place(spark):
    styles = spark.createDataFrame([(1, "Foldism"), (2, "Late Lumen")], "styleId long, styleName string")
    lists = {1: "FOLDISM,Late Lumen,foldism", 2: ",Foldism", 3: "Unknown", 4: None, 5: "", 6: "Late Lumen"}
    staged = spark.createDataFrame(list(lists.items()), "paintingId long, style string")
    staged = staged.withColumns({c: F.lit(None).cast("string") for c in FACT_INPUTS[1:]})
    links = build_bridge(staged, "paintingId", "style", styles, "styleName", "styleId", trim=False)
    rows = paintings_by_style(staged, links, styles).select("paintingId", "styleId").collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 1), (1, 2), (2, 1), (3, None), (4, None), (5, None), (6, 2)]


def test_latest_artists_are_those_with_the_largest_ids(spark):
    folder = write_inputs(spark, [{"artistName": f"Painter {i}"} for i in range(7)])
    assert [r["artistName"] for r in jobs.latest_artists(spark, folder).orderBy("artistId").collect()] == [f"Painter {i}" for i in range(2, 7)]


def test_rebuild_differs_where_ingest_cannot_see_later_lines(spark):
    # The painting names an artist without a line: ingest creates the artist, the build does not.
    folder = write_inputs(
        spark, PAINTERS[:1], [{"artistName": "Ada Orlo"}],
        arrivals=[_painting(5, "Cy Novel"), _painting(6, "Ada Orlo"), _painting(6, "Ada Orlo")],
    )
    rows = jobs.ingest_rebuild_reconciliation(spark, folder).select("side", "seq", "Artist", "rows").collect()
    assert sorted(map(tuple, rows), key=str) == [("ingest_only", 5, "Cy Novel", 1), ("rebuild_only", 5, None, 1)]
    rebuilt = jobs.rebuild_with_arrivals(spark, folder).select("seq", "PaintingID", "Artist").orderBy("PaintingID").collect()
    assert [tuple(r) for r in rebuilt] == [(None, 1, "Ada Orlo"), (5, 2, None), (6, 3, "Ada Orlo")]


def test_marts_follow_every_committed_batch(spark, tmp_path):
    folder = write_inputs(spark, PAINTERS[:1], [{"artistName": "Ada Orlo"}])
    wh = build_warehouse(spark, read_sources(spark, folder), Warehouse(spark, str(tmp_path / "wh")))
    feed = tmp_path / "feed"
    for seq in (1, 2):
        rows = write_inputs(spark, [], arrivals=[_painting(seq, "Ada Orlo")])
        spark.read.parquet(f"{rows}/arrivals.parquet").coalesce(1).write.mode("append").parquet(str(feed))
    seen = []

    def refresh(changed: Warehouse) -> None:
        marts.refresh_marts(changed)
        seen.append([r["Amount"] for r in spark.table("PaintingsPerArtist").collect()])

    ingest_all(spark, str(feed), wh, on_commit=refresh)
    assert seen == [[2], [3]]


def test_planted_faults_are_reported(spark):
    tables = {
        "Artists": spark.createDataFrame([(1, "Ada", 9), (2, "ADA", None)], "artistId long, artistName string, movementId long"),
        "Movements": spark.createDataFrame([(1, "M")], "movementId long, movementName string"),
        "Styles": spark.createDataFrame([(1, "S")], "styleId long, styleName string"),
        "Institutions": spark.createDataFrame([(1, "I")], "institutionId long, institutionName string"),
        "Paintings": spark.createDataFrame([(1, 1)], "paintingId long, artist_artistId long"),
        "PaintingStyles": spark.createDataFrame([(1, 1), (1, 1)], "paintingId long, styleId long"),
        "ArtistInstitutions": spark.createDataFrame([(1, 1)], "artistId long, institutionId long"),
    }
    assert sorted(r[0] for r in reports.duplicate_keys(tables).collect()) == ["Artists", "PaintingStyles"]
    orphans = reports.orphan_keys(tables).collect()
    assert [tuple(r) for r in orphans] == [("Artists", "movementId", 9, 1)]


def _write_csv(folder: str, name: str, header: list[str], rows: list[list[str]]) -> None:
    os.makedirs(os.path.join(folder, name))
    for part, some in enumerate([rows[:1], rows[1:]]):  # two files: records are numbered across them
        with open(os.path.join(folder, name, f"part-{part}.csv"), "w", newline="") as out:
            csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows([header, *some])


def test_csv_files_build_the_same_warehouse_as_tables(spark, tmp_path):
    styles = [(" Plain ", "Norland"), ("Folded", "Sudland")]
    folder = write_inputs(spark, PAINTERS, GALLERY, ARCHIVE, styles=styles)
    target = str(tmp_path)
    for name, fields, rows in [("painter_rows", ARTIST_FIELDS, PAINTERS), ("gallery_paintings", GALLERY_FIELDS, GALLERY), ("archive_paintings", ARCHIVE_FIELDS, ARCHIVE)]:
        _write_csv(target, name, fields, [[r.get(f, "") for f in fields] for r in rows])
    _write_csv(target, "style_origins", ["country", "originally"], [list(r) for r in styles])  # a wrong header
    for name in ("movement_origins", "institution_origins"):
        _write_csv(target, name, ["name", "country"], [])
    want = jobs.bulk_build_paint_data(spark, folder).select(*FACT_COLUMNS).collect()
    got = jobs.warehouse_from_csv(spark, target).collect()
    assert sorted(map(str, got)) == sorted(map(str, want)) and len(got) == 3


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_a_comparison_with_every_artist(spark):
    artists = ["ada orlo", "ada orla", "bo", "b", "cy novel", "school of mist", "élan vif", "", " ", None, "x" * 300]
    names = ["ada orl", "adaorlo", "da orloo", "bob", "q", "cyy novl", "shool of mits", "elan vi", "nobody at all", "x" * 298, "school fo mist"]
    stored = spark.createDataFrame(list(enumerate(artists)), "artistId long, artistName string")
    unmatched = spark.createDataFrame([(n, 3) for n in names], "artistName string, paintings long")
    keys = {r["artistId"]: r["k"] for r in stored.select("artistId", name_key("artistName").alias("k")).collect() if r["k"] and r["k"].strip()}
    want = set()
    for n in names:
        near = {i: d for i, k in keys.items() if (d := _distance(n, k)) <= 2}
        if near:
            best = min(near.values())
            ids = [i for i, d in near.items() if d == best]
            want.add((n, 3, artists[min(ids)], min(ids), best, len(ids)))
    assert {tuple(r) for r in profiles.artist_suggestions(unmatched, stored).collect()} == want and len(want) >= 8


def test_rejected_lines_are_stored_beside_the_records(spark, tmp_path):
    from easel.sources.landing import classify_lines, store_lines

    header, good = ",".join(ARTIST_FIELDS), ",".join(["Ada"] + [""] * (len(ARTIST_FIELDS) - 1))
    lines = spark.createDataFrame([("f.csv", 1, header), ("f.csv", 2, good), ("f.csv", 3, "cut,short")], "file_name string, line_no long, line string")
    store_lines(classify_lines(lines), str(tmp_path / "landed"))
    assert spark.read.parquet(str(tmp_path / "landed/records")).select("line_no", "artistName").collect() == [(2, "Ada")]
    assert [r["line_no"] for r in spark.read.parquet(str(tmp_path / "landed/quarantine")).where(F.col("fields") == 2).collect()] == [3]
