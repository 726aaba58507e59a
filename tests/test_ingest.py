"""Incremental ingest: a hand-traced scenario, and results that do not depend on batching.

The artists, styles and schools here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from builders import write_inputs
from easel.operators.storage import BULK, Warehouse
from easel.plans.art import FACT_COLUMNS, build_warehouse, read_sources
from easel.plans.builds import ingested_warehouse
from easel.plans.jobs import merge_new_artists
from easel.sources.schemas import ARRIVALS, ARTIST_FIELDS
from easel.streaming.ingest import apply_arrivals, ingest_all

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def arrival(seq, kind, **fields):
    row = {"seq": seq, "kind": kind, "arrived_at": T0 + dt.timedelta(minutes=seq), "created_at": T0}
    row.update(fields)
    return row


# A painting by an unknown artist comes twice, its artist's own row later and under another spelling;
# style and school lists repeat items or leave them blank; a painting has no artist name.
FEED = [
    arrival(1, "painting", artistName="Émil Varga", style="Etching,Etching, Relief", dateYear="ca. 1922", movement="Quiet Line"),
    arrival(1, "painting", artistName="Émil Varga", style="Etching,Etching, Relief", dateYear="ca. 1922", movement="Quiet Line"),
    arrival(2, "artist", artistName="emil varga", gender="male", movement="Other Line", paintingSchool="Other School"),
    arrival(3, "artist", artistName="Ines Pohl", movement="seed movement", paintingSchool="COVE STUDIO,, Cove Studio", birthYear="1899.0"),
]
MORE = [
    arrival(4, "painting", artistName="INES POHL", style="relief", dateYear="1931-33"),
    arrival(5, "painting", artistName=None, style="Unknown, foldism"),
    arrival(6, "artist", artistName=None, movement="Quiet line"),
    arrival(7, "painting", artistName="Ines  Pohl", style=None),
]


@pytest.fixture(scope="module")
def inputs(spark):
    painters = [{"artistName": "Seed Painter", "movement": "Seed Movement", "paintingSchool": "Cove Studio"}]
    gallery = [{"artistName": "Seed Painter", "style": "Foldism,Late Lumen"}]
    styles = [("Foldism", "Malta"), ("Late Lumen", "Malta")]
    institutions = [("Cove Studio", "Iceland")]
    return write_inputs(spark, painters, gallery, styles=styles, institutions=institutions, arrivals=FEED + MORE)


def fresh(spark, folder) -> Warehouse:
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="easel-ingest-"))
    return build_warehouse(spark, read_sources(spark, folder), wh)


def fed_rows(wh, table):
    return wh.read(table).where(F.col("batch") > BULK)


def feed(spark, rows):
    return spark.createDataFrame([tuple(a.get(f.name) for f in ARRIVALS.fields) for a in rows], ARRIVALS)


def test_feed_creates_links_and_fact_rows(spark, inputs):
    wh = fresh(spark, inputs)
    apply_arrivals(spark, wh, feed(spark, FEED + MORE), 0)
    # Two spaces make another name; the nameless artist row is an artist of its own.
    artists = {(r["artistName"], r["seq"], r["from_painting"], r["birthYear"], r["firstYear"], r["gender"]) for r in fed_rows(wh, "Artists").collect()}
    assert artists == {
        ("Émil Varga", 1, True, None, 1922, None), ("Ines Pohl", 3, False, 1899, None, None),
        (None, 6, False, None, None, None), ("Ines  Pohl", 7, True, None, None, None),
    }
    names = {t: sorted(r[0] for r in fed_rows(wh, t).select(c).collect()) for t, c in
             [("Movements", "movementName"), ("Styles", "styleName"), ("Institutions", "institutionName")]}
    assert names == {"Movements": ["Quiet Line"], "Styles": ["Etching", "Relief", "Unknown"], "Institutions": [""]}
    facts = sorted(
        (r["seq"], r["Artist"] or "", r["Movement"] or "", r["Institution"], r["InstitutionLocation"], r["Style"], r["StyleOrigin"])
        for r in fed_rows(wh, "PaintData").collect()
    )
    assert sorted(facts, key=str) == sorted([
        (1, "Émil Varga", "Quiet Line", None, None, "Etching", None),
        (1, "Émil Varga", "Quiet Line", None, None, "Relief", None),
        (4, "Ines Pohl", "Seed Movement", "Cove Studio", "Iceland", "Relief", None),
        (4, "Ines Pohl", "Seed Movement", "", None, "Relief", None),
        (5, "", "", None, None, "Unknown", None),
        (5, "", "", None, None, "Foldism", "Malta"),
        (7, "Ines  Pohl", "", None, None, None, None),
    ], key=str)
    # New ids continue after the stored maximum; the log tells what the batch added.
    assert fed_rows(wh, "Paintings").agg(F.min("paintingId")).first()[0] == 2
    log = wh.commits()[-1]
    assert (log.first_seq, log.last_seq, log.deliveries, log.applied) == (1, 7, 8, 7)
    assert log.added == {"Artists": 4, "Movements": 1, "Institutions": 1, "ArtistInstitutions": 2, "Paintings": 4, "Styles": 3,
                         "PaintingStyles": 5, "PaintData": 7, "Applied": 7}


def _facts_without_ids(wh):
    cols = ["seq", *[c for c in FACT_COLUMNS if c != "PaintingID"]]
    return sorted(tuple(r) for r in fed_rows(wh, "PaintData").select(*cols).collect())


def _write_feed_files(spark, parts) -> str:
    folder = tempfile.mkdtemp(prefix="easel-feed-")
    for i, rows in enumerate(parts):
        path = os.path.join(folder, f"part-{i}")
        feed(spark, rows).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i * 10
        for root, _, files in os.walk(path):
            for name in files:
                os.utime(os.path.join(root, name), (stamp, stamp))
    return folder


def test_batches_replays_and_restart_change_only_ids(spark, inputs):
    one = fresh(spark, inputs)
    all_rows = spark.read.parquet(os.path.join(inputs, "arrivals.parquet"))
    apply_arrivals(spark, one, all_rows, 0)

    # The same feed cut into files, with a replayed delivery in a later file.
    parts = [FEED[:1], FEED[1:3], FEED[3:] + [FEED[0]] + MORE[:1], MORE[1:]]
    folder = _write_feed_files(spark, parts)
    streamed = fresh(spark, inputs)
    checkpoint = tempfile.mkdtemp(prefix="easel-ckpt-")
    # First run sees only part of the folder: the stream stops, then restarts on the same checkpoint.
    ingest_all(spark, os.path.join(folder, "part-[01]", "*.parquet"), streamed, checkpoint=checkpoint)
    ingest_all(spark, os.path.join(folder, "part-*", "*.parquet"), streamed, checkpoint=checkpoint)
    assert len([b for b in streamed.committed() if b >= 0]) == 4
    assert _facts_without_ids(streamed) == _facts_without_ids(one)
    assert fed_rows(streamed, "Paintings").count() == 4  # each painting seq once
    # Replaying an already applied batch changes nothing.
    before = _facts_without_ids(streamed)
    apply_arrivals(spark, streamed, spark.read.parquet(os.path.join(folder, "part-1")), 1)
    assert _facts_without_ids(streamed) == before


def test_a_feed_of_many_files_is_caught_up_with_in_one_batch(spark):
    folder = write_inputs(spark, [{"artistName": "Seed Painter"}], arrivals=FEED)
    feed(spark, MORE).coalesce(1).write.mode("append").parquet(f"{folder}/arrivals.parquet")
    wh = ingested_warehouse(spark, folder)
    assert len([b for b in wh.committed() if b > BULK]) == 1
    assert sorted(r["seq"] for r in fed_rows(wh, "Applied").collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_landing_merge_between_two_batches_keeps_every_row(spark, inputs):
    wh = fresh(spark, inputs)
    apply_arrivals(spark, wh, feed(spark, FEED), 0)
    # What a crashed attempt wrote never shows.
    wh.write("Artists", wh.read("Artists").drop("batch").limit(1), wh.next_batch())
    columns = ", ".join(f"{c} STRING" for c in ARTIST_FIELDS)
    blank = dict.fromkeys(ARTIST_FIELDS)
    record = spark.createDataFrame([("a.csv", 2, *{**blank, "artistName": "Landed Painter"}.values())], f"file_name STRING, line_no BIGINT, {columns}")
    assert merge_new_artists(wh, record).count() == 1
    assert merge_new_artists(wh, record).count() == 0
    apply_arrivals(spark, wh, feed(spark, MORE), 1)
    names = [r["artistName"] for r in wh.read("Artists").collect()]
    assert sorted(names, key=str) == sorted(["Seed Painter", "Émil Varga", "Ines Pohl", "Landed Painter", None, "Ines  Pohl"], key=str)
    ids = [r["artistId"] for r in wh.read("Artists").collect()]
    assert len(set(ids)) == len(ids)
