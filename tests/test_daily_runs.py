"""Daily runs, stored marts, refreshes, completions and the influence rank, on rows worked out by hand.

All names, places and styles are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from builders import write_inputs
from easel.operators.storage import ConcurrentCommit, Warehouse
from easel.plans import marts
from easel.plans.art import FACT_COLUMNS, build_warehouse, read_sources
from easel.plans.backfill import backfill_artists
from easel.plans.influence import influence_rank
from easel.plans.refresh import refresh_dimensions
from easel.sources.schemas import ARRIVALS, ARTIST_FIELDS
from easel.streaming import daily

DAY = dt.datetime(2026, 5, 1, 23, 50)


def _row(seq: int, kind: str, day: int, **fields) -> dict:
    when = DAY + dt.timedelta(days=day, seconds=seq)
    return {"seq": seq, "kind": kind, "arrived_at": when, "created_at": when, **fields}


FEED = [
    _row(1, "painting", 0, artistName="Ada Orlo", style="Plain", dateYear="1700"),
    _row(2, "painting", 0, artistName="Cy Novel", style="Folded, Plain", dateYear="1800"),
    _row(2, "painting", 0, artistName="Cy Novel", style="Folded, Plain", dateYear="1800"),
    _row(3, "artist", 1, artistName="Dee Landed", paintingSchool="Other Hall"),
    _row(4, "painting", 1, artistName="dee landed", style="Folded", dateYear="1790"),
    _row(5, "painting", 2, artistName="Cy Novel", style="Plain"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    painters = [{"artistName": "Ada Orlo", "movement": "Mistism", "paintingSchool": "North Hall"}]
    return write_inputs(
        spark, painters, [{"artistName": "Ada Orlo", "style": "Plain"}], [{"authorName": "Ada Orlo", "style": "Plain", "dateYear": "1750"}],
        styles=[("Plain", "Malta"), ("Folded", "Iceland")], movements=[("Mistism", "Chile")], institutions=[("South Hall", "Peru")], arrivals=FEED,
    )


@pytest.fixture(scope="module")
def bulk(spark, inputs, tmp_path_factory):
    return build_warehouse(spark, read_sources(spark, inputs), Warehouse(spark, str(tmp_path_factory.mktemp("wh") / "bulk")))


@pytest.fixture(scope="module")
def landed(spark):
    fields = lambda name, **more: [{"artistName": name, **more}.get(f) for f in ARTIST_FIELDS]
    rows = [
        ("in/2026-05-02/a.csv", 2, *fields("Dee Landed", paintingSchool="South Hall, North Hall", movement="mistism", birthYear="1760")),
        ("in/2026-05-02/a.csv", 3, *fields("cy novel")),
        ("in/undated.csv", 2, *fields("Eva Last")),
    ]
    return spark.createDataFrame(rows, f"file_name STRING, line_no BIGINT, {', '.join(f'{c} STRING' for c in ARTIST_FIELDS)}")


def _facts(wh: Warehouse) -> list[tuple]:
    columns = ["seq", *[c for c in FACT_COLUMNS if c != "PaintingID"]]
    return sorted((tuple(r) for r in wh.read("PaintData").select(*columns).collect()), key=str)


def _marts(wh: Warehouse, stored: bool) -> dict[str, list]:
    facts = wh.read("PaintData").drop("batch", "seq")
    of = lambda name: marts.stored_mart(wh, name) if stored else marts.MART_BUILDERS[name](facts)
    return {name: sorted((tuple(r) for r in of(name).select(*sorted(of(name).columns)).collect()), key=str) for name in marts.MART_BUILDERS}


def test_days_in_turn_equal_all_at_once_and_repeats_add_nothing(spark, inputs, bulk, landed, tmp_path):
    at_once, in_turn = bulk.branch(str(tmp_path / "once")), bulk.branch(str(tmp_path / "turn"))
    daily.run_days(spark, at_once, daily.queue_arrivals(spark, f"{inputs}/arrivals.parquet", at_once), landed)

    marts.store_marts(in_turn)
    feed = tmp_path / "feed"
    feed.mkdir()
    # The feed comes in two files, the second one when the first day has been applied.
    for part, rows in [("a", FEED[:4]), ("b", FEED[4:])]:
        spark.createDataFrame([tuple(a.get(f.name) for f in ARRIVALS.fields) for a in rows], ARRIVALS).coalesce(1).write.parquet(str(tmp_path / part))
        shutil.copytree(tmp_path / part, feed / part)
        queued = daily.queue_arrivals(spark, f"{feed}/*", in_turn)
        if part == "a":
            daily.run_days(spark, in_turn, queued, landed, through=dt.date(2026, 5, 1))
            # What a crashed attempt at the next day left behind never shows.
            in_turn.write("Artists", in_turn.read("Artists").drop("batch"), in_turn.next_batch())
            assert in_turn.read("Artists").count() == 2
    for _ in range(2):
        daily.run_days(spark, in_turn, queued, landed)
    assert _facts(in_turn) == _facts(at_once)
    logs = [[tuple(r) for r in daily.batch_log(wh).orderBy("batch").collect()] for wh in (at_once, in_turn)]
    assert logs[0] == logs[1] == [
        (1, 1, 2, 3, 2, 1, 2, 0, 1, 0, 3, 0, 3),
        (2, 3, 4, 2, 2, 0, 1, 0, 0, 0, 1, 0, 2),
        (3, 5, 5, 1, 1, 0, 1, 0, 0, 0, 1, 0, 1),
    ]
    artists = {tuple(r) for r in daily.created_artists(in_turn).collect()}
    assert artists == {("Cy Novel", "feed", "2026-05-01", 0, 2), ("Dee Landed", "landing", "2026-05-02", 2, 1), ("Eva Last", "landing", None, 0, 0)}
    dee = in_turn.read("Artists").where("artistName = 'Dee Landed'").first()
    assert (dee.birthYear, dee.movementId) == (1760, in_turn.read("Movements").first().movementId)

    # Stored marts equal a recount, and the log tells what they show.
    assert _marts(in_turn, stored=True) == _marts(in_turn, stored=False)
    state = {r.mart: (r.batch, r.as_of, r.rows) for r in daily.mart_state(in_turn).collect()}
    assert state["paintings_per_artist"] == (3, FEED[-1]["arrived_at"], 3) and state["grouped_paintings"][2] == 6 and len(state) == 7
    changes = {tuple(r)[:1] + tuple(r)[2:] for r in daily.daily_mart_changes(in_turn).where("mart = 'paintings_per_artist'").collect()}
    assert changes == {(1, "Ada Orlo", None, 2, 3), (1, "Cy Novel", None, 0, 1), (2, "Dee Landed", None, 0, 1), (3, "Cy Novel", None, 1, 2)}


def test_rows_for_a_day_already_applied_wait_for_the_next(spark, inputs, bulk, tmp_path):
    wh = bulk.branch(str(tmp_path / "late"))
    feed = tmp_path / "feed"
    feed.mkdir()
    for part, rows in [("a", FEED[:1]), ("b", FEED[1:2])]:
        spark.createDataFrame([tuple(a.get(f.name) for f in ARRIVALS.fields) for a in rows], ARRIVALS).coalesce(1).write.parquet(str(feed / part))
        daily.run_days(spark, wh, daily.queue_arrivals(spark, f"{feed}/*", wh))
    assert [(r.batch, r.first_seq, r.applied) for r in daily.batch_log(wh).orderBy("batch").collect()] == [(1, 1, 1), (2, 2, 1)]


def test_refresh_updates_dimensions_and_facts_together(spark, inputs, bulk, tmp_path):
    wh = bulk.branch(str(tmp_path / "refresh"))
    marts.store_marts(wh)
    daily.run_days(spark, wh, daily.queue_arrivals(spark, f"{inputs}/arrivals.parquet", wh))
    before, commits = _facts(wh), wh.commits()
    changed = {tuple(r)[:6] for r in refresh_dimensions(wh, read_sources(spark, inputs)).collect()}
    # Plain: 1750 alone became 1700-1800 (7 fact rows, one a painting); Folded had neither years nor origin.
    plain = sum(r[FACT_COLUMNS.index("Style")] == "Plain" for r in before)
    assert changed == {("movement", "Mistism", 1700, 1750, "Chile", 3), ("style", "Plain", 1700, 1800, "Malta", plain), ("style", "Folded", 1790, 1800, "Iceland", 2)}
    assert {r.EarliestYearOfStyle for r in wh.read("PaintData").where("Style = 'Folded'").collect()} == {1790}
    assert len(_facts(wh)) == len(before) and wh.read("Styles").count() == 2
    assert _marts(wh, stored=True) == _marts(wh, stored=False)
    # A reader who began before the refresh still sees the old state of every table.
    assert sorted((r.EarliestYearOfStyle or 0) for r in wh.read("PaintData", commits=commits).collect()).count(1700) == 0
    assert refresh_dimensions(wh, read_sources(spark, inputs)).count() == 0 and len(wh.commits()) == len(commits) + 1


def test_a_writer_that_missed_a_commit_starts_over(spark, bulk, tmp_path):
    wh = bulk.branch(str(tmp_path / "two"))
    seen = len(wh.commits())
    wh.append_rows("Styles", [{"styleId": 50, "styleName": "First"}], 7)
    wh.commit(7)
    wh.append_rows("Styles", [{"styleId": 50, "styleName": "Second"}], 8)
    with pytest.raises(ConcurrentCommit):
        wh.commit_all([{"batch": 8}], seen=seen)
    assert wh.read("Styles").where("styleId = 50").count() == 1 and bulk.read("Styles").where("styleId = 50").count() == 0


def test_backfill_fills_only_what_is_empty(spark, tmp_path):
    painters = [{"artistName": "Ada Orlo", "nationality": "Dutch", "firstYear": "1700", "movement": " "}]
    archive = [
        {"authorName": "ada orlo", "nationality": "Danish", "artMovement": "Mistism", "dateYear": "1650"},
        {"authorName": "Zed New", "nationality": "Swiss", "dateYear": "0000"},
        {"authorName": "Zed NEW", "nationality": "Czech", "dateYear": "1801-09", "artMovement": "Mistism"},
        {"authorName": " "},
    ]
    inputs = write_inputs(spark, painters, archive=archive)
    wh = build_warehouse(spark, read_sources(spark, inputs), Warehouse(spark, str(tmp_path / "wh")))
    got = {tuple(r)[:8] for r in backfill_artists(wh).collect()}
    assert got == {("Ada Orlo", False, "Dutch", "Mistism", "", 1700, 1650, 1), ("Zed NEW", True, "Czech", "Mistism", None, 1801, 1801, 2)}
    ids = {r.artistName: r.artistId for r in wh.read("Artists").collect()}
    assert len(ids) == 2 and ids["Zed NEW"] > ids["Ada Orlo"]
    assert sorted(r.artist_artistId or 0 for r in wh.read("Paintings").collect()) == sorted([0, ids["Ada Orlo"], ids["Zed NEW"], ids["Zed NEW"]])
    assert backfill_artists(wh).count() == 0


def test_influence_scores_solve_the_equations(spark):
    schema = "artistId long, artistName string, influencedBy string, influencedOn string, pupils string, teachers string"
    rows = [
        (1, "A", None, "B, c ,Nobody", None, None), (2, "B", "A, a", None, "D", ""), (3, "Ć", "D, Ć", None, None, "B"),
        (4, "D", None, None, None, "Ç"), (5, "Alone", "Nobody", None, None, None), (6, None, "A", None, None, None), (7, "E", "F", None, None, None), (8, "F", None, None, None, None),
    ]
    got = {r.artistId: (r.influencers, r.influenced, r.score) for r in influence_rank(spark.createDataFrame(rows, schema)).collect()}
    # influencer -> influenced; the nameless artist takes part by its own list.
    pairs = {(1, 2), (1, 3), (2, 4), (4, 3), (2, 3), (3, 4), (1, 6), (8, 7)}
    ids = sorted({i for pair in pairs for i in pair})
    above = {b: [a for a, of in pairs if of == b] for b in ids}
    n, score = len(ids), {i: 1 / len(ids) for i in ids}
    for _ in range(300):
        spare = sum(score[i] for i in ids if not above[i])
        score = {a: 0.15 / n + 0.85 * (sum(score[b] / len(above[b]) for b in ids if a in above[b]) + spare / n) for a in ids}
    assert {i: v[:2] for i, v in got.items()} == {i: (len(above[i]), sum(a == i for a, _ in pairs)) for i in ids}
    assert np.allclose([got[i][2] for i in ids], [score[i] for i in ids], atol=1e-11) and abs(sum(v[2] for v in got.values()) - 1) < 1e-9
    assert influence_rank(spark.createDataFrame(rows[4:5], schema)).count() == 0
