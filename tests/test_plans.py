"""Physical plans: pushdown to the scan, no nested-loop joins, no Python UDFs, skew-safe dedupe."""

from __future__ import annotations

import pytest

from easel.plans import jobs, marts
from easel.plans.art import kept_artists, read_sources


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["bulk_build_paint_data", "grouped_paintings", "styles_per_institution", "paintings_per_artist",
     "unlinked_style_items", "artist_institutions_bridge_trimmed", "fact_fanout_per_painting"],
)
def test_no_nested_loop_or_python(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_mart_reads_only_its_columns_and_pushes_filters(spark, small_dir):
    text = plan(jobs.styles_per_institution(spark, small_dir))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<Institution:string,Style:string>" in scan
    assert "IsNotNull(Institution)" in scan and "IsNotNull(Style)" in scan


def test_keep_first_limits_before_the_shuffle(spark, small_dir):
    text = plan(kept_artists(read_sources(spark, small_dir).painter_rows))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_counts_combine_before_the_shuffle(spark, small_dir):
    text = plan(marts.styles_per_institution(jobs._facts(spark, small_dir)))
    assert "partial_count" in text


def test_painting_names_are_counted_before_they_meet_the_artists(spark, small_dir):
    text = plan(jobs.unmatched_painting_artists(spark, small_dir))
    join = text.index("LeftOuter")  # the plan lists inputs after the join that reads them
    assert text[join:].count("partial_count") == 2 and "partial_count" not in text[:join]


def test_ingest_lookups_scan_but_never_shuffle_stored_tables(spark, small_dir, tmp_path):
    from easel.functions.names import name_key
    from easel.plans.builds import bulk_warehouse
    from easel.streaming.ingest import _semi_by

    wh = bulk_warehouse(spark, small_dir)
    spark.createDataFrame([("made-up name",)], "_key string").write.parquet(str(tmp_path / "keys"))
    batch_keys = spark.read.parquet(str(tmp_path / "keys"))
    text = plan(_semi_by(wh.read("Artists"), name_key("artistName"), batch_keys, "_key"))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text
    assert "Exchange hashpartitioning" not in text


def test_dimension_names_are_not_sorted_by_item(spark):
    from easel.operators.dimensions import build_dimension

    items = spark.createDataFrame([("Zen",), ("zen",), ("Été",), ("ete",), (" zen",), ("Zen",)], "item string")
    dim = build_dimension(items, "item", "styleName", "styleId")
    assert "SortAggregate" not in plan(dim)
    rows = dim.collect()
    assert sorted(r["styleName"] for r in rows) == [" zen", "Zen", "ete"]
    assert sorted(r["styleId"] for r in rows) == [1, 2, 3]


def test_list_items_are_matched_in_generated_code(spark):
    from easel.operators.dimensions import build_bridge

    lists = spark.createDataFrame([(1, "ΟΔΟΣ,École, x"), (2, "ecole,ÉCOLE,οδοσ"), (3, None), (4, "")], "id long, style string")
    names = spark.createDataFrame([(10, "οδος"), (11, "ecole"), (12, "X"), (13, "")], "styleId long, styleName string")
    exact = build_bridge(lists, "id", "style", names, "styleName", "styleId", trim=False)
    assert "transform(" not in plan(exact)
    assert sorted(map(tuple, exact.collect())) == [(1, 10), (1, 11), (2, 11), (4, 13)]
    trimmed = build_bridge(lists, "id", "style", names, "styleName", "styleId", trim=True)
    assert sorted(map(tuple, trimmed.collect())) == [(1, 10), (1, 11), (1, 12), (2, 11), (4, 13)]


def test_institutions_multiply_the_fact_rows_last(spark, small_dir):
    from easel.plans.art import fact_rows
    from easel.plans.builds import bulk_warehouse

    wh = bulk_warehouse(spark, small_dir)
    staged = spark.createDataFrame(
        [(1, "1900", "t", "A", None, None, None, None, None, [], None, None)],
        "paintingId long, dateYear string, tags string, a_name string, a_gender string, a_birthYear int, a_nationality string, "
        "a_citizenship string, movementId long, institutionIds array<long>, seq long, styleId long",
    )
    facts = fact_rows(staged, None, wh.read("Movements"), wh.read("Styles"), wh.read("Institutions"))
    text = plan(facts)
    # The plan lists a step before its inputs.
    assert text.index("institutionId") < text.index("Generate explode") < text.index("styleId#")
    assert facts.count() == 1


def test_repeated_links_are_counted_as_numbers(spark):
    from easel.plans.reports import duplicate_keys

    def named(id_col: str, name: str):
        return spark.createDataFrame([(1, "a"), (2, "b")], f"{id_col} long, {name} string")

    tables = {
        "Artists": named("artistId", "artistName"), "Movements": named("movementId", "movementName"),
        "Styles": named("styleId", "styleName"), "Institutions": named("institutionId", "institutionName"),
        "PaintingStyles": spark.createDataFrame([(1, 12), (1, 12), (11, 2)], "paintingId long, styleId long"),
        "ArtistInstitutions": spark.createDataFrame([(1, 1), (1, 2)], "artistId long, institutionId long"),
    }
    found = duplicate_keys(tables)
    assert plan(found).count("concat_ws") == 2 and "hashpartitioning(concat_ws" not in plan(found)
    assert [tuple(r) for r in found.collect()] == [("PaintingStyles", "1,12", 2)]


def test_grouped_paintings_shuffle_names_without_their_keys(spark, small_dir):
    text = plan(marts.grouped_paintings(jobs._facts(spark, small_dir)))
    assert "partial_collect_set(Institution#" in text and "partial_collect_set(Style#" in text


def test_fact_rows_are_dealt_by_painting_before_they_are_grouped(spark, small_dir):
    text = plan(marts.grouped_paintings(jobs._facts(spark, small_dir)))
    assert text.count("Exchange hashpartitioning") == 1
    assert text.index("partial_collect_set") < text.index("Exchange hashpartitioning")  # the plan reads from its end


def test_stored_marts_count_paintings_from_their_stored_rows(spark, small_dir, tmp_path):
    from easel.operators.storage import Warehouse
    from easel.plans.builds import bulk_warehouse

    plans = {}

    class Recorded(Warehouse):
        def write(self, table, df, batch=None, **more):
            plans[table] = plan(df)
            super().write(table, df, batch, **more)

    root = str(tmp_path / "marts")
    bulk_warehouse(spark, small_dir).branch(root)
    wh = Recorded(spark, root)
    marts.store_marts(wh)
    assert "PaintingID" not in plans["MartCounts"]
    for name in ("paintings_per_artist", "paintings_per_movement"):
        expected = marts.MART_BUILDERS[name](jobs._facts(spark, small_dir))
        assert sorted(map(tuple, marts.stored_mart(wh, name).collect())) == sorted(map(tuple, expected.collect()))


def test_only_differing_paintings_are_compared_row_by_row(spark):
    from easel.plans.art import FACT_COLUMNS
    from easel.plans.reports import fact_differences

    def facts(*rows):
        full = [(p, *[v.get(c) for c in FACT_COLUMNS[1:]], seq) for p, seq, v in rows]
        types = [f"{c} {'int' if c == 'BirthYear' or c.startswith('Earliest') else 'string'}" for c in FACT_COLUMNS[1:]]
        return spark.createDataFrame(full, ", ".join(["PaintingID long", *types, "seq long"]))

    same = (1, None, {"Style": "A"})
    kept = facts(same, (2, None, {"Style": "B"}), (3, None, {"Style": "C"}), (3, None, {"Style": "C"}), (70, 9, {"Style": "D"}), (71, 8, {"Style": "E"}))
    # A value in another column, a row fewer, and arrivals under other painting ids.
    rebuilt = facts(same, (2, None, {"StyleOrigin": "B"}), (3, None, {"Style": "C"}), (80, 9, {"Style": "D"}), (81, 8, {"Style": "F"}))
    found = fact_differences(kept, rebuilt)
    assert "hashpartitioning(PaintingID#" in plan(found)
    rows = sorted((r["side"], r["seq"], r["PaintingID"], r["Style"], r["StyleOrigin"], r["rows"]) for r in found.where("seq IS NULL").collect())
    assert rows == [("ingest_only", None, 2, "B", None, 1), ("ingest_only", None, 3, "C", None, 1), ("rebuild_only", None, 2, None, "B", 1)]
    assert sorted((r["side"], r["seq"], r["Style"]) for r in found.where("seq IS NOT NULL").collect()) == [("ingest_only", 8, "E"), ("rebuild_only", 8, "F")]


def test_paintings_are_stored_once_with_what_the_build_needs(spark, small_dir):
    from easel.plans.builds import bulk_warehouse

    wh = bulk_warehouse(spark, small_dir)
    assert "a_name" not in wh.read("Paintings").columns
    kept = wh.read("Paintings", beside="a_name STRING").where("artist_artistId IS NOT NULL")
    assert kept.where("a_name IS NULL").isEmpty() and not kept.isEmpty()
