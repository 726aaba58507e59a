"""Every job with a reference statement returns the same rows as DuckDB does over the same inputs.

Runs over the smallest scale and over the odd tables (NULLs, repeated rows,
repeated keys, accents).  Ordered marts are compared row by row in order.
"""

from __future__ import annotations

import pytest

from easel.plans import art_sql, jobs, marts_sql, refresh_sql, reports_sql
from easel.sources import landing_sql
from easel.streaming import daily_sql, ingest_sql
from oracle import assert_same, duck

# job name -> (reference SQL, ordered, columns whose values are open ids)
CASES = {
    "bulk_build_paint_data": (art_sql.PAINT_DATA_SQL, False, ()),
    "artists_table": (art_sql.ARTISTS_TABLE_SQL, False, ("movementId",)),
    "paintings_table": (art_sql.PAINTINGS_TABLE_SQL, False, ()),
    "movements_dim": (art_sql.MOVEMENTS_DIM_SQL, False, ("movementId",)),
    "styles_dim": (art_sql.STYLES_DIM_SQL, False, ("styleId",)),
    "institutions_dim": (art_sql.INSTITUTIONS_DIM_SQL, False, ("institutionId",)),
    "painting_styles_bridge": (art_sql.PAINTING_STYLES_BRIDGE_SQL, False, ()),
    "artist_institutions_bridge": (art_sql.ARTIST_INSTITUTIONS_BRIDGE_SQL, False, ()),
    "warehouse_row_counts": (art_sql.WAREHOUSE_ROW_COUNTS_SQL, False, ()),
    "grouped_paintings": (marts_sql.GROUPED_PAINTINGS_SQL, False, ()),
    "styles_per_institution": (marts_sql.STYLES_PER_INSTITUTION_SQL, True, ()),
    "styles_per_movement": (marts_sql.STYLES_PER_MOVEMENT_SQL, True, ()),
    "movements_per_style": (marts_sql.MOVEMENTS_PER_STYLE_SQL, True, ()),
    "movement_style_pairs": (marts_sql.MOVEMENT_STYLE_PAIRS_SQL, True, ()),
    "styles_per_movement_distinct_paintings": (marts_sql.STYLES_PER_MOVEMENT_DISTINCT_PAINTINGS_SQL, True, ()),
    "paintings_per_artist": (marts_sql.PAINTINGS_PER_ARTIST_SQL, True, ()),
    "paintings_per_movement": (marts_sql.PAINTINGS_PER_MOVEMENT_SQL, True, ()),
    "styles_per_institution_page": (marts_sql.STYLES_PER_INSTITUTION_PAGE_SQL, True, ()),
    "multi_style_paintings": (marts_sql.MULTI_STYLE_PAINTINGS_SQL, False, ()),
    "paint_data_preview": (marts_sql.PAINT_DATA_PREVIEW_SQL, True, ()),
    "style_profiles": (marts_sql.STYLE_PROFILES_SQL, False, ()),
    "institution_focus": (marts_sql.INSTITUTION_FOCUS_SQL, False, ()),
    "latest_paintings": (marts_sql.LATEST_PAINTINGS_SQL, False, ()),
    "duplicate_artist_names": (reports_sql.DUPLICATE_ARTIST_NAMES_SQL, False, ()),
    "artist_name_variants": (reports_sql.ARTIST_NAME_VARIANTS_SQL, False, ()),
    "unmatched_painting_artists": (reports_sql.UNMATCHED_PAINTING_ARTISTS_SQL, False, ()),
    "max_list_lengths": (reports_sql.MAX_LIST_LENGTHS_SQL, False, ()),
    "year_text_rejects": (reports_sql.YEAR_TEXT_REJECTS_SQL, False, ()),
    "duplicate_painting_lines": (reports_sql.DUPLICATE_PAINTING_LINES_SQL, False, ()),
    "origin_lookups": (reports_sql.ORIGIN_LOOKUPS_SQL, False, ()),
    "lookup_conflicts": (reports_sql.LOOKUP_CONFLICTS_SQL, False, ()),
    "arrival_replays": (reports_sql.ARRIVAL_REPLAYS_SQL, False, ()),
    "style_list_items": (reports_sql.STYLE_LIST_ITEMS_SQL, False, ()),
    "painting_first_years": (reports_sql.PAINTING_FIRST_YEARS_SQL, False, ()),
    "unlinked_style_items": (reports_sql.UNLINKED_STYLE_ITEMS_SQL, False, ()),
    "style_items_beyond_cap": (reports_sql.STYLE_ITEMS_BEYOND_CAP_SQL, False, ()),
    "rejected_institution_items": (reports_sql.REJECTED_INSTITUTION_ITEMS_SQL, False, ()),
    "names_without_origin": (reports_sql.NAMES_WITHOUT_ORIGIN_SQL, False, ()),
    "style_movement_name_clashes": (reports_sql.STYLE_MOVEMENT_NAME_CLASHES_SQL, False, ()),
    "artists_without_paintings": (reports_sql.ARTISTS_WITHOUT_PAINTINGS_SQL, False, ()),
    "paintings_without_styles": (reports_sql.PAINTINGS_WITHOUT_STYLES_SQL, False, ()),
    "painting_styles_bridge_trimmed": (reports_sql.PAINTING_STYLES_BRIDGE_TRIMMED_SQL, False, ()),
    "artist_institutions_bridge_trimmed": (reports_sql.ARTIST_INSTITUTIONS_BRIDGE_TRIMMED_SQL, False, ()),
    "fact_fanout_per_painting": (reports_sql.FACT_FANOUT_PER_PAINTING_SQL, False, ()),
    "landing_csv_load": (landing_sql.LANDING_CSV_LOAD_SQL, False, ()),
    "landing_quarantine": (landing_sql.LANDING_QUARANTINE_SQL, False, ()),
    "landing_file_summary": (landing_sql.LANDING_FILE_SUMMARY_SQL, False, ()),
    "ingest_new_artists": (ingest_sql.INGEST_NEW_ARTISTS_SQL, False, ()),
    "ingest_new_movements": (ingest_sql.INGEST_NEW_MOVEMENTS_SQL, False, ()),
    "ingest_new_institutions": (ingest_sql.INGEST_NEW_INSTITUTIONS_SQL, False, ()),
    "ingest_new_styles": (ingest_sql.INGEST_NEW_STYLES_SQL, False, ()),
    "ingest_painting_style_links": (ingest_sql.INGEST_PAINTING_STYLE_LINKS_SQL, False, ()),
    "ingest_artist_institution_links": (ingest_sql.INGEST_ARTIST_INSTITUTION_LINKS_SQL, False, ()),
    "ingest_new_paintings": (ingest_sql.INGEST_NEW_PAINTINGS_SQL, False, ()),
    "ingest_ignored_artist_arrivals": (ingest_sql.INGEST_IGNORED_ARTIST_ARRIVALS_SQL, False, ()),
    "ingest_batch_log": (daily_sql.INGEST_BATCH_LOG_SQL, False, ()),
    "stored_marts": (daily_sql.STORED_MART_CHANGES_SQL, False, ()),
    "refresh_after_ingest": (refresh_sql.DIMENSION_REFRESH_SQL, False, ()),
    "artist_backfill": (refresh_sql.ARTIST_BACKFILL_SQL, False, ()),
    "ingest_arrivals_stream": (ingest_sql.INGEST_ARRIVALS_STREAM_SQL, False, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_scale(spark, small_dir, name):
    sql, ordered, ignore = CASES[name]
    assert_same(getattr(jobs, name)(spark, small_dir), sql, duck(small_dir), ordered=ordered, ignore=ignore)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd_dir, name):
    sql, ordered, ignore = CASES[name]
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, duck(odd_dir), ordered=ordered, ignore=ignore)
