"""Jobs: one function per warehouse query, each taking (spark, input folder).

Every job reads the input tables of the folder (or the warehouse built from
them) and returns a lazy DataFrame with the columns its consumers expect.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.functions.text import whole_number
from easel.operators.dimensions import build_bridge
from easel.operators.identity import assign_ids, keep_first
from easel.operators.relational import latest
from easel.operators.storage import BULK, Warehouse, define_view
from easel.plans import influence, marts, profiles, reports
from easel.plans.art import ARTIST_COLUMNS, FACT_COLUMNS, PAINTING_COLUMNS, build_warehouse, read_csv_sources, read_sources
from easel.plans.builds import bulk_warehouse, daily_warehouse, ingested_warehouse, rebuilt_warehouse
from easel.plans.backfill import backfill_artists
from easel.plans.refresh import refresh_dimensions
from easel.session import fingerprint, work_dir
from easel.sources import landing
from easel.sources.schemas import ARTIST_INT_FIELDS
from easel.sources.tables import read_input
from easel.streaming import daily
from easel.streaming.ingest import null_safe_key

MOVEMENT_COLUMNS = ["movementId", "movementName", "periodStart", "periodEnd", "majorLocation"]
STYLE_COLUMNS = ["styleId", "styleName", "firstDate", "lastDate", "majorLocation"]
INSTITUTION_COLUMNS = ["institutionId", "institutionName", "institutionLocation"]


class _Bulk:
    """The bulk build's rows of a warehouse, whatever the stream appended since."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def read(self, table: str) -> DataFrame:
        return self.wh.read(table, batches=[BULK])


def _bulk(spark: SparkSession, sf_dir: str) -> _Bulk:
    return _Bulk(bulk_warehouse(spark, sf_dir))


def _facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _bulk(spark, sf_dir).read("PaintData").select(*FACT_COLUMNS)


def _table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return _bulk(spark, sf_dir).read(table)


# ---- bulk build and its tables -------------------------------------------------


def bulk_build_paint_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the whole warehouse (replacing any earlier build) and return its fact table."""
    return _Bulk(bulk_warehouse(spark, sf_dir, rebuild=True)).read("PaintData").select(*FACT_COLUMNS)


def artists_table(spark, sf_dir):
    return _table(spark, sf_dir, "Artists").select(*ARTIST_COLUMNS)


def paintings_table(spark, sf_dir):
    return _table(spark, sf_dir, "Paintings").select(*PAINTING_COLUMNS)


def movements_dim(spark, sf_dir):
    return _table(spark, sf_dir, "Movements").select(*MOVEMENT_COLUMNS)


def styles_dim(spark, sf_dir):
    return _table(spark, sf_dir, "Styles").select(*STYLE_COLUMNS)


def institutions_dim(spark, sf_dir):
    return _table(spark, sf_dir, "Institutions").select(*INSTITUTION_COLUMNS)


def painting_styles_bridge(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    return wh.read("PaintingStyles").join(wh.read("Styles").select("styleId", "styleName"), "styleId").select("paintingId", "styleName")


def artist_institutions_bridge(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    return wh.read("ArtistInstitutions").join(
        wh.read("Institutions").select("institutionId", "institutionName"), "institutionId"
    ).select("artistId", "institutionName")


def painting_styles_bridge_trimmed(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    styles = wh.read("Styles")
    links = build_bridge(wh.read("Paintings"), "paintingId", "style", styles, "styleName", "styleId", trim=True)
    return links.join(styles.select("styleId", "styleName"), "styleId").select("paintingId", "styleName")


def artist_institutions_bridge_trimmed(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    inst = wh.read("Institutions")
    links = build_bridge(wh.read("Artists"), "artistId", "paintingSchool", inst, "institutionName", "institutionId", trim=True)
    return links.join(inst.select("institutionId", "institutionName"), "institutionId").select("artistId", "institutionName")


def origin_lookups(spark, sf_dir):
    src = read_sources(spark, sf_dir)
    return reports.origin_lookups(reports.lookup_rows(src.style_origins, src.movement_origins, src.institution_origins))


def lookup_conflicts(spark, sf_dir):
    src = read_sources(spark, sf_dir)
    return reports.lookup_conflicts(reports.lookup_rows(src.style_origins, src.movement_origins, src.institution_origins))


def warehouse_row_counts(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    order = ["Artists", "Paintings", "Movements", "Styles", "Institutions", "PaintingStyles", "ArtistInstitutions", "PaintData"]
    return reports.row_counts({t: wh.read(t) for t in order})


# ---- marts -----------------------------------------------------------------------


def _mart_view(facts: DataFrame, name: str) -> DataFrame:
    return define_view(marts.MART_BUILDERS[name](facts), marts.VIEWS[name])


def _view(spark, sf_dir, name: str) -> DataFrame:
    return _mart_view(_facts(spark, sf_dir), name)


def grouped_paintings(spark, sf_dir):
    return _view(spark, sf_dir, "grouped_paintings")


def styles_per_institution(spark, sf_dir):
    return _view(spark, sf_dir, "styles_per_institution")


def styles_per_movement(spark, sf_dir):
    return _view(spark, sf_dir, "styles_per_movement")


def movements_per_style(spark, sf_dir):
    return _view(spark, sf_dir, "movements_per_style")


def movement_style_pairs(spark, sf_dir):
    return _view(spark, sf_dir, "movement_style_pairs")


def paintings_per_artist(spark, sf_dir):
    return _view(spark, sf_dir, "paintings_per_artist")


def paintings_per_movement(spark, sf_dir):
    return _view(spark, sf_dir, "paintings_per_movement")


def styles_per_movement_distinct_paintings(spark, sf_dir):
    return marts.styles_per_movement_distinct_paintings(_facts(spark, sf_dir))


def styles_per_institution_page(spark, sf_dir):
    return marts.styles_per_institution_page(_facts(spark, sf_dir))


def multi_style_paintings(spark, sf_dir):
    return marts.multi_style_paintings(marts.grouped_paintings(_facts(spark, sf_dir)))


def paint_data_preview(spark, sf_dir):
    return marts.paint_data_preview(_facts(spark, sf_dir))


def approx_paintings_per_style(spark, sf_dir):
    return marts.approx_paintings_per_style(_facts(spark, sf_dir))


def approx_artists_per_institution(spark, sf_dir):
    return marts.approx_artists_per_institution(_facts(spark, sf_dir))


def marts_refresh(spark, sf_dir):
    """Define all seven marts over all fact rows committed by now; one row per view with its size."""
    return marts.mart_sizes(marts.refresh_marts(bulk_warehouse(spark, sf_dir)))


def latest_paintings(spark, sf_dir):
    return latest(paintings_table(spark, sf_dir), "paintingId", 5)


def latest_artists(spark, sf_dir):
    return latest(artists_table(spark, sf_dir), "artistId", 5).select(
        "artistId", "artistName", "movement", "birthYear", "paintingSchool"
    )


# ---- reports -----------------------------------------------------------------------


def duplicate_artist_names(spark, sf_dir):
    return reports.duplicate_artist_names(read_input(spark, sf_dir, "painter_rows"))


def artist_name_variants(spark, sf_dir):
    return reports.artist_name_variants(read_input(spark, sf_dir, "painter_rows"))


def unmatched_painting_artists(spark, sf_dir):
    src = read_sources(spark, sf_dir)
    return reports.unmatched_painting_artists(src.gallery, src.archive, src.painter_rows)


def max_list_lengths(spark, sf_dir):
    src = read_sources(spark, sf_dir)
    return reports.max_list_lengths(src.gallery, src.archive, src.painter_rows)


def year_text_rejects(spark, sf_dir):
    """What the build set aside: integer fields of the artist file without a whole number."""
    return _table(spark, sf_dir, "RejectedYears").select("line_no", "field", "value")


def duplicate_painting_lines(spark, sf_dir):
    src = read_sources(spark, sf_dir)
    return reports.duplicate_painting_lines(src.gallery, src.archive)


def fact_fanout_per_painting(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    return reports.fact_fanout_per_painting(wh.read("Paintings"), wh.read("ArtistInstitutions"), wh.read("PaintingStyles"), wh.read("PaintData"))


def unlinked_style_items(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    return reports.unlinked_style_items(wh.read("Paintings"), wh.read("Styles"))


def style_items_beyond_cap(spark, sf_dir):
    return reports.style_items_beyond_cap(_table(spark, sf_dir, "Paintings"))


def rejected_institution_items(spark, sf_dir):
    return reports.rejected_institution_items(_table(spark, sf_dir, "Artists"))


def names_without_origin(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    return reports.names_without_origin(wh.read("Movements"), wh.read("Styles"), wh.read("Institutions"))


def style_movement_name_clashes(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    return reports.style_movement_name_clashes(wh.read("Movements"), wh.read("Styles"))


def style_list_items(spark, sf_dir):
    return reports.style_list_items(_table(spark, sf_dir, "Paintings"))


def painting_first_years(spark, sf_dir):
    return reports.painting_first_years(_table(spark, sf_dir, "Paintings"))


def artists_without_paintings(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    return reports.artists_without_paintings(wh.read("Artists"), wh.read("Paintings"))


def paintings_without_styles(spark, sf_dir):
    wh = _bulk(spark, sf_dir)
    return reports.paintings_without_styles(wh.read("Paintings"), wh.read("PaintingStyles"))


def arrival_replays(spark, sf_dir):
    return reports.arrival_replays(read_input(spark, sf_dir, "arrivals"))


# ---- landing files ---------------------------------------------------------------------


def _classified(spark, sf_dir):
    return landing.classify_lines(read_input(spark, sf_dir, "landing_lines"))


def _landed(spark, sf_dir) -> tuple[DataFrame, DataFrame]:
    folder = work_dir(spark, "landing", fingerprint(os.path.abspath(sf_dir)), uuid.uuid4().hex)
    return landing.store_lines(_classified(spark, sf_dir), folder)


def landing_csv_load(spark, sf_dir):
    """Store the landing records, with the rejected lines beside them; the records."""
    return _landed(spark, sf_dir)[0]


def landing_quarantine(spark, sf_dir):
    """Store the landing records, with the rejected lines beside them; the rejected lines."""
    return _landed(spark, sf_dir)[1]


def landing_file_summary(spark, sf_dir):
    return landing.landing_summary(_classified(spark, sf_dir))


def merge_new_artists(wh: Warehouse, records: DataFrame) -> DataFrame:
    """Append landing records whose artist name key is not stored yet, as the next batch.

    Records are taken in file and line order; the first record of a new key
    wins and NULL or '' names are added at most once.  Ids continue after the
    stored maximum; stored artists are never changed, so merging the same
    files again adds nothing.  Returns the rows this call added.
    """
    b = wh.next_batch()
    firsts = keep_first(records.withColumn("_nk", null_safe_key("artistName")), F.col("_nk"), ["file_name", "line_no"])
    known = wh.read("Artists").select(null_safe_key("artistName").alias("_nk"))
    added = (
        firsts.join(known, "_nk", "left_anti")
        .drop("_nk")
        .withColumns({c: whole_number(c) for c in ARTIST_INT_FIELDS})
        .withColumnsRenamed({"file_name": "source_file", "line_no": "source_line"})
    )
    order = F.concat_ws("/", "source_file", F.format_string("%020d", F.col("source_line")))
    numbered = assign_ids(added.withColumn("_order", order), "_order", "artistId", start=wh.high_marks()["max_artist"])
    wh.write("Artists", numbered, b)
    wh.commit(b, writer="landing")
    return wh.read("Artists", batches=[b])


def merge_landing_artists(spark, sf_dir):
    """Merge the landing records into a copy of the artist table; the records it added."""
    build = bulk_warehouse(spark, sf_dir).build_id()
    wh = Warehouse(spark, work_dir(spark, "landing-merge", fingerprint(os.path.abspath(sf_dir)), build))
    if not wh.exists():
        wh.reset()
        wh.write("Artists", _table(spark, sf_dir, "Artists").drop("batch"), BULK)
        wh.commit(BULK)
        merge_new_artists(wh, landing.landing_records(_classified(spark, sf_dir)))
    return wh.read("Artists").where(F.col("batch") > BULK).select(
        F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"), "artistName", "birthYear"
    )


# ---- incremental ingest -------------------------------------------------------------


def _fed(wh: Warehouse, table: str) -> DataFrame:
    """Rows that the arrivals feed added to `table` (batches after the bulk build)."""
    return wh.read(table).where(F.col("batch") > BULK)


def ingest_arrivals_stream(spark, sf_dir):
    """Fact rows appended by streaming the whole feed, with the arrival seq of their painting."""
    return _fed(ingested_warehouse(spark, sf_dir), "PaintData").select("seq", *FACT_COLUMNS)


def ingest_new_artists(spark, sf_dir):
    return _fed(ingested_warehouse(spark, sf_dir), "Artists").select(
        "seq", "from_painting", "artistName", "nationality", "citizenship", "gender", "movement",
        "birthYear", "firstYear", "lastYear", "paintingSchool", "styles",
    )


def ingest_new_movements(spark, sf_dir):
    return _fed(ingested_warehouse(spark, sf_dir), "Movements").select("movementName", "seq")


def ingest_new_institutions(spark, sf_dir):
    return _fed(ingested_warehouse(spark, sf_dir), "Institutions").select("institutionName", "seq")


def ingest_new_styles(spark, sf_dir):
    return _fed(ingested_warehouse(spark, sf_dir), "Styles").select("styleName", "seq")


def ingest_painting_style_links(spark, sf_dir):
    wh = ingested_warehouse(spark, sf_dir)
    return (
        _fed(wh, "PaintingStyles")
        .join(_fed(wh, "Paintings").select("paintingId", "seq"), "paintingId")
        .join(wh.read("Styles").select("styleId", "styleName"), "styleId")
        .select("seq", "styleName")
    )


def ingest_artist_institution_links(spark, sf_dir):
    wh = ingested_warehouse(spark, sf_dir)
    return (
        _fed(wh, "ArtistInstitutions")
        .join(_fed(wh, "Artists").select("artistId", "artistName"), "artistId")
        .join(wh.read("Institutions").select("institutionId", "institutionName"), "institutionId")
        .select("artistName", "institutionName")
    )


def ingest_new_paintings(spark, sf_dir):
    wh = ingested_warehouse(spark, sf_dir)
    artists = wh.read("Artists").select(F.col("artistId").alias("artist_artistId"), F.col("artistName").alias("artist"))
    return _fed(wh, "Paintings").join(artists, "artist_artistId", "left").select(
        "seq", "paintingId", "artistName", "style", "genre", "tags", "dateYear", "nationality",
        "movement", "paintingSchool", "artist",
    )


def ingest_ignored_artist_arrivals(spark, sf_dir):
    wh = ingested_warehouse(spark, sf_dir)
    bulk_keys = wh.read("Artists").where(F.col("batch") == BULK).select(null_safe_key("artistName").alias("_nk")).distinct()
    ignored = _fed(wh, "Applied").where((F.col("kind") == "artist") & ~F.col("created"))
    flagged = ignored.withColumn("_nk", null_safe_key("artistName")).join(
        bulk_keys.withColumn("_bulk", F.lit(True)), "_nk", "left"
    )
    return flagged.select(
        "seq", "artistName", F.when(F.col("_bulk"), F.lit("bulk")).otherwise(F.lit("feed")).alias("known_from")
    )


def streaming_styles_per_institution(spark, sf_dir):
    """The styles-per-institution mart over bulk and streamed fact rows (committed batches only)."""
    return _mart_view(ingested_warehouse(spark, sf_dir).read("PaintData").select(*FACT_COLUMNS), "styles_per_institution")


def streaming_paintings_per_artist(spark, sf_dir):
    """The paintings-per-artist mart over bulk and streamed fact rows (committed batches only)."""
    return _mart_view(ingested_warehouse(spark, sf_dir).read("PaintData").select(*FACT_COLUMNS), "paintings_per_artist")


# ---- daily runs ----------------------------------------------------------------------


def ingest_batch_log(spark, sf_dir):
    """The feed applied in one batch per day; what each batch applied and added."""
    return daily.batch_log(daily_warehouse(spark, sf_dir))


def mart_refresh_times(spark, sf_dir):
    """How current each stored mart is after the daily batches, and how many rows it shows."""
    return daily.mart_state(daily_warehouse(spark, sf_dir))


def stored_marts(spark, sf_dir):
    """What each daily batch changed in the stored count marts."""
    return daily.daily_mart_changes(daily_warehouse(spark, sf_dir))


def daily_warehouse_run(spark, sf_dir):
    """Landing artist files and the feed applied day by day; the artists they created."""
    return daily.created_artists(daily_warehouse(spark, sf_dir, with_landing_files=True))


def _branch(spark, sf_dir, wh: Warehouse, name: str) -> Warehouse:
    """A warehouse of its own that starts from the rows of `wh`."""
    return wh.branch(work_dir(spark, name, fingerprint(os.path.abspath(sf_dir)), uuid.uuid4().hex))


def refresh_after_ingest(spark, sf_dir):
    """Years and origins recomputed after the whole feed; the names whose values changed."""
    wh = _branch(spark, sf_dir, ingested_warehouse(spark, sf_dir), "refresh")
    return refresh_dimensions(wh, read_sources(spark, sf_dir)).drop("batch")


def artist_backfill(spark, sf_dir):
    """The artist table completed from the paintings; the artists created or filled."""
    bulk = bulk_warehouse(spark, sf_dir)
    return backfill_artists(_branch(spark, sf_dir, bulk, "backfill")).drop("batch")


def influence_rank(spark, sf_dir):
    """Artists ranked by their direct and indirect influence."""
    return influence.influence_rank(_table(spark, sf_dir, "Artists"))


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in ["Artists", "Paintings", "Movements", "Styles", "Institutions", "PaintingStyles", "ArtistInstitutions"]}


def warehouse_duplicate_keys(spark, sf_dir):
    return reports.duplicate_keys(_tables(ingested_warehouse(spark, sf_dir)))


def warehouse_orphan_keys(spark, sf_dir):
    return reports.orphan_keys(_tables(ingested_warehouse(spark, sf_dir)))


def rebuild_with_arrivals(spark, sf_dir):
    """Fact rows of a build from the files and all arrivals together."""
    return rebuilt_warehouse(spark, sf_dir).read("PaintData").select("seq", *FACT_COLUMNS)


def ingest_rebuild_reconciliation(spark, sf_dir):
    """Fact rows that only the maintained warehouse or only a full rebuild holds, and how often."""
    return reports.fact_differences(
        ingested_warehouse(spark, sf_dir).read("PaintData"), rebuilt_warehouse(spark, sf_dir).read("PaintData")
    )


def warehouse_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Build a warehouse from the six inputs as CSV files; its fact rows."""
    wh = Warehouse(spark, work_dir(spark, "from-csv", uuid.uuid4().hex))
    return build_warehouse(spark, read_csv_sources(spark, csv_dir), wh).read("PaintData").select(*FACT_COLUMNS)


# ---- profiles -----------------------------------------------------------------------


def style_profiles(spark, sf_dir):
    return profiles.style_profiles(_facts(spark, sf_dir))


def institution_focus(spark, sf_dir):
    return profiles.institution_focus(_facts(spark, sf_dir))


def unmatched_artist_suggestions(spark, sf_dir):
    return profiles.artist_suggestions(unmatched_painting_artists(spark, sf_dir), _table(spark, sf_dir, "Artists"))
