"""Incremental ingest: keep the warehouse current from the arrivals feed.

Each micro-batch is applied as set-based DataFrame steps instead of row
triggers.  The rules, which make the result independent of how the feed is
cut into batches:

* every seq is applied once; replayed deliveries (same seq) are ignored,
  also when the copy arrives in a later batch;
* an artist arrival, or a painting arrival with an artist name, creates an
  artist when no stored artist has its name key; the earliest arrival (by
  seq) of a key creates it, artist-made or painting-made;
* a created artist's movement (untrimmed) and each trimmed school item
  (blank items included) resolve to a stored or created dimension row by
  name key; unseen names are created with the spelling of their first
  occurrence and linked once;
* every painting arrival is stored with its artist; each trimmed style item
  (blank and 'Unknown' included) resolves or creates a style and links once;
* fact rows are appended for the new paintings only; created names carry
  NULL years and origins, and existing artists gain no links.

Landing artist files are a second writer: a record whose name key nobody has
creates an artist with all its fields, linked like one of the feed.

Several batches can be applied in one pass: rows carry the number of their
batch, the rules take them in batch order, and every batch gets partitions and a
commit row of its own, so the result is that of one pass per batch.  Each attempt
reads the committed state, writes under batch numbers of its own and then
commits.  A batch that crashed is applied anew under another number; replaying a
committed one changes nothing.  Writers take turns: one that finds another's
commit in between starts over.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from easel.functions.names import name_key
from easel.functions.text import first_year, list_items, whole_number
from easel.operators.identity import assign_ids, assign_positions, keep_first
from easel.operators.storage import ConcurrentCommit, Warehouse
from easel.plans.art import _drop_dir, fact_rows
from easel.plans.marts import keeps_marts, write_marts
from easel.session import fingerprint
from easel.sources.schemas import ARRIVALS, ARTIST_INT_FIELDS

# Names the feed in the commits; a stream adds its checkpoint, as batch numbers start anew with each.
WRITER = "arrivals"


def null_safe_key(c: Column | str) -> Column:
    """Name key where NULL is a key of its own (NULL artist names form one artist)."""
    return F.coalesce(F.concat(F.lit("~"), name_key(c)), F.lit(""))


def _semi_by(stored: DataFrame, stored_key: Column, wanted: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key occurs in the (small, per-batch) `wanted` keys.

    Spark broadcasts the batch side while it is small, so that the large stored
    table is scanned but not shuffled.
    """
    keys = wanted.select(key)  # a semi join needs no distinct build side
    return stored.withColumn(key, stored_key).join(keys, key, "left_semi")


# Columns of an artist that an arrival or a landing record can fill.
ARTIST_SIDE = ["artistId", "artistName", "gender", "birthYear", "nationality", "citizenship", "movementId"]


def _artists_of_arrivals(arrivals: DataFrame) -> DataFrame:
    """The artist that each arrival would create."""
    painting_made = F.col("kind") == "painting"
    from_artist = lambda c: F.when(~painting_made, c)
    year = F.when(painting_made, first_year("dateYear"))
    named = arrivals.where((F.col("kind") == "artist") | (painting_made & F.col("artistName").isNotNull()))
    return named.select(
        "batch", "seq", painting_made.alias("from_painting"), "artistName", "nationality", "movement", "paintingSchool",
        from_artist(F.col("citizenship")).alias("citizenship"), from_artist(F.col("gender")).alias("gender"),
        from_artist(whole_number("birthYear")).alias("birthYear"),
        year.alias("firstYear"), year.alias("lastYear"), F.when(painting_made, F.col("style")).alias("styles"),
    )


def _artists_of_records(records: DataFrame) -> DataFrame:
    """The artist that each landing record would create."""
    typed = records.withColumns({c: whole_number(c) for c in ARTIST_INT_FIELDS})
    return typed.withColumnsRenamed({"file_name": "source_file", "line_no": "source_line"})


def at_once(*steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs; their results."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        return [done.result() for done in [pool.submit(step) for step in steps]]


def _add_names(
    wh: Warehouse, table: str, items: DataFrame, order: list[str], name: str, id_col: str, start: int, stored: DataFrame
) -> DataFrame:
    """Write a dimension row for each item (_key, item, batch, seq) whose key nobody has; (_key, id) of all items' keys."""
    firsts = keep_first(items, F.col("_key"), order)
    known = _semi_by(stored, name_key(name), firsts, "_key").select("_key", id_col)
    new = firsts.join(known, "_key", "left_anti").select("_key", F.col("item").alias(name), "batch", "seq")
    wh.write(table, assign_ids(new, "_key", id_col, start=start))
    return known


def apply_batches(
    spark: SparkSession, wh: Warehouse, commits: list[dict], arrivals: DataFrame, records: DataFrame | None = None
) -> None:
    """Apply arrivals and landing records and commit their batches.

    Both carry `batch`, numbered from 0 in the order in which the batches count;
    commits holds a commit row for each of them.
    """
    while True:
        try:
            return _apply_batches(spark, wh, commits, arrivals, records)
        except ConcurrentCommit:
            continue


def _apply_batches(spark: SparkSession, wh: Warehouse, commits: list[dict], arrivals: DataFrame, records: DataFrame | None) -> None:
    seen = wh.commits()
    b = wh.next_batch()
    batches = [b + i for i in range(len(commits))]
    marks = wh.high_marks()
    stage_root = os.path.join(wh.root, "_stage", f"ingest-{b}-{uuid.uuid4().hex}")

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(stage_root, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def stored(table: str) -> DataFrame:
        return wh.read(table, commits=seen).drop("batch")

    def written(table: str) -> DataFrame:
        return wh.read(table, batches=batches)

    try:
        # 1. Each seq once: drop copies in the batches and seqs applied earlier.  Copies share their
        # arrival time, so of the applied rows only those of the same times are read.
        numbered = arrivals.withColumn("batch", F.col("batch") + b)
        log = {r["batch"]: r for r in numbered.groupBy("batch").agg(
            F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("since"), F.max("arrived_at").alias("until"),
        ).collect()}  # one row per batch
        times = [r["since"] for r in log.values() if r["since"]], [r["until"] for r in log.values() if r["until"]]
        arr = keep_first(numbered, F.col("seq"), ["batch"])
        if all(times):
            same_time = stored("Applied").where(F.col("arrived_at").isNull() | F.col("arrived_at").between(min(times[0]), max(times[1])))
            arr = arr.join(same_time.select("seq"), "seq", "left_anti")
        arr = stage("arrivals", arr)

        # 2. Artists: the earliest row of every unknown name key creates one.
        candidates = _artists_of_arrivals(arr)
        if records is not None:
            landed = _artists_of_records(records.withColumn("batch", F.col("batch") + b))
            candidates = candidates.unionByName(landed, allowMissingColumns=True)
        order = ["batch", "seq", *[c for c in ("source_file", "source_line") if c in candidates.columns]]
        firsts = keep_first(candidates.withColumn("_nk", null_safe_key("artistName")), F.col("_nk"), order)
        known = _semi_by(stored("Artists"), null_safe_key("artistName"), firsts, "_nk").select("_nk")
        created = firsts.join(known, "_nk", "left_anti")
        created = stage("artists", assign_ids(created, "_nk", "artistId", start=marks["max_artist"]).drop("_nk"))

        # 3. Movements of created artists, matched untrimmed by key.
        def movements() -> None:
            named = created.where(F.col("movement").isNotNull()).withColumns({"_key": name_key("movement"), "item": F.col("movement")})
            known = _add_names(wh, "Movements", named, order, "movementName", "movementId", marks["max_movement"], stored("Movements"))
            ids = known.unionByName(written("Movements").select(name_key("movementName").alias("_key"), "movementId"))
            wh.write("Artists", created.withColumn("_key", name_key("movement")).join(ids, "_key", "left"))

        # 4. Institutions from the created artists' trimmed school items (blank items too).
        def institutions() -> None:
            schools = created.select(
                "artistId", *order, F.posexplode(list_items("paintingSchool", trim=True)).alias("pos", "item")
            ).withColumn("_key", name_key("item"))
            known = _add_names(wh, "Institutions", schools, [*order, "pos"], "institutionName", "institutionId", marks["max_institution"], stored("Institutions"))
            ids = known.unionByName(written("Institutions").select(name_key("institutionName").alias("_key"), "institutionId"))
            wh.write("ArtistInstitutions", schools.select("artistId", "batch", "_key").distinct().join(ids, "_key"))

        # 5. Paintings in seq order, and styles from their trimmed style items (blank and 'Unknown' too).
        def styles() -> DataFrame:
            numbered = assign_positions(arr.where(F.col("kind") == "painting"), "seq", "paintingId", start=marks["max_painting"])
            paintings = stage("numbered", numbered)
            items = paintings.select(
                "paintingId", "batch", "seq", F.posexplode(list_items("style", trim=True)).alias("pos", "item")
            ).withColumn("_key", name_key("item"))
            known = _add_names(wh, "Styles", items, ["batch", "seq", "pos"], "styleName", "styleId", marks["max_style"], stored("Styles"))
            ids = known.unionByName(written("Styles").select(name_key("styleName").alias("_key"), "styleId"))
            wh.write("PaintingStyles", items.select("paintingId", "batch", "_key").distinct().join(ids, "_key"))
            return paintings

        _, _, pa = at_once(movements, institutions, styles)

        # 6. Each painting's stored or created artist (plain key: NULL names stay unlinked), with that
        # artist's attributes and institutions.
        pa = pa.withColumn("_key", name_key("artistName"))
        artists = _semi_by(stored("Artists").select(*ARTIST_SIDE), name_key("artistName"), pa, "_key").unionByName(
            written("Artists").select(*ARTIST_SIDE, name_key("artistName").alias("_key"))
        )
        links = stored("ArtistInstitutions").join(artists.select("artistId"), "artistId", "left_semi")
        links = links.unionByName(written("ArtistInstitutions").drop("batch"))
        side = artists.join(links.groupBy("artistId").agg(F.collect_list("institutionId").alias("institutionIds")), "artistId", "left").select(
            "_key", "movementId", "institutionIds", F.col("artistId").alias("artist_artistId"),
            *[F.col(c).alias("a_name" if c == "artistName" else f"a_{c}") for c in ARTIST_SIDE[1:-1]],
        )
        paintings = stage("paintings", pa.join(side, "_key", "left").drop("_key"))

        # 7. Fact rows of the new paintings from the state after their batch, then commit.
        def all_of(table: str) -> DataFrame:
            return stored(table).unionByName(written(table).drop("batch"))

        facts = fact_rows(
            paintings, written("PaintingStyles"), all_of("Movements"), all_of("Styles"), all_of("Institutions"), carry=["batch"]
        )
        creators = created.where(F.col("seq").isNotNull()).select("seq", F.lit(True).alias("created"))
        applied = arr.join(creators, "seq", "left").withColumn("created", F.coalesce("created", F.lit(False)))
        at_once(lambda: wh.write("Paintings", paintings), lambda: wh.write("PaintData", facts), lambda: wh.write("Applied", applied))
        if keeps_marts(seen):
            write_marts(wh, batches)
        rows = []
        for number, row in zip(batches, commits, strict=True):
            counts = {c: log[number][c] for c in ("first_seq", "last_seq", "deliveries", "until")} if number in log else {}
            rows.append({"batch": number, **counts, **row})
        wh.commit_all(rows, seen=len(seen))
    finally:
        _drop_dir(spark, stage_root)


def apply_arrivals(spark: SparkSession, wh: Warehouse, batch: DataFrame, source: int, writer: str = WRITER) -> None:
    """Apply micro-batch `source` of a writer's feed and commit it, unless it is committed already."""
    if not wh.has_committed(writer, source):
        apply_batches(spark, wh, [{"writer": writer, "source": source}], batch.withColumn("batch", F.lit(0)))


def start_ingest(
    spark: SparkSession,
    arrivals_path: str,
    wh: Warehouse,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
    on_commit: Callable[[Warehouse], object] | None = None,
) -> StreamingQuery:
    """Stream the arrivals feed (Parquet files under `arrivals_path`) into the warehouse.

    Progress is checkpointed per bulk build, so a stop and restart applies
    every file exactly once; each micro-batch is one warehouse batch.  A batch
    reads the stored names and artists whole, so a long feed is caught up with
    fastest without `max_files_per_trigger`: all files that wait are one batch.
    `on_commit` is called after every committed batch, for instance to refresh
    the marts; after a crash it may be called again for the same batch.
    """
    location = checkpoint or os.path.join(wh.root, "_checkpoints", wh.build_id() or "none", "ingest")
    writer_name = f"{WRITER}-{fingerprint(location)}"

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_arrivals(spark, wh, batch, int(batch_id), writer_name)
        if on_commit:
            on_commit(wh)

    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    feed = spark.readStream.schema(ARRIVALS).options(**limit).parquet(arrivals_path)
    writer = (
        feed.writeStream.queryName(f"ingest_{uuid.uuid4().hex[:8]}")
        .option("checkpointLocation", location)
        .foreachBatch(apply)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_all(spark: SparkSession, arrivals_path: str, wh: Warehouse, **kwargs) -> Warehouse:
    """Run the ingest stream until the feed available now is applied."""
    query = start_ingest(spark, arrivals_path, wh, **kwargs)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return wh
