"""Daily runs: one batch per day and writer, whatever files the rows came in.

A stream first sorts new arrivals into a queue with one partition per UTC day.
A run then applies the days that are due in ascending order: first the landing
artist files of a day, then its arrivals.  Each is a batch of its own, whose
commit row is also its log entry, so a stop between two days, a restart or a
repeated day changes nothing.  Days that wait together are applied in one pass.
"""

from __future__ import annotations

import os
import uuid
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.operators.storage import BULK, Warehouse
from easel.plans.marts import COUNT_MARTS, MART_BUILDERS, mart_changes
from easel.sources.schemas import ARRIVALS
from easel.streaming.ingest import apply_batches

# Writers of daily batches; their source batches are days since 1970-01-01.
FEED = "arrivals by day"
LANDING = "landing files by day"
# Stands for the day of landing files whose names hold none: they come last.
NO_DAY = 10_000_000
EPOCH = date(1970, 1, 1)


def _last_day(wh: Warehouse, writer: str) -> int | None:
    return max((c.source for c in wh.commits() if c.writer == writer and c.source != NO_DAY), default=None)


def queue_arrivals(spark: SparkSession, arrivals_path: str, wh: Warehouse, max_files_per_trigger: int = 100) -> DataFrame:
    """Stream new arrival files into the queue of `wh`; all queued rows, with their `day`.

    A row that comes after its day was applied waits for the next day instead.
    """
    queue = wh.path("_queue")
    columns = [F.col(f.name) for f in ARRIVALS.fields]
    empty = spark.createDataFrame([], ARRIVALS).select(F.lit(0).alias("day"), F.lit(0).cast("long").alias("received"), *columns)
    empty.write.mode("append").partitionBy("day", "received").parquet(queue)

    def sort_in(batch: DataFrame, batch_id: int) -> None:
        last = _last_day(wh, FEED)
        day = F.floor(F.unix_seconds("arrived_at") / 86400)
        due = F.greatest(day, F.lit(None if last is None else last + 1)).cast("int")
        rows = batch.select(due.alias("day"), F.lit(batch_id).cast("long").alias("received"), *columns)
        # A replay of this micro-batch replaces exactly what it wrote.
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "received").parquet(queue)

    stream = (
        spark.readStream.schema(ARRIVALS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(arrivals_path)
        .writeStream.queryName(f"queue_{uuid.uuid4().hex[:8]}")
        .option("checkpointLocation", wh.path("_checkpoints/queue"))
        .foreachBatch(sort_in)
        .trigger(availableNow=True)
        .start()
    )
    stream.awaitTermination()
    return spark.read.schema(empty.schema).parquet(queue).drop("received")


def landing_day(file_name: Column) -> Column:
    """The day that a landing file's name holds first, as in artists/2026-03-09/a.csv, or NO_DAY."""
    text = F.regexp_substr(file_name, F.lit(r"[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    return F.coalesce(F.unix_date(text.try_cast("date")), F.lit(NO_DAY))


def run_days(
    spark: SparkSession, wh: Warehouse, arrivals: DataFrame, records: DataFrame | None = None, through: date | None = None
) -> None:
    """Apply every day that is not committed yet, up to `through`, in ascending order.

    arrivals come from `queue_arrivals`; records are landing records with
    file_name and line_no.  Without `through`, the newest day counts as complete.
    """
    writers = {FEED: arrivals}
    if records is not None:
        writers[LANDING] = records.withColumn("day", landing_day(F.col("file_name")))
    done = {(c.writer, c.source) for c in wh.commits()}
    last = NO_DAY if through is None else (through - EPOCH).days
    # One row per day and writer; of one day, the landing files come first.
    days = sorted(
        (r["day"], writer != LANDING, writer)
        for writer, rows in writers.items()
        for r in rows.where(F.col("day") <= last).select("day").distinct().collect()
        if (writer, r["day"]) not in done
    )
    if not days:
        return

    def due(writer: str) -> DataFrame:
        numbers = {day: i for i, (day, _, of) in enumerate(days) if of == writer}
        rows = writers[writer].where(F.col("day").isin(list(numbers)))
        number = F.coalesce(*[F.when(F.col("day") == day, i) for day, i in numbers.items()], F.lit(None))
        return rows.withColumn("batch", number).drop("day")

    commits = [{"writer": writer, "source": day} for day, _, writer in days]
    apply_batches(spark, wh, commits, due(FEED), due(LANDING) if records is not None else None)


# ---- reports ------------------------------------------------------------------


def _batches(wh: Warehouse) -> DataFrame:
    """Commit rows of the daily feed batches with `number`, counted from 1 in date order."""
    rows = wh.commit_rows().where(F.col("writer") == FEED)
    return rows.withColumn("number", F.row_number().over(Window.orderBy("source")).cast("long"))


def batch_log(wh: Warehouse) -> DataFrame:
    """One row per daily feed batch: the arrivals it applied and the rows each table gained."""
    tables = {
        "artists": "Artists", "paintings": "Paintings", "movements": "Movements", "styles": "Styles", "institutions": "Institutions",
        "painting_styles": "PaintingStyles", "artist_institutions": "ArtistInstitutions", "paint_data": "PaintData",
    }
    return _batches(wh).select(
        F.col("number").alias("batch"), "first_seq", "last_seq", "deliveries", "applied",
        *[F.coalesce(F.try_element_at("added", F.lit(table)), F.lit(0)).alias(name) for name, table in tables.items()],
    )


def mart_state(wh: Warehouse) -> DataFrame:
    """Per stored mart, the last daily batch it shows, that batch's latest arrival time, and its number of rows."""
    grouped = wh.read("GroupedPaintings").agg(F.lit("grouped_paintings").alias("mart"), F.count(F.lit(1)).alias("rows"))
    names = wh.read("MartCounts").select("mart", "name", "style").distinct()
    counted = names.groupBy("mart").agg(F.count(F.lit(1)).alias("rows")).unionByName(grouped)
    marts = wh.spark.createDataFrame([(m,) for m in MART_BUILDERS], "mart string")  # a mart without rows is listed too
    latest = _batches(wh).agg(F.coalesce(F.max("number"), F.lit(0)).alias("batch"), F.max("until").alias("as_of"))
    sized = marts.join(counted, "mart", "left").select("mart", F.coalesce("rows", F.lit(0)).alias("rows"))
    return sized.join(latest).select("mart", "batch", "as_of", "rows")


def daily_mart_changes(wh: Warehouse) -> DataFrame:
    """What each daily batch changed in the stored count marts; marts that repeat another's rows are left out."""
    repeats = ["styles_per_movement", "movements_per_style"]
    numbers = _batches(wh).select("batch", "number")
    changes = mart_changes(wh).where(F.col("mart").isin([m for m in COUNT_MARTS if m not in repeats]))
    return changes.join(numbers, "batch").select(F.col("number").alias("batch"), "mart", "name", "style", "amount_before", "amount_after")


def created_artists(wh: Warehouse) -> DataFrame:
    """Artists that the daily runs created: by which writer, on which day, with how many institutions and feed paintings."""
    writers = wh.commit_rows().where(F.col("writer").isin(FEED, LANDING)).select(
        "batch",
        F.when(F.col("writer") == LANDING, "landing").otherwise("feed").alias("source"),
        F.when(F.col("source") != NO_DAY, F.date_from_unix_date(F.col("source").cast("int")).cast("string")).alias("day"),
    )

    def count(table: str, artist: str, name: str) -> DataFrame:
        return wh.read(table).where(F.col("batch") > BULK).groupBy(F.col(artist).alias("artistId")).agg(F.count(F.lit(1)).alias(name))

    return (
        wh.read("Artists").select("artistId", "artistName", "batch").join(writers, "batch")
        .join(count("ArtistInstitutions", "artistId", "institutions"), "artistId", "left")
        .join(count("Paintings", "artist_artistId", "paintings"), "artistId", "left")
        .select("artistName", "source", "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("institutions", "paintings")])
    )
