"""Stream artist CSV files from a landing folder into records and a quarantine.

Each micro-batch takes new files (checkpointed, so every file is read once
across stops and restarts), stores their lines, numbers them and parses them
with the same rules as the batch load.  Lines, records and rejected lines are
written side by side, partitioned by batch; a replayed batch replaces its
own partitions, so nothing is loaded twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from easel.sources.landing import classify_lines, file_lines, landing_quarantine, landing_records


def _write(df: DataFrame, path: str, b: int) -> None:
    (
        df.withColumn("batch", F.lit(b).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def load_lines(spark: SparkSession, lines: DataFrame, out_root: str, base: str, b: int) -> None:
    """Parse one batch of lines (path, start, line) into `records` and `quarantine` under `out_root`."""
    # Ids count on within a task, but differ from run to run: they are stored before they are used.
    stored = os.path.join(out_root, "lines")
    numbered = lines.withColumn("at", F.monotonically_increasing_id())
    _write(numbered, stored, b)
    # Only this batch's folder is listed, however many came before; without lines there is none.
    if numbered.isEmpty():
        return
    lines = spark.read.schema(numbered.schema).parquet(os.path.join(stored, f"batch={b}"))
    classified = classify_lines(file_lines(lines, base))
    _write(landing_records(classified), os.path.join(out_root, "records"), b)
    _write(landing_quarantine(classified), os.path.join(out_root, "quarantine"), b)


def start_landing_stream(
    spark: SparkSession,
    folder: str,
    out_root: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch `folder` (recursively) for new files and load each one once.

    Large files are read in parts by several tasks.  Without `max_files_per_trigger`,
    all files that wait are one batch, which suits many small ones.
    """
    limit = {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    lines = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .options(**limit)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    )
    base = folder if "://" in folder or folder.startswith("file:") else "file:" + os.path.abspath(folder)
    writer = (
        lines.writeStream.queryName(f"landing_{uuid.uuid4().hex[:8]}")
        .option("checkpointLocation", checkpoint or os.path.join(out_root, "_checkpoint"))
        .foreachBatch(lambda df, batch_id: load_lines(spark, df, out_root, base, int(batch_id)))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def loaded_records(spark: SparkSession, out_root: str) -> DataFrame:
    """Every record loaded so far."""
    return spark.read.parquet(os.path.join(out_root, "records")).drop("batch")


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Every rejected line so far."""
    return spark.read.parquet(os.path.join(out_root, "quarantine")).drop("batch")
