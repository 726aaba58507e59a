"""Reading inputs and cutting lineage: what every job of this package needs."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from easel.session import work_dir

# Where `saved` wrote the tables that are still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Frees the shuffle files of a finished query at once instead of at the next garbage collection.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later stages then depend on files that every executor can read, not on
    shuffle blocks that disappear with an executor.
    """
    spark = df.sparkSession
    path = work_dir(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that `saved` has written; nothing may read them, or plans made from them, afterwards."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def grows(df: DataFrame) -> DataFrame:
    """Marks a table that grows with the corpus: joins sort and merge it at every size, and never broadcast it."""
    return df.hint("merge")
