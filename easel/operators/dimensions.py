"""Dimension, bridge and span builders over comma-separated list cells."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.names import name_key
from easel.functions.text import list_items
from easel.operators.identity import assign_ids, keep_first


def list_rows(df: DataFrame, id_col: str, list_col: str, trim: bool, max_items: int | None = None) -> DataFrame:
    """One row per list item: (id, pos 1-based, item).  NULL lists give no row."""
    rows = df.select(id_col, F.posexplode(list_items(list_col)).alias("pos", "item"))
    rows = rows.select(id_col, (F.col("pos") + 1).cast("int").alias("pos"), (F.trim("item") if trim else F.col("item")).alias("item"))
    return rows.where(F.col("pos") <= max_items) if max_items else rows


def stop_filter(item: Column, stop: Iterable[str] = (), stop_like: Iterable[str] = ()) -> Column:
    """Keep items whose name key is not stop-listed and that match no stop pattern."""
    keys = sorted({s.lower() for s in stop})
    keep = ~name_key(item).isin(keys) if keys else F.lit(True)
    for pattern in stop_like:
        keep = keep & ~item.ilike(pattern)
    return keep


def build_dimension(items: DataFrame, item_col: str, name_col: str, id_col: str) -> DataFrame:
    """One row per name key: the binary-smallest spelling, with a unique id.

    Repeated spellings are combined before the shuffle, so only distinct ones are sorted.
    """
    spellings = items.select(F.col(item_col).alias(name_col)).distinct().withColumn("_key", name_key(name_col))
    return assign_ids(keep_first(spellings, F.col("_key"), [name_col]), "_key", id_col).drop("_key")


def build_bridge(
    df: DataFrame,
    id_col: str,
    list_col: str,
    dim: DataFrame,
    dim_name: str,
    dim_id: str,
    trim: bool,
    carry: list[str] = (),
) -> DataFrame:
    """Distinct (id, dimension id) pairs for list items whose name key names a dimension row.

    The key of a list is the list of its items' keys.  They are made distinct within each row before exploding, and
    dimension keys are unique, so pairs come out distinct without a shuffle.
    The membership test is an equi-join on the key, never a nested loop.
    `carry` keeps further columns of the row on each pair.
    """
    keys = F.array_distinct(list_items(name_key(list_col), trim))
    exploded = df.select(id_col, *carry, F.explode(keys).alias("_key"))
    names = dim.select(name_key(dim_name).alias("_key"), dim_id)
    return exploded.join(names, "_key").select(id_col, dim_id, *carry)


def year_span(links: DataFrame, key: str, year_col: str, lo: str, hi: str) -> DataFrame:
    """Smallest and largest year per key; undated rows are skipped and a 0 result becomes NULL."""
    span = links.where(F.col(year_col).isNotNull()).groupBy(key).agg(
        F.min(year_col).alias(lo), F.max(year_col).alias(hi)
    )
    return span.select(key, F.nullif(F.col(lo), F.lit(0)).alias(lo), F.nullif(F.col(hi), F.lit(0)).alias(hi))
