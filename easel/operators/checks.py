"""Data checks that return the offending rows instead of failing a write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.text import list_length


def duplicates(df: DataFrame, key: Column, shown: Column, label: str) -> DataFrame:
    """Keys held by more than one row: (table_name, value, rows)."""
    return (
        df.groupBy(key.alias("_key"))
        .agg(F.min(shown).alias("value"), F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(label).alias("table_name"), "value", "rows")
    )


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, label: str) -> DataFrame:
    """Non-NULL foreign keys without a parent row: (table_name, column_name, value, rows)."""
    refs = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    missing = refs.join(parent.select(F.col(pk).alias("value")), "value", "left_anti")
    return missing.select(
        F.lit(label).alias("table_name"), F.lit(fk).alias("column_name"), "value", "rows"
    )


def max_list_length(df: DataFrame, c: str) -> Column:
    """Aggregate: the longest list (commas plus one) over non-NULL values."""
    return F.max(list_length(c))
