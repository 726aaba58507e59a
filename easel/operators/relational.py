"""Generic relational operators of the warehouse, written as DataFrame plans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.functions.names import name_key


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def union_sources(parts: Iterable[tuple[DataFrame, dict[str, str]]]) -> DataFrame:
    """Stack differently shaped sources by column name, keeping duplicates.

    Each part comes with its renames; columns a part lacks are padded with NULL.
    """
    frames = [df.withColumnsRenamed(renames) if renames else df for df, renames in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def require(cols: Iterable[str]) -> Column:
    """All columns non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def differ(a: Column | str, b: Column | str) -> Column:
    """Both names present and different by name key."""
    return name_key(a) != name_key(b)


def count_by(df: DataFrame, keys: list[str], alias: str = "count") -> DataFrame:
    """COUNT(*) per group; partial counts combine before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def count_entities(df: DataFrame, entity: str, keys: list[str], alias: str = "Amount") -> DataFrame:
    """Count distinct entities per group (each entity once however many rows it has)."""
    return df.select(entity, *keys).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def latest(df: DataFrame, id_col: str, k: int = 5) -> DataFrame:
    """The `k` rows with the largest ids."""
    return df.orderBy(F.col(id_col).desc()).limit(k)


def page(df: DataFrame, keys: list[Column], offset: int, n: int) -> DataFrame:
    """Rows offset+1 .. offset+n of a total order, with their 1-based position `pos`."""
    from pyspark.sql import Window

    rows = df.orderBy(*keys).offset(offset).limit(n)
    # The window runs over the `n` page rows only.
    w = Window.orderBy(*keys)
    return rows.withColumn("pos", (F.row_number().over(w) + offset).cast("int"))


def enrich(
    dim: DataFrame, dim_key: Column, lookup: DataFrame, lookup_key: Column, value: str, out: str
) -> DataFrame:
    """Copy a looked-up value onto a dimension by name key; no match gives NULL.

    The lookup is reduced to one row per key first (binary-smallest value), so
    the join never multiplies dimension rows.
    """
    one = lookup.groupBy(lookup_key.alias("_ek")).agg(F.min(value).alias(out))
    return dim.withColumn("_ek", dim_key).join(one, "_ek", "left").drop("_ek")
