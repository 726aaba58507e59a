"""Readers for the parsed inputs and the name-to-country lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from easel.sources.schemas import INPUTS


def input_path(root: str, name: str) -> str:
    """Location of an input table under `root` (a folder of `<name>.parquet`)."""
    return os.path.join(root, f"{name}.parquet")


def read_input(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a parsed input with its declared schema (never inferred)."""
    return spark.read.schema(schema or INPUTS[name]).parquet(input_path(root, name))


def read_lookup(
    spark: SparkSession, root: str, name: str, key: str, value: str
) -> DataFrame:
    """A two-column lookup bound by position, both fields trimmed of spaces.

    Columns are renamed to `key` and `value` whatever the stored header says.
    """
    raw = spark.read.parquet(input_path(root, name))
    first, second = raw.columns[:2]
    return raw.select(F.trim(F.col(first)).alias(key), F.trim(F.col(second)).alias(value))
