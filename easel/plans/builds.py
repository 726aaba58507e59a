"""Warehouses built from an input folder, shared by the jobs of one session.

The warehouse is built once per session and input folder, under the
session's shared checkpoint directory.  Jobs that keep a warehouse current
do so in branches of it, which start from its rows without copying them.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from easel.operators.storage import Warehouse
from easel.plans.art import build_warehouse, read_sources, with_arrivals
from easel.plans.marts import refresh_marts, store_marts
from easel.session import fingerprint, work_dir
from easel.sources.landing import classify_lines, landing_records
from easel.sources.tables import input_path, read_input

_BULK: dict[tuple[int, str], Warehouse] = {}
_INGESTED: dict[tuple[int, str], Warehouse] = {}
_REBUILT: dict[tuple[int, str], Warehouse] = {}
# By root, which names the build.
_DAILY: dict[str, Warehouse] = {}


def _key(spark: SparkSession, sf_dir: str) -> tuple[int, str]:
    return (id(spark), os.path.abspath(sf_dir))


def bulk_warehouse(spark: SparkSession, sf_dir: str, rebuild: bool = False) -> Warehouse:
    """The bulk-built warehouse of the inputs in `sf_dir`, built once per session."""
    key = _key(spark, sf_dir)
    if rebuild or key not in _BULK:
        wh = Warehouse(spark, work_dir(spark, "warehouse", fingerprint(key[1])))
        build_warehouse(spark, read_sources(spark, sf_dir), wh)
        _BULK[key] = wh
        _INGESTED.pop(key, None)
        _REBUILT.pop(key, None)
    return _BULK[key]


def arrivals_source(sf_dir: str) -> str:
    """The arrivals feed as a file-stream path (a one-file glob when the feed is one file)."""
    path = input_path(sf_dir, "arrivals")
    return path if os.path.isdir(path) else path[:-1] + "[" + path[-1] + "]"


def ingested_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """The warehouse after streaming the whole arrivals feed into it (once per build).

    The files of the feed that wait are applied together, so the stored tables are read once and
    not once per file.  The marts are refreshed after each committed batch.
    """
    from easel.streaming.ingest import ingest_all

    key = _key(spark, sf_dir)
    if key not in _INGESTED:
        wh = bulk_warehouse(spark, sf_dir).branch(work_dir(spark, "ingested", fingerprint(key[1]), uuid.uuid4().hex))
        ingest_all(spark, arrivals_source(sf_dir), wh, max_files_per_trigger=None, on_commit=refresh_marts)
        _INGESTED[key] = wh
    return _INGESTED[key]


def daily_warehouse(spark: SparkSession, sf_dir: str, with_landing_files: bool = False) -> Warehouse:
    """A branch of the bulk-built warehouse with stored marts, run day by day (once per build).

    The arrivals feed writes to it, and with_landing_files also the landing artist files.
    """
    from easel.streaming.daily import queue_arrivals, run_days

    bulk = bulk_warehouse(spark, sf_dir)
    root = work_dir(spark, "daily-with-landing" if with_landing_files else "daily", bulk.build_id())
    if root not in _DAILY:
        wh = bulk.branch(f"{root}-{uuid.uuid4().hex}")
        if not with_landing_files:
            store_marts(wh)
        records = landing_records(classify_lines(read_input(spark, sf_dir, "landing_lines"))) if with_landing_files else None
        run_days(spark, wh, queue_arrivals(spark, arrivals_source(sf_dir), wh), records)
        _DAILY[root] = wh
    return _DAILY[root]


def rebuilt_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    """A warehouse of its own, built from the files and the arrivals together (once per session)."""
    key = _key(spark, sf_dir)
    if key not in _REBUILT:
        wh = Warehouse(spark, work_dir(spark, "rebuilt", fingerprint(key[1])))
        sources = with_arrivals(read_sources(spark, sf_dir), read_input(spark, sf_dir, "arrivals"))
        _REBUILT[key] = build_warehouse(spark, sources, wh)
    return _REBUILT[key]
