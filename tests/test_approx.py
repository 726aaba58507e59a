"""The approximate marts stay within 5% of the exact distinct counts."""

from __future__ import annotations

import os

from oracle import duck
from easel.plans import jobs, reports_sql
from conftest import data_root


def _check(spark, sf_dir, name, sql, key, value):
    exact = {r[0]: r[1] for r in duck(sf_dir).execute(sql).fetchall()}
    got = {r[key]: r[value] for r in getattr(jobs, name)(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_paintings_per_style(spark):
    sf = os.path.join(data_root(), "sf0.01")
    _check(spark, sf, "approx_paintings_per_style", reports_sql.APPROX_PAINTINGS_PER_STYLE_EXACT_SQL, "Style", "paintings_estimate")


def test_artists_per_institution(spark):
    sf = os.path.join(data_root(), "sf0.01")
    _check(spark, sf, "approx_artists_per_institution", reports_sql.APPROX_ARTISTS_PER_INSTITUTION_EXACT_SQL, "Institution", "artists_estimate")
