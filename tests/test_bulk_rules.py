"""Bulk-build rules on small made-up inputs, one case per rule."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from builders import write_inputs
from easel.operators.storage import Warehouse
from easel.plans import marts
from easel.plans.art import FACT_COLUMNS, build_warehouse, read_sources
from easel.plans.jobs import artist_institutions_bridge_trimmed, painting_styles_bridge_trimmed


@pytest.fixture(scope="module")
def built(spark):
    long_name = "Ab" * 150  # a made-up 300-character name
    painters = [
        {"artistName": "Émile Varo", "movement": "Kinetic art", "birthYear": "", "paintingSchool": "Alpha School,Beta Academy"},
        {"artistName": "emile varo", "movement": "Other", "birthYear": "1950"},
        {"artistName": "Dora Lin", "movement": "Cubo", "birthYear": "1900.0", "paintingSchool": "Alpha School,Gamma Hall, p.120"},
        {"artistName": "Zero Year", "movement": "", "birthYear": "0", "paintingSchool": "Unknown Place"},
        {"artistName": "Spacey", "birthYear": " 1890", "paintingSchool": ""},
        {"artistName": "Circa", "birthYear": "c. 1890"},
        {"artistName": long_name, "movement": "Cubo", "birthYear": "unknown"},
    ]
    gallery = [
        {"artistName": "EMILE VARO", "style": "Abstract Art,Abstract Expressionism"},
        {"artistName": "Dora Lin", "style": "A, B"},
        {"artistName": "Dora Lin", "style": "A,A"},
        {"artistName": "Nobody Known", "style": "dada"},
        {"artistName": None, "style": None},
        {"artistName": "Dora Lin", "style": "Dada,Unknown,unknown workshop,Kinetic Art"},
        {"artistName": long_name, "style": "P,Q,R,S"},
    ]
    archive = [
        {"authorName": "Dora Lin", "style": "Kinetic Art", "dateYear": "c. 1590"},
        {"authorName": "Dora Lin", "style": "Kinetic Art", "dateYear": "1590-1600"},
        {"authorName": "Émile Varo", "style": "Zed", "dateYear": "0000"},
        {"authorName": "Émile Varo", "style": "Zed", "dateYear": "1900"},
        {"authorName": "Dora Lin", "style": "Zed", "dateYear": "n.d."},
        {"authorName": "Circa", "style": "T", "dateYear": "12345"},
    ]
    styles = [("Kinetic Art", "France"), ("Zed", ""), ("Zed", "Spain"), (" Abstract Art ", " Italy ")]
    movements = [("Kinetic art", "Germany")]
    institutions = [("Alpha School", "France"), ("Gamma Hall", "")]
    folder = write_inputs(spark, painters, gallery, archive, styles, movements, institutions)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="easel-wh-"))
    build_warehouse(spark, read_sources(spark, folder), wh)
    return folder, wh, long_name


def _names(df, col):
    return sorted(r[0] for r in df.select(col).collect())


def test_first_line_per_name_key_is_kept(built):
    _, wh, long_name = built
    artists = {r["artistName"]: r for r in wh.read("Artists").collect()}
    assert "Émile Varo" in artists and "emile varo" not in artists
    assert artists["Émile Varo"]["artistId"] == 1
    assert artists["Dora Lin"]["artistId"] == 3  # the removed line leaves a gap
    assert long_name in artists  # long names are kept whole


def test_integer_text(built):
    _, wh, long_name = built
    years = {r["artistName"]: r["birthYear"] for r in wh.read("Artists").collect()}
    assert years == {"Émile Varo": None, "Dora Lin": 1900, "Zero Year": 0, "Spacey": 1890, "Circa": None, long_name: None}


def test_style_dimension_rules(built):
    _, wh, _ = built
    names = _names(wh.read("Styles"), "styleName")
    assert "Abstract Art" in names and "Abstract Expressionism" in names
    assert "Dada" in names and "dada" not in names  # one style per key, binary-smallest spelling
    assert "Unknown" not in names and "unknown workshop" in names
    assert "S" not in names  # fourth items create nothing
    assert "B" in names  # created from a trimmed item


def test_bulk_links_do_not_trim(spark, built):
    folder, wh, _ = built
    links = wh.read("PaintingStyles").join(wh.read("Styles"), "styleId").select("paintingId", "styleName")
    got = {(r[0], r[1]) for r in links.collect()}
    assert (2, "A") in got and (2, "B") not in got  # 'A, B' links A only
    assert sorted(s for p, s in got if p == 3) == ["A"]  # 'A,A' links once
    assert sorted(s for p, s in got if p == 1) == ["Abstract Art", "Abstract Expressionism"]


def test_year_spans(built):
    _, wh, _ = built
    styles = {r["styleName"]: r for r in wh.read("Styles").collect()}
    assert styles["Kinetic Art"]["firstDate"] == 1590 and styles["Kinetic Art"]["lastDate"] == 1590
    assert styles["Zed"]["firstDate"] is None and styles["Zed"]["lastDate"] == 1900  # 0 becomes NULL
    assert styles["T"]["firstDate"] == 1234


def test_lookup_rules(built):
    _, wh, _ = built
    styles = {r["styleName"]: r["majorLocation"] for r in wh.read("Styles").collect()}
    assert styles["Zed"] == ""  # binary-smallest origin of a repeated name; '' kept
    assert styles["Abstract Art"] == "Italy"  # lookups are trimmed
    assert styles["Dada"] is None
    assert wh.read("Styles").count() == len(styles)


def test_institutions_skip_junk_and_keep_location(built):
    _, wh, _ = built
    inst = {r["institutionName"]: r["institutionLocation"] for r in wh.read("Institutions").collect()}
    assert "p.120" not in inst
    assert inst["Alpha School"] == "France" and inst["Gamma Hall"] == "" and inst["Beta Academy"] is None


def test_fact_fanout(built):
    _, wh, _ = built
    facts = wh.read("PaintData").select(*FACT_COLUMNS)
    per_painting = {r[0]: r[1] for r in facts.groupBy("PaintingID").count().collect()}
    # painting 1: artist with 2 institutions x 2 styles
    assert per_painting[1] == 4
    # painting 5: no artist, no style -> one row of NULL dimensions
    row = facts.where(F.col("PaintingID") == 5).collect()
    assert len(row) == 1 and row[0]["Artist"] is None and row[0]["Style"] is None
    assert facts.where(F.col("PaintingID") == 4).first()["Artist"] is None  # unmatched name


def test_name_clash_pairs_leave_movement_marts(built):
    _, wh, _ = built
    facts = wh.read("PaintData").select(*FACT_COLUMNS)
    pairs = {(r["Movement"], r["Style"]) for r in marts.styles_per_movement(facts).collect()}
    assert ("Kinetic art", "Kinetic Art") not in pairs
    grouped = {r["PaintingID"]: r for r in marts.grouped_paintings(facts).collect()}
    assert grouped[1]["Institutions"] == "Alpha School, Beta Academy"
    assert grouped[1]["InstitutionLocations"] == "France"


def test_grouped_lists_keep_blank_values(spark, built):
    _, wh, _ = built
    facts = wh.read("PaintData").select(*FACT_COLUMNS)
    grouped = {r["PaintingID"]: r for r in marts.grouped_paintings(facts).collect()}
    # Dora Lin: Alpha School (France) and Gamma Hall ('') -> ', France'
    assert grouped[2]["InstitutionLocations"] == ", France"
    assert grouped[5]["Styles"] is None
