"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import re
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from easel.functions import concat_distinct_names, first_year, name_key, whole_number
from easel.operators.identity import assign_ids, assign_positions
from easel.sources.csv import parse_fields

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.sampled_from(list("aAéÉüÜñ ,\"'.0123456789-cΣήЖ\r")), max_size=30)


def py_key(s):
    if s is None:
        return None
    out = []
    for ch in s.lower():
        parts = unicodedata.normalize("NFD", ch)
        latin = 0xC0 <= ord(ch) < 0x250 or 0x1E00 <= ord(ch) < 0x1F00
        if latin and len(parts) > 1 and parts[0].isascii() and all(unicodedata.combining(c) for c in parts[1:]):
            out.append(parts[0])
        else:
            out.append(ch)
    return "".join(out)


def py_whole(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]+)(\.0)?", s.strip(" "))
    return int(m.group(1)) if m and int(m.group(1)) < 2**31 else None


def py_year(s):
    if s is None:
        return None
    m = re.search(r"[0-9]{4}", s)
    return int(m.group(0)) if m else None


def py_fields(line):
    """Split on commas outside quotes; a quote opens a run that ends at the next quote."""
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
            f = f[1:-1].replace('""', '"')
        out.append(f)
    return out


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))


@SETTINGS
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_scalar_rules(spark, values):
    df = _one_col(spark, values).select(
        "v", name_key("v").alias("k"), whole_number("v").alias("w"), first_year("v").alias("y")
    )
    for r in df.collect():
        assert r["k"] == py_key(r["v"])
        assert r["w"] == py_whole(r["v"])
        assert r["y"] == py_year(r["v"])


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_csv_fields(spark, lines):
    rows = _one_col(spark, lines).select("v", parse_fields("v").alias("f")).collect()
    for r in rows:
        assert list(r["f"]) == py_fields(r["v"])


def test_known_values(spark):
    df = _one_col(spark, ["c. 1590", "1590-1600", "12345", "n.d.", "0000", " 1890", "1900.0", "1900.00", ""])
    got = [(r[0], r[1]) for r in df.select(first_year("v"), whole_number("v")).collect()]
    assert got == [(1590, None), (1590, None), (1234, 12345), (None, None), (0, 0), (1890, 1890), (1900, 1900), (1900, None), (None, None)]


def test_positions_do_not_depend_on_partitioning(spark):
    keys = [(k * 7919 % 10007,) for k in range(3000)]  # made-up line numbers with gaps
    df = spark.createDataFrame(keys, "line_no long")
    want = {k: i + 1 for i, k in enumerate(sorted(k for (k,) in keys))}
    for buckets, parts in [(1, 1), (7, 7), (13, 3)]:
        got = assign_positions(df.repartition(parts), "line_no", "pos", buckets=buckets).collect()
        assert {r["line_no"]: r["pos"] for r in got} == want


@pytest.mark.parametrize(
    "numbers,in_place",
    [
        (range(2, 9002), True), ([k for k in range(-5000, 20000) if k % 7], True), ([None, 1, 2], False), ([1, 2, 2, 3], False),
    ],
)
def test_close_numbers_get_positions_without_moving_rows(spark, numbers, in_place):
    df = spark.createDataFrame([(k, "text") for k in numbers], "line_no long, v string").repartition(5)
    got = assign_positions(df, "line_no", "pos", start=10)
    order = sorted(numbers, key=lambda k: (k is not None, k or 0))
    assert [(r["line_no"], r["pos"]) for r in got.orderBy("pos").collect()] == [(k, i + 11) for i, k in enumerate(order)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert ("row_number" not in plan) == in_place


def test_ids_are_unique_and_continue(spark):
    df = spark.createDataFrame([(f"name {i}",) for i in range(500)] + [(None,)], "k string")
    ids = [r["id"] for r in assign_ids(df, "k", "id", start=100, buckets=5).collect()]
    assert sorted(ids) == list(range(101, 602))


def test_concat_distinct_names(spark):
    rows = [(1, "b"), (1, "B"), (1, "a"), (1, None), (1, ""), (2, None)]
    df = spark.createDataFrame(rows, "g int, v string")
    got = dict(df.groupBy("g").agg(concat_distinct_names("v").alias("l")).collect())
    assert got == {1: ", a, B", 2: None}


def test_name_lists_of_any_length(spark):
    rows = [(1, "É")] + [(2, v) for v in ["e", "É", "E", "d", "D", "c"]] + [(3, ""), (4, "x"), (4, "X")]
    df = spark.createDataFrame(rows, "g int, v string")
    lists = df.groupBy("g").agg(concat_distinct_names("v").alias("l"))
    assert dict(lists.collect()) == {1: "É", 2: "c, D, E", 3: "", 4: "X"}
    # Sorted once, not once more for every name.
    assert lists._jdf.queryExecution().optimizedPlan().toString().count("sort_array(") == 1


@pytest.mark.parametrize("line,count", [('a,"b,c",d', 3), ('"x""y",z', 2), ("", 1), (",,", 3), ('"open,never', 1)])
def test_field_counts(spark, line, count):
    assert _one_col(spark, [line]).select(F.size(parse_fields("v"))).first()[0] == count


def test_list_helpers(spark):
    from easel.functions import list_item, list_length, list_position, list_tail

    df = _one_col(spark, ["A, B,C", "", None, "solo"])
    got = df.select(list_item("v", 2), list_item("v", 9), list_length("v"), list_position(F.lit("C"), "v"), list_tail("v")).collect()
    assert [tuple(r) for r in got] == [
        (" B", "C", 3, 3, "B,C"),
        ("", "", 1, 0, ""),
        (None, None, None, None, None),
        ("solo", "solo", 1, 0, ""),
    ]
    # Positions compare by name key.
    assert _one_col(spark, ["Ana,ÉMILE"]).select(list_position(F.lit("emile"), "v")).first()[0] == 2


def test_append_rows_pads_missing_columns(spark):
    import tempfile

    from easel.operators.storage import Warehouse

    wh = Warehouse(spark, tempfile.mkdtemp(prefix="easel-append-"))
    wh.reset()
    wh.append_rows("Styles", [{"styleId": 1, "styleName": "Made-up Style"}], 0)
    wh.commit(0, build="test")
    row = wh.read("Styles").first()
    assert (row["styleId"], row["styleName"], row["firstDate"], row["batch"]) == (1, "Made-up Style", None, 0)


def test_line_breaks_are_not_whitespace(spark):
    # Java's $ also matches before a final line break; the rules must not.
    df = _one_col(spark, ["0\r", "1890\n", "1890.0\r"])
    assert [r[0] for r in df.select(whole_number("v")).collect()] == [None, None, None]
