"""Repeated lines and passages, similar documents and near-equal vectors on small rows, by brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from easel.llm.components import connected
from easel.llm.line_runs import delete_repeated_lines
from easel.llm.repeated_bytes import cut_repeated_passages
from easel.llm.similar_documents import joining_links, link_documents, one_of_each
from easel.llm.vector_links import link_vectors

SCHEMA = "doc_id long, text string, id long, component string"


def made_up_texts() -> list[str | None]:
    """Texts made up for the test: copies, near copies, shared passages and odd ones."""
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 7)))
    base = [" ".join(word() for _ in range(n)) for n in (3, 8, 60, 200, 400)]
    near = [" ".join(w if draw.random() > 0.02 else word() for w in base[i].split()) for i in (2, 3, 4, 4, 4)]
    passage = " ".join(word() for _ in range(30))
    shared = [f"{word()} {word()}\n{passage}\n{word()}" for _ in range(4)]
    return [*base, *near, *base, *shared, None, "", " \n", "ab" * 300, "ab" * 300, "one", "ONE", "é" * 60, "xé" * 60]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 7, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def groups(ids, pairs):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def components_by_brute_force(texts):
    """(set size, component) for each text."""
    sets = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    component = groups(sets, linked)
    return {i: (len(s), component[i]) for i, s in sets.items()}


def test_similar_documents(docs):
    rows = link_documents(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components_by_brute_force(made_up_texts())


def test_large_group_of_copies_close_to_the_threshold(spark):
    # Made up for the test: most copies share about three quarters of their shingles with the first text.
    draw = random.Random(8)
    first = [f"w{draw.randrange(10**6)}" for _ in range(150)]
    texts = [" ".join(first)]
    for k in range(300):
        copy = list(first)
        for at in draw.sample(range(150), 3 + k % 5):
            copy[at] = f"w{draw.randrange(10**6)}"
        texts.append(" ".join(copy))
    draw.shuffle(texts)
    expected = components_by_brute_force(texts)
    assert 10 < len({c for _, c in expected.values()}) < 290
    rows = link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected


def test_links_that_join_components():
    sets = [np.array(s, np.uint64) for s in ([1, 2, 3, 4], [1, 2, 3, 4, 5], [1, 2, 3, 4, 6], [7, 8, 9], [1, 7, 8, 9])]
    a, b = np.array([(a, b) for a in range(5) for b in range(a)]).T
    component = np.arange(5)
    links = joining_links(sets, component, [(a, b, np.ones(len(a)))], 75)
    assert sorted(links) == [(1, 0), (2, 0), (4, 3)]
    assert component[0] == component[1] == component[2] != component[3] == component[4]


def test_one_of_each_group_stays(spark):
    text = "one two three four five six seven"
    rows = [(1, text, 0), (2, text.upper(), 0), (2, "a text of its own with this id", 0), (3, None, 0), (4, "", 0), (None, text, 0), (1, text, 0)]
    # Columns of other meaning may have the names of those used inside.
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string, version int")).collect()
    assert sorted(map(tuple, kept), key=repr) == sorted((r for r in rows if r != (2, text.upper(), 0)), key=repr)


def test_repeated_passages(docs):
    texts = [(t or "").encode() for t in made_up_texts()]
    seen, expected = {}, {}
    for i, raw in enumerate(texts):
        gone = set()
        for k in range(len(raw) - 49):
            if seen.setdefault(raw[k : k + 50], i) < i:
                gone.update(range(k, k + 50))
        expected[i] = (len(gone), sum(k - 1 not in gone for k in gone), bytes(c for k, c in enumerate(raw) if k not in gone))
    rows = cut_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == expected


def test_later_copies_of_line_runs_go(spark):
    # Made up for the test.
    run = "\n".join(f"line {i} of a passage" for i in range(12))
    rows = [(2, f"own\n{run}\n\nend"), (1, f"{run}\nfirst"), (3, "short\nline 1 of a passage"), (4, None), (5, run), (5, run)]
    out = delete_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = sorted((r.doc_id, r.text) for r in out if r.text is not None)
    assert texts == [(1, f"{run}\nfirst"), (2, "own\n\nend"), (3, "short\nline 1 of a passage"), (5, ""), (5, "")]


def test_near_equal_vectors(spark):
    draw = np.random.default_rng(2)
    base = draw.standard_normal((6, 16))
    vectors = np.concatenate([base, base[:3], base[:4] + 0.05 * draw.standard_normal((4, 16))]).tolist()
    rows = [(i, i % 6 % 2 if i < 9 else (i - 9) % 2, v) for i, v in enumerate(vectors)]
    odd = [(50, 1, None), (51, 1, [0.0] * 16), (52, None, vectors[0]), (53, 0, [float("nan")] * 16), (54, 0, [None, 1.0])]
    links = []
    for (a, la, x), (b, lb, y) in combinations(rows, 2):
        if la == lb and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
            links.append((a, b))
    expected = groups([r[0] for r in rows + odd], links)
    out = link_vectors(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in out} == {i: (sum(i in p for p in links), c) for i, c in expected.items()}


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101)]
    rows = connected(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for job in (link_documents, cut_repeated_passages, delete_repeated_lines):
        assert job(none).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<double>")).count() == 0
