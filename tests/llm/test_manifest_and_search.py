"""Documents manifest, ranked search and fingerprints against brute-force versions, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from easel.llm.document_fingerprints import fingerprint, fingerprints, lexicon, likeness
from easel.llm.manifest import manifest
from easel.llm.ranked_search import search, terms

# Besides the columns of documents, names that the operators use inside.
DOC = "doc_id long, text string, lang string, source string, n_chars long, tree string, node string, at long, fingerprint string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", None if text is None else len(text), "x", "y", 1, "z") for i, text, lang in rows], DOC)


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_finds_changed_copies(spark):
    rows = [(i, f"text {i} é", ["en", "de", None][i % 7 % 3]) for i in range(45)] + [(99, "alone", "fr"), (None, None, "en"), (7, "text 7 é", "en"), (7, "text 7 é", "en")]
    docs = _docs(spark, rows)
    # Two levels a block: the trees have several levels of blocks.
    changed = F.when(F.col("doc_id") % 5 == 0, F.lit("changed")).otherwise(F.col("text")).alias("text")
    received = docs.withColumn("received", F.struct("doc_id", "source", "lang", "n_chars", changed))
    got = manifest(received, depth=2).collect()
    by_lang = {}
    for i, text, lang in rows:
        by_lang.setdefault(lang or "", []).append(((i is not None, i or 0), _leaf((i, "s", lang, None if text is None else len(text), text))))
    leaves = {lang: [leaf for _, leaf in sorted(found)] for lang, found in by_lang.items()}
    subroots = {lang: _root(leaves[lang]) for lang in sorted(leaves)}
    assert len(got) == len(rows) and {r.root for r in got} == {_root(list(subroots.values()))}
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((leaf, subroots[lang]) for lang in leaves for leaf in leaves[lang])
    assert all(r.verified == (r.received_root == r.root) == (r.doc_id is None or r.doc_id % 5 != 0) for r in got)
    # A copy leads to the root of the tree that has it in the row's place.
    alone = next(r for r in got if r.doc_id == 99)
    assert alone.leaf == alone.subroot and alone.proof.startswith(subroots["en"])
    five = next(r for r in got if r.doc_id == 5)
    lang = next(lang or "" for i, _, lang in rows if i == 5)
    swapped = [_leaf((5, "s", lang or None, 8, "changed")) if leaf == five.leaf else leaf for leaf in leaves[lang]]
    assert five.received_root == _root([_root(swapped) if name == lang else node for name, node in subroots.items()])
    assert manifest(docs.limit(0)).count() == 0


def _ranking(docs, items, most):
    counts = [(i, Counter(terms(text))) for i, text, _ in docs]
    with_terms, length = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, text in set(items):
        scores = []
        for i, count in counts:
            m = 50 + 50 * sum(count.values()) * with_terms // length
            score = 0
            for term in set(terms(text)):
                df = sum(1 for _, c in counts if term in c)
                if df:
                    weight = math.floor(1000 * math.log((2 * with_terms + 2) / (2 * df + 1)))
                    score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 20 * m))
            scores.append((-score, i is None, i or 0, i))
        out += [(item, rank + 1, found[3], -found[0]) for rank, found in enumerate(sorted(scores)[:most]) if found[0] < 0]
    return sorted(out, key=str)


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(5)
    word = lambda: f"w{int(rng.paretovariate(0.6)) % 300}"
    docs = [(i, " ".join(word() for _ in range(rng.choice([3, 40, 400]))), "en") for i in range(600)]
    docs += [(1000 + i, docs[3][1], "en") for i in range(100)] + [(5, docs[5][1], "en"), (None, "W1 w2", "en"), (2000, None, "en"), (2001, "", "en"), (2002, "w7 " * 30_000, "en")]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(15)] + [(20, "w1, W2!"), (20, "w1, W2!"), (21, None), (22, "never-seen"), (None, docs[3][1])]
    got = search(_docs(spark, docs).repartition(3), spark.createDataFrame(items, "item_id long, text string"), most=20)
    assert sorted([(r.item_id, r.rank, r.doc_id, r.score) for r in got.collect()], key=str) == _ranking(docs, items, 20)
    assert search(_docs(spark, docs).limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search(_docs(spark, docs), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_fingerprints_are_alike_where_texts_are(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    docs = [(i, text(rng.choice([30, 200, 3000])), "en") for i in range(300)]
    # A third of all rows are copies of one text.
    docs += [(1000 + i, docs[0][1], "en") for i in range(150)] + [(3000, None, "en"), (3001, "", "en"), (3002, "!?", "en"), (3003, "one", "en")]
    df = _docs(spark, docs)
    got = {r.doc_id: r.fingerprint for r in fingerprints(df).collect()}
    assert len(got) == len(docs) and len({got[i] for i in [0, *range(1000, 1150)]}) == 1
    assert got[3000] == got[3001] != got[3002] and len(set(got.values())) == len({t or "" for _, t, _ in docs})
    words = lexicon(df)
    edited = [(i, t, t[: len(t) * 2 // 3] + docs[i + 1][1][: len(t) // 3], docs[i + 1][1]) for i, t, _ in docs[:299]]
    of = lambda c: fingerprint(F.col(c), words)
    pairs = spark.createDataFrame(edited, "doc_id long, text string, edited string, next string").select(
        likeness(of("text"), of("edited")).alias("edited"), likeness(of("text"), of("next")).alias("next")
    ).collect()
    assert sum(p.edited > p.next + 0.1 for p in pairs) > 0.9 * len(pairs) and all(0 <= p.next <= p.edited <= 1 or p.next < 0.3 for p in pairs)
    assert fingerprints(df.limit(0)).count() == 0
