"""Finds the documents that answer each item of a query set best.

Items are searched in blocks against all documents. A task takes a few thousand
documents at a time and, for each item, reduces them to their counts of the
item's terms. Sorted with the rarest term first, such rows form a tree: rows that
share their first terms lie together. The search goes down that tree depth first
and leaves out every branch whose highest counts and shortest lengths cannot
reach the rows found before.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.llm.tables import read_table, saved

# Bytes of terms, with A-Z in lower case; all others part terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Items searched in one pass over the documents hold at most this much text, so that tasks can hold their terms.
BLOCK_CHARS = 16_000_000
# Documents, and about how many of their terms, that are searched together.
DOCUMENTS = 4096
TERMS = 4_000_000
# Branches with at most so many documents are scored instead of split.
LEAF = 64
# Stands for a missing doc_id: such documents come last among equal scores.
NO_ID = np.iinfo(np.int64).max


class Terms(NamedTuple):
    """Terms of all items with their weights, and the terms of each item, heaviest first."""

    number: dict[bytes, int]
    weight: np.ndarray
    items: list[np.ndarray]
    documents: int
    length: int


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of letters, digits and characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Distinct items (item_id, text) in blocks of bounded size."""
    block, chars = [], 0
    for row in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        chars += len(row.text or "")
        if chars > BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _term_counts(docs: DataFrame, wanted: set[bytes]) -> dict[bytes, tuple[int, int]]:
    """In how many documents each wanted term is; under b"" the documents with terms, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents, length = Counter(), 0, 0
        for batch in batches:
            for text in batch.column(0):
                here = terms(text.as_py())
                documents += bool(here)
                length += len(here)
                found.update(wanted.intersection(here))
        rows = [(b"", documents, length), *[(term, n, 0) for term, n in found.items()]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary(), pa.int64(), pa.int64()])], ["term", "n", "length"])

    counts = docs.select("text").mapInArrow(count, "term binary, n long, length long")
    total = counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("length").alias("length"))
    return {bytes(r.term): (r.n, r.length) for r in total.collect()}  # one row per term of the block


def _weigh(block: list[tuple], docs: DataFrame) -> Terms:
    texts = [list(dict.fromkeys(terms(text))) for _, text in block]
    counts = _term_counts(docs, {t for item in texts for t in item})
    documents, length = counts.pop(b"", (0, 0))
    number = {term: i for i, term in enumerate(sorted(counts))}
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts[t][0] + 1))) for t in number], np.int64)
    items = []
    for item in texts:
        own = np.array([number[t] for t in item if t in number], np.int64)
        items.append(own[np.argsort(-weight[own], kind="stable")])
    return Terms(number, weight, items, documents, length)


def _points(weight: np.ndarray, counts: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Scores of rows of term counts; higher counts and lower m never lower a score."""
    tf = counts.astype(np.int64)
    return (weight * ((1_000_000_000 * tf) // (1000 * tf + 20 * m[..., None]))).sum(axis=-1)


class Best:
    """The highest-scoring documents of one item so far."""

    def __init__(self, most: int):
        self.most = most
        self.scores = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        first = np.lexsort((ids, -scores))[: self.most]
        self.scores, self.ids = scores[first], ids[first]

    def beyond(self, score: int, first_id: int) -> bool:
        """Whether no document with at most this score, and no smaller id, can still enter."""
        return len(self.ids) == self.most and (score, -first_id) < (self.scores[-1], -self.ids[-1])


def _search(counts: np.ndarray, m: np.ndarray, ids: np.ndarray, weight: np.ndarray, best: Best) -> None:
    """Adds the best rows of counts (documents by terms, the rarest term first) to best."""
    # Rows that hold the same first terms become neighbours: each branch of the tree is a range of rows.
    order = np.lexsort((counts > 0).T[::-1])[::-1]
    counts, m, ids = counts[order], m[order], ids[order]
    branches = [(0, len(ids), 0)]
    while branches:
        start, end, depth = branches.pop()
        here = counts[start:end]
        most = here.max(axis=0)
        if best.beyond(int(_points(weight, most, m[start:end].min())), int(ids[start:end].min())):
            continue
        if end - start <= LEAF or depth == counts.shape[1]:
            best.add(_points(weight, here, m[start:end]), ids[start:end])
            continue
        split = start + int(np.count_nonzero(here[:, depth]))
        # The branch with the term is searched first: its documents tend to score higher.
        branches += [(a, b, depth + 1) for a, b in [(split, end), (start, split)] if a < b]


def _search_all(texts: list[str | None], ids: np.ndarray, known: Terms, best: list[Best]) -> None:
    """Searches some documents for every item."""
    lengths, found = [], []
    for text in texts:
        here = terms(text)
        lengths.append(len(here))
        found.append(np.array([n for n in map(known.number.get, here) if n is not None], np.int64))
    size = len(known.number)
    keys = np.concatenate(found) + np.repeat(np.arange(len(texts)), [len(f) for f in found]) * size
    keys, times = np.unique(keys, return_counts=True)
    row, term = np.divmod(keys, size)
    by_term = np.argsort(term, kind="stable")
    row, times = row[by_term], times[by_term]
    starts = np.searchsorted(term[by_term], np.arange(size + 1))
    m = np.array([100 - 50 + (50 * n * known.documents) // known.length for n in lengths], np.int64)
    for own, item_best in zip(known.items, best, strict=True):
        counts = np.zeros((len(texts), len(own)), np.int32)
        for column, t in enumerate(own):
            counts[row[starts[t] : starts[t + 1]], column] = times[starts[t] : starts[t + 1]]
        some = np.flatnonzero(counts.any(axis=1))
        if len(some):
            _search(counts[some], m[some], ids[some], known.weight[own], item_best)


def _best_of_tasks(docs: DataFrame, known: Terms, most: int) -> DataFrame:
    """(item, doc_id, score): for each item the best documents of every task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in known.items]
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            # UTF-8 bytes bound the number of terms before texts are cut into them.
            sizes = np.cumsum(pa.compute.binary_length(batch.column(1)).fill_null(0).to_numpy(zero_copy_only=False)) // (4 * TERMS)
            cuts = np.unique(np.concatenate([np.arange(0, len(ids), DOCUMENTS), np.flatnonzero(np.diff(sizes)) + 1, [len(ids)]]))
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                _search_all(batch.column(1).slice(start, end - start).to_pylist(), ids[start:end], known, best)
        for item, found in enumerate(best):
            some = found.scores > 0
            ids = pa.array(found.ids[some], mask=found.ids[some] == NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(some.sum(), item, np.int32)), ids, pa.array(found.scores[some])], ["item", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """The `most` best documents of docs (doc_id, text) for each item (item_id, text): (item_id, rank, doc_id, score).

    A document scores for each different term of the item by how rare the term is
    and how often the document has it, less so in long documents. Scores are whole
    numbers, the same on every machine; equal ones rank by ascending doc_id, null
    last. Documents without a term of the item are not returned, nor are items
    without terms. Rows of docs that repeat are ranked each; rows of items that
    repeat count once, and an item_id with different texts gets a ranking for
    each. A null text has no terms; other columns are ignored.
    """
    empty = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    results = empty
    for block in _blocks(items):
        known = _weigh(block, docs)
        if not known.number:
            continue
        found = saved(_best_of_tasks(docs, known, most), "search-results")
        ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))))
        names = F.array(*[F.lit(item_id).cast("long") for item_id, _ in block])
        results = results.unionByName(ranked.where(F.col("rank") <= most).select(F.get(names, "item").alias("item_id"), "rank", "doc_id", "score"))
    return results


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that come closest to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
