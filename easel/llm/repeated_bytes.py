"""Cuts passages out of documents that an earlier document holds byte for byte.

A passage counts from a threshold number of bytes on, so suffixes need ordering
only that deep. Three passes do it, most significant digit first, and each keeps
only what is still tied with another document:

1. Of all windows of threshold length, neighbours that share their least 16-byte
   piece form a run, and that piece is the run's digit. Equal windows have the
   same least piece, so windows of runs whose digit no other document has are
   unique. Runs equal as a whole consist of equal windows.
2. Runs that differ though their digits are equal are taken apart. The next digit
   of a window is its least piece with as many bytes more, before or after it, as
   every window has on one of the two sides.
3. What is still tied, at the ends of repeated passages, is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.blocks import runs
from easel.llm.shingles import BASE, BYTE, mix
from easel.llm.tables import read_table, saved

LEAST_BYTES = 50
# Bytes of the first digit.
PIECE = 16
# Text that travels together; a name is sent once for each such block.
BLOCK_BYTES = 4 << 20
# Windows hashed at once.
SEGMENT = 1 << 19
U = np.uint64
BLOCK = "block long, ids binary, lengths binary, data binary"
NAMES = "bucket long, block long, digits binary, names binary, docs binary"
REPLIES = "block long, names binary, docs binary"


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers whole documents into compressed blocks, in order of their ids."""
    task, number = TaskContext.get().partitionId(), 0
    held: list[tuple[int, bytes]] = []
    size = 0

    def block() -> pa.RecordBatch:
        held.sort(key=lambda x: x[0])
        data = pa.compress(b"".join(x[1] for x in held), "zstd", asbytes=True)
        ids, lengths = np.array([x[0] for x in held]), np.array([len(x[1]) for x in held])
        return pa.RecordBatch.from_pydict({"block": [(task << 32) + number], "ids": [ids.tobytes()], "lengths": [lengths.tobytes()], "data": [data]})

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            raw = (text.as_py() or "").encode("utf-8", "surrogatepass")
            held.append((doc_id.as_py(), raw))
            size += len(raw)
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


class Block:
    """The documents of one block, laid end to end."""

    def __init__(self, ids: bytes, lengths: bytes, data: bytes, least_bytes: int):
        self.ids, self.lengths = np.frombuffer(ids, np.int64), np.frombuffer(lengths, np.int64)
        self.ends = np.cumsum(self.lengths)
        self.starts = self.ends - self.lengths
        size = int(self.ends[-1])
        self.data = np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True) if size else b"", np.uint8)
        self.least = least_bytes

    def doc_at(self, places: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.ends, places, side="right")]

    def segments(self) -> Iterator[Segment]:
        """The text in stretches that hold SEGMENT windows each."""
        for at in range(0, len(self.data) - self.least + 1, SEGMENT):
            yield Segment(self.data[at : at + SEGMENT + self.least - 1], at, self.least)

    def scan(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, Segment]]:
        """Runs of windows: their first and last window, digit and name, and the hashed text."""
        whole = self.lengths >= self.least
        step = np.zeros(len(self.data) + 1, np.int8)
        step[self.starts[whole]] += 1
        step[self.ends[whole] - self.least + 1] -= 1
        within = np.cumsum(step, dtype=np.int8).astype(bool)
        for text in self.segments():
            least, width = text.pieces, 1
            while 2 * width <= text.wide:
                least, width = np.minimum(least[:-width], least[width:]), 2 * width
            if width < text.wide:
                least = np.minimum(least[: width - text.wide], least[text.wide - width :])
            valid = within[text.at : text.at + len(least)]
            new = valid.copy()
            new[1:] &= ~valid[:-1] | (least[1:] != least[:-1])
            last = valid.copy()
            last[:-1] &= ~valid[1:] | (least[1:] != least[:-1])
            first, last = np.flatnonzero(new), np.flatnonzero(last)
            if len(first):
                yield first + text.at, last + text.at, least[first], text.hashes(first, last - first + self.least), text


class Segment:
    """Running polynomial sums over a stretch of bytes, which give the hash of any part of it."""

    up = down = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray, at: int, least_bytes: int):
        if len(Segment.up) < len(data):
            size = SEGMENT + max(least_bytes, 1024)
            up, down = np.full(size, BASE, np.uint64), np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
            up[0] = down[0] = 1
            Segment.up, Segment.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        self.at, self.sums = at, np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE[data] * Segment.up[: len(data)], out=self.sums[1:])
        # All pieces, and how many of them a window has.
        self.pieces = self.hashes(np.arange(len(data) - PIECE + 1), PIECE)
        self.wide = least_bytes - PIECE + 1

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[starts + lengths] - self.sums[starts]) * Segment.down[starts] + np.asarray(lengths).astype(np.uint64))


    def next_digits(self, starts: np.ndarray) -> np.ndarray:
        """The second digit of windows: the longer of the two stretches beside their least piece."""
        windows = np.lib.stride_tricks.sliding_window_view(self.pieces, self.wide)
        half = self.wide // 2
        digits = np.zeros(len(starts), np.uint64)
        for at in range(0, len(starts), 20_000):
            own = starts[at : at + 20_000]
            before = windows[own].argmin(axis=1)
            back = np.where(before >= half, half, 0)
            digits[at : at + 20_000] = self.hashes(own + before - back, PIECE + half) + (back > 0).astype(np.uint64)
        return digits


def _expanded(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from each first to its last."""
    sizes = last - first + 1
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _named(block: int, buckets: int, digits: np.ndarray | None, names: np.ndarray, docs: np.ndarray) -> Iterator[dict]:
    """Each name once, with the first document of the block that has it, dealt out by digit.

    Without digits each name is its own.
    docs come in rising order. The sign tells whether a later document has the name, too.
    """
    order = np.argsort(names, kind="stable")
    names, docs = names[order], docs[order]
    first = np.flatnonzero(np.r_[True, names[1:] != names[:-1]]) if len(names) else order
    ends = np.r_[first[1:], len(names)] - 1 if len(names) else order
    again = docs[ends] != docs[first]
    names, docs = names[first], docs[first]
    digits = None if digits is None else digits[order][first]
    bucket = (((names if digits is None else digits) >> U(32)) * U(buckets)) >> U(32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        own = order[cuts[b] : cuts[b + 1]]
        marked = docs[own] * 2 + again[own]
        sent = None if digits is None else digits[own].tobytes()
        yield {"bucket": b, "block": block, "digits": sent, "names": names[own].tobytes(), "docs": marked.tobytes()}


def _batches(rows: Iterator[dict], names: list[str], at_once: int = 64) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.int64() if name in ("bucket", "block") else pa.binary()) for name in names])
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _ties(batches: Iterator[pa.RecordBatch], all_holders: bool = False) -> Iterator[pa.RecordBatch]:
    """Tells each block which of its names another document has, and the first document that has each.

    The sign of a reply tells whether other names have the same digit. Unless all
    holders are told, the first one gets no reply if there are no other names.
    """

    def replies() -> Iterator[dict]:
        for rows in runs(batches, "bucket"):
            join = lambda column: [np.frombuffer(x, np.int64) for x in rows.column(column).to_pylist()]
            parts = join("names")
            names, docs = np.concatenate(parts), np.concatenate(join("docs"))
            digits = names if rows.column("digits").null_count else np.concatenate(join("digits"))
            docs, again = docs >> 1, (docs & 1).astype(bool)
            order = np.argsort(digits, kind="stable")
            cuts = np.flatnonzero(np.r_[True, digits[order][1:] != digits[order][:-1]])
            sizes = np.diff(np.r_[cuts, len(order)])
            low, high = np.minimum.reduceat(docs[order], cuts), np.maximum.reduceat(docs[order], cuts)
            several = np.minimum.reduceat(names[order], cuts) != np.maximum.reduceat(names[order], cuts)
            tied = (low != high) | np.logical_or.reduceat(again[order], cuts)
            is_tied, has_others = np.zeros(len(order), bool), np.zeros(len(order), bool)
            is_tied[order], has_others[order] = np.repeat(tied, sizes), np.repeat(several, sizes)
            rest = np.flatnonzero(is_tied)
            if not len(rest):
                continue
            order = rest[np.argsort(names[rest], kind="stable")]
            cuts = np.flatnonzero(np.r_[True, names[order][1:] != names[order][:-1]])
            first = np.zeros(len(names), np.int64)
            first[order] = np.repeat(np.minimum.reduceat(docs[order], cuts), np.diff(np.r_[cuts, len(order)]))
            useful = is_tied & (all_holders | has_others | again | (first < docs))
            at = 0
            for block, part in zip(rows.column("block").to_pylist(), parts, strict=True):
                own = np.flatnonzero(useful[at : at + len(part)]) + at
                at += len(part)
                if len(own):
                    yield {"block": block, "names": names[own].tobytes(), "docs": (first[own] * 2 + has_others[own]).tobytes()}

    yield from _batches(replies(), ["block", "names", "docs"])


def _answered(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All replies to a block, by name."""
    names, docs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for name, doc in zip(rows.column("names").to_pylist(), rows.column("docs").to_pylist(), strict=True):
        if name is not None:
            names.append(np.frombuffer(name, np.int64))
            docs.append(np.frombuffer(doc, np.int64))
    names, docs = np.concatenate(names).view(np.uint64), np.concatenate(docs)
    order = np.argsort(names)
    return names[order], docs[order]


def _looked_up(known: np.ndarray, values: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which names have a reply, and the replies of those."""
    if not len(known):
        return np.zeros(0, np.int64), values
    at = np.minimum(np.searchsorted(known, names), len(known) - 1)
    found = np.flatnonzero(known[at] == names)
    return found, values[at[found]]


def _union(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges joined where they touch."""
    if not len(first):
        return first, end
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
    return first[new], end[np.r_[new[1:], len(first)] - 1]


def cut_repeated_passages(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of docs.

    Every byte goes that lies in a string of least_bytes bytes that also starts
    in a document with a smaller doc_id. kept holds the rest of the text in
    UTF-8, as bytes, since a cut may part a character. A null text counts as
    empty. Rows that share a doc_id do not cut each other. A row without doc_id
    is neither cut nor compared.
    """
    if least_bytes < PIECE:
        raise ValueError(f"least_bytes must be {PIECE} at least")
    with_id = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    blocks = saved(with_id.mapInArrow(_packed, BLOCK), "text-blocks")
    # As many buckets as blocks: neither grows with the corpus.
    buckets = max(64, blocks.count())

    def name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for row in batch.to_pylist():
                    block = Block(row["ids"], row["lengths"], row["data"], least_bytes)
                    found = [(digit, name, block.doc_at(first)) for first, _, digit, name, _ in block.scan()]
                    if found:
                        yield from _named(row["block"], buckets, *(np.concatenate(x) for x in zip(*found, strict=True)))

        yield from _batches(rows(), ["bucket", "block", "digits", "names", "docs"])

    def ties(named: DataFrame, all_holders: bool = False) -> DataFrame:
        return named.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(lambda rows: _ties(rows, all_holders), REPLIES)

    def with_replies(rows: DataFrame, replies: DataFrame) -> DataFrame:
        """The row of each block, followed by its replies."""
        return rows.unionByName(replies, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("data").isNull())

    def part_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Ranges of runs that an earlier document has as a whole; runs to take apart, and their next digits."""

        def rows() -> Iterator[dict]:
            for own in runs(batches, "block"):
                row = own.slice(0, 1).to_pylist()[0]
                known, docs_of = _answered(own)
                if not len(known):
                    continue
                block = Block(row["ids"], row["lengths"], row["data"], least_bytes)
                ranges, parted, digits = [], [], []
                for first, last, _, name, text in block.scan():
                    found, reply = _looked_up(known, docs_of, name)
                    doc = block.doc_at(first[found])
                    gone = found[(reply >> 1) < doc]
                    ranges.append(_union(first[gone], last[gone] + least_bytes))
                    apart = found[((reply >> 1) == doc) & (reply & 1 == 1)]
                    parted.append((first[apart], last[apart]))
                    starts = _expanded(first[apart], last[apart])
                    digit, holder = text.next_digits(starts - text.at), block.doc_at(starts)
                    new = np.flatnonzero(np.r_[True, (digit[1:] != digit[:-1]) | (holder[1:] != holder[:-1])]) if len(digit) else starts
                    digits.append((digit[new], holder[new]))
                yield {
                    "block": row["block"],
                    "ranges": np.concatenate(_union(*(np.concatenate(x) for x in zip(*ranges, strict=True)))).astype(np.int64).tobytes(),
                    "parted": np.concatenate([np.concatenate(x) for x in zip(*parted, strict=True)]).astype(np.int64).tobytes(),
                    **{k: np.concatenate(x).tobytes() for k, x in zip(("windows", "holders"), zip(*digits, strict=True), strict=True)},
                }

        yield from _batches(rows(), ["block", "ranges", "parted", "windows", "holders"], 1)

    def part_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows of parted runs whose next digit another document has, too."""

        def rows() -> Iterator[dict]:
            for own in runs(batches, "block"):
                row = own.slice(0, 1).to_pylist()[0]
                known, docs_of = _answered(own)
                if not len(known):
                    continue
                block = Block(row["ids"], row["lengths"], row["data"], least_bytes)
                parted = next(x for x in own.column("parted").to_pylist() if x is not None)
                first, last = np.frombuffer(parted, np.int64).reshape(2, -1)
                found = []
                for text in block.segments():
                    inside = slice(*np.searchsorted(first, [text.at, text.at + SEGMENT]))
                    starts = _expanded(first[inside], last[inside])
                    starts = starts[_looked_up(known, docs_of, text.next_digits(starts - text.at))[0]]
                    found.append((starts, text.hashes(starts - text.at, least_bytes)))
                starts, names = (np.concatenate(x) for x in zip(*found, strict=True))
                yield {"block": row["block"], "starts": starts.tobytes(), "windows": names.tobytes(), "holders": block.doc_at(starts).tobytes()}

        yield from _batches(rows(), ["block", "starts", "windows", "holders"], 1)

    def name_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield from _named(row["block"], buckets, None, np.frombuffer(row["windows"], np.uint64), np.frombuffer(row["holders"], np.int64))

        yield from _batches(rows(), ["bucket", "block", "digits", "names", "docs"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in runs(batches, "block"):
            row = own.slice(0, 1).to_pylist()[0]
            block = Block(row["ids"], row["lengths"], row["data"], least_bytes)
            gone = np.zeros(len(block.data) + 1, np.int32)
            for more in own.slice(1).select(["ranges", "starts", "windows"]).to_pylist():
                if more["ranges"] is not None:
                    first, end = np.frombuffer(more["ranges"], np.int64).reshape(2, -1)
                    np.add.at(gone, first, 1)
                    np.add.at(gone, end, -1)
                if more["starts"] is not None:
                    starts = np.frombuffer(more["starts"], np.int64)
                    found, reply = _looked_up(*_answered(own), np.frombuffer(more["windows"], np.uint64))
                    starts = starts[found][(reply >> 1) < block.doc_at(starts[found])]
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + least_bytes, -1)
            removed = np.cumsum(gone[:-1]) > 0
            kept, counts, spans = [], [], []
            for start, end in zip(block.starts.tolist(), block.ends.tolist(), strict=True):
                out = removed[start:end]
                kept.append(block.data[start:end][~out].tobytes())
                counts.append(int(out.sum()))
                spans.append(int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()))
            columns = [pa.array(block.ids), pa.array(block.lengths), pa.array(counts, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    replies = saved(ties(blocks.mapInArrow(name_runs, NAMES)), "run-replies")
    parted = with_replies(blocks, replies).mapInArrow(part_runs, "block long, ranges binary, parted binary, windows binary, holders binary")
    parted = saved(parted, "parted-runs")
    replies = saved(ties(parted.select("block", "windows", "holders").mapInArrow(name_windows, NAMES), all_holders=True), "digit-replies")
    marks = parted.select("block", "parted").unionByName(replies, allowMissingColumns=True)
    windows = saved(with_replies(blocks, marks).mapInArrow(part_windows, "block long, starts binary, windows binary, holders binary"), "windows")
    replies = saved(ties(windows.select("block", "windows", "holders").mapInArrow(name_windows, NAMES)), "window-replies")
    marks = parted.select("block", "ranges").unionByName(windows.drop("holders"), allowMissingColumns=True).unionByName(replies, allowMissingColumns=True)
    result = with_replies(blocks, marks).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    others = docs.where("doc_id IS NULL").select(F.lit(None).cast("long").alias("doc_id"), text.alias("kept"))
    none = F.lit(0).cast("long")
    others = others.select("doc_id", F.octet_length("kept").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), "kept")
    return result.unionByName(others)


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is cut from each document, with a digest of what is left."""
    cut = cut_repeated_passages(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
