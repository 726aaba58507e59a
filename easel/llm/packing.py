"""Packs documents into as few training sequences as possible, best fit first, up a tree."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.tables import read_table, saved
from easel.llm.word_bpe import library_encoder, vocabulary_path

CONTEXT = 4096
# Groups of open bins that meet in one task on the next level.
FAN_IN = 8
# The fullest bins beyond this number are final, so that no task holds the whole corpus.
MOST_OPEN = 50_000
# A piece within a bin: document, whether it has an id, piece, start, length, checksum.
PIECE = np.dtype([("doc_id", "<i8"), ("known", "<i8"), ("piece", "<i8"), ("start", "<i8"), ("length", "<i8"), ("crc", "<i8")])
BIN = "length int, pieces binary"


def best_fit(bins: list[tuple[int, bytes]], context: int) -> list[tuple[int, bytes]]:
    """Join bins into fuller ones, longest first, each into the open bin that it fills best."""
    # For each room, the open bins that have it; bit r of `rooms` is set where there is one.
    by_room: list[list[list[bytes]]] = [[] for _ in range(context + 1)]
    rooms = 0
    out = []
    for length, pieces in sorted(bins, reverse=True):
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            parts = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            parts.append(pieces)
        else:
            room, parts = context, [pieces]
        room -= length
        if room:
            by_room[room].append(parts)
            rooms |= 1 << room
        else:
            out.append((context, b"".join(parts)))
    out += [(context - room, b"".join(parts)) for room, own in enumerate(by_room) for parts in own]
    return out


def _packed(context: int, most_open: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins: list[tuple[int, bytes]] = []
        for batch in batches:
            bins += zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
            # Large tasks pack in turns, which bounds their memory.
            if len(bins) >= 4 * most_open:
                yield from fitted(bins)
                bins = []
        yield from fitted(bins)

    def fitted(bins: list[tuple[int, bytes]]) -> Iterator[pa.RecordBatch]:
        bins = sorted(best_fit(bins, context))
        for at in range(0, len(bins), 1000):
            some = bins[at : at + 1000]
            final = [length == context or at + i >= most_open for i, (length, _) in enumerate(some)]
            columns = [pa.array([b[0] for b in some], pa.int32()), pa.array([b[1] for b in some], pa.binary()), pa.array(final)]
            yield pa.RecordBatch.from_arrays(columns, ["length", "pieces", "final"])

    return pack


def cut_pieces(docs: DataFrame, path: str, end_id: int = 1, context: int = CONTEXT) -> DataFrame:
    """The documents' token ids, each ended by end_id, as bins of one piece each.

    Only a document longer than a sequence is cut. A null text counts as empty
    and still has its end; repeated rows are packed each.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(path)
        for batch in batches:
            lengths, pieces = [], []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids, doc = encoder.encode(text.as_py()) + end, doc_id.as_py()
                for number, at in enumerate(range(0, len(ids), 4 * context)):
                    part = ids[at : at + 4 * context]
                    lengths.append(len(part) // 4)
                    pieces.append(np.array([(doc or 0, doc is not None, number, at // 4, len(part) // 4, zlib.crc32(part))], PIECE).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int32()), pa.array(pieces, pa.binary())], ["length", "pieces"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, BIN)


def pack_documents(docs: DataFrame, path: str, end_id: int = 1, context: int = CONTEXT, most_open: int = MOST_OPEN) -> DataFrame:
    """Place every piece of every document in a sequence of at most `context` tokens.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset): where
    a piece starts in its document and in its sequence, which has no gaps.

    Each task first packs the pieces that it has cut. Full sequences are final;
    the others go up a tree as items themselves, and are packed again with
    those of seven other tasks, until one task is left. An empty table gives none.
    """
    spark = docs.sparkSession
    cut = saved(cut_pieces(docs, path, end_id, context), "pieces")
    done = [cut.where(F.col("length") == context)]
    level, tasks = cut.where(F.col("length") < context), cut.rdd.getNumPartitions()
    while True:
        packed = saved(level.mapInArrow(_packed(context, most_open), BIN + ", final boolean"), "bins")
        if tasks <= 1:
            done.append(packed.drop("final"))
            break
        done.append(packed.where("final").drop("final"))
        tasks = -(-tasks // FAN_IN)
        level = packed.where("not final").drop("final").repartition(tasks)
    bins = done[0]
    for more in done[1:]:
        bins = bins.unionByName(more)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sequence, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                own = np.frombuffer(packed, PIECE)
                columns = {
                    "doc_id": pa.array(own["doc_id"], mask=own["known"] == 0),
                    "piece": own["piece"].astype("i4"),
                    "start": own["start"],
                    "length": own["length"],
                    "ids_crc32": own["crc"],
                    "sequence_id": np.full(len(own), sequence),
                    "offset": np.cumsum(own["length"]) - own["length"],
                }
                yield pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})

    # The bins are stored, so that a repeated task numbers them as before.
    numbered = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary_path())
