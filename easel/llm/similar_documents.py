"""Joins documents whose word shingles overlap, by signatures over parts of the shingle domain."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.blocks import in_blocks, meet, runs
from easel.llm.components import connected
from easel.llm.shingles import mix, shingle_sets
from easel.llm.tables import discard, grows, read_table, saved

# Two sets are linked from this share of common shingles on, in percent of all.
LEAST_PERCENT = 75
# Parts of the shingle domain that sign a set.
PARTS = 48
# Sets of this size on that are linked agree on three parts at least; of smaller ones on one.
SEVERAL = 12
# Bins of a set's sketch: each keeps a byte of its least shingle.
BINS = 512
# Sets of a block of a large bucket, which travel once for every block there, and pairs compared at once.
BLOCK = 2048
# Shingles of a usual set; larger ones fill a block sooner.
USUAL = 512
PAIRS = 500_000
U = np.uint64


def size_bands(least_percent: int, largest: int = 1 << 40) -> np.ndarray:
    """The largest set size of each band: sets linked to one another are in the same or the next band."""
    limits, low = [], 1
    while low < largest:
        limits.append(100 * low // least_percent)
        low = limits[-1] + 1
    return np.array(limits)


def signatures(sets: list[np.ndarray], least_percent: int) -> np.ndarray:
    """Each set's signatures on the level of its band and on the next: sets x 2 x PARTS, 0 for an empty part.

    On a level the shingle domain falls into one more part than two linked sets
    can have differing shingles, so that they agree on at least one part, and
    into PARTS at least. Where there are more than PARTS, the first PARTS sign the
    set: sets linked at the very threshold agree on 17 of them on average, and
    on fewer than three with a chance below one in a million.
    """
    limits = size_bands(least_percent)
    sizes = np.array([len(s) for s in sets])
    bands = np.searchsorted(limits, np.maximum(sizes, 1))
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    slot = np.repeat(np.arange(len(sets)), sizes)
    out = np.zeros((len(sets), 2, PARTS), dtype=np.uint64)
    own, place = mix(flat + U(1)), flat >> U(20)
    for step in range(2):
        differing = (100 - least_percent) * 2 * limits[bands + step] // (100 + least_percent)
        parts = np.maximum(PARTS, differing + 1).astype(np.uint64)
        part = place % parts[slot]
        kept = part < PARTS
        cell = slot[kept] * PARTS + part[kept].astype(np.int64)
        sums = np.zeros(len(sets) * PARTS, dtype=np.uint64)
        np.add.at(sums, cell, own[kept])
        level = np.repeat(bands + step, PARTS).astype(np.uint64) * U(PARTS) + np.tile(np.arange(PARTS, dtype=np.uint64), len(sets))
        out[:, step] = np.where(sums == 0, U(0), mix(sums + mix(level + U(1)))).reshape(-1, PARTS)
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A byte for each set and bin of the shingle domain, 0 for an empty bin."""
    out = np.zeros(len(sets) * BINS, np.uint8)
    flat = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    bins = np.repeat(np.arange(len(sets)) * BINS, [len(s) for s in sets]) + (flat >> U(64 - BINS.bit_length() + 1)).astype(np.int64)
    # The sets are sorted, so that the first shingle of a bin is its least.
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    out[bins[first]] = 1 + mix(flat[first] + U(5)) % U(255)
    return out.reshape(-1, BINS)


def may_be_linked(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, least_percent: int) -> np.ndarray:
    """Whether pairs of sketches agree about as often as those of linked sets, sizes being the sum of both sets'.

    Bins sample the union without replacement. Linked sets fall short of their
    expected agreement by five standard deviations and two bins at most, but for
    a chance below one in a million.
    """
    share = least_percent / 100
    used, same = ((x | y) != 0).sum(axis=1), ((x == y) & (x != 0)).sum(axis=1)
    union = np.maximum(sizes / (1 + share), used)
    unseen = (union - used) / np.maximum(union - 1, 1)
    return same >= share * used - 5 * np.sqrt(used * share * (1 - share) * unseen) - 2 - 0.02 * used


def _signed(least_percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 250):
                part = batch.slice(at, 250)
                sets = shingle_sets(part.column(2).to_pylist())
                signs = signatures(sets, least_percent)
                keys = np.array([mix(s + U(3)).sum(dtype=np.uint64) + U(len(s)) for s in sets], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(keys),
                        pa.array([x.tobytes() for x in signs], pa.binary()),
                        pa.array([x.tobytes() for x in sketches(sets)], pa.binary()),
                    ],
                    ["doc_id", "version", "n_shingles", "id", "signatures", "sketch"],
                )

    return sign


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each signature of a set."""
    for batch in batches:
        nodes, sizes = batch.column(0).to_numpy(), batch.column(2).to_numpy()
        signs = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int64).reshape(-1, 2 * PARTS)
        row, part = np.nonzero(signs)
        for at in range(0, len(row), 100_000):
            r, p = row[at : at + 100_000], part[at : at + 100_000]
            columns = [pa.array(nodes[r]), pa.array(signs[r, p]), pa.array(p.astype(np.int32)), pa.array(sizes[r])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "bucket", "part", "n_shingles"])


def _nearest(ids: np.ndarray, a: np.ndarray, b: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each a the b that it agrees with most often, by the smallest id among equals."""
    order = np.lexsort((ids[b], -times, a))
    order = order[np.flatnonzero(np.diff(a[order], prepend=-1))]
    return a[order], b[order], times[order]


def _candidates(unit: pa.Table, component: np.ndarray, least_percent: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Rows a > b of a unit in different components that agree on enough parts to be linked, and on how many.

    component may change between the turns: pairs that it has joined by then are left out.
    """
    size, block, other = (unit.column(c).to_numpy() for c in ("n_shingles", "block", "other"))
    signs = np.frombuffer(b"".join(unit.column("signatures").to_pylist()), np.int64).reshape(-1, PARTS)
    # The level of the bucket is a set's own or the next.
    step, part = np.divmod(unit.column("part").to_numpy(), PARTS)
    sketch = np.frombuffer(b"".join(unit.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
    rows, turn = np.arange(len(size)), max(1, PAIRS // len(size))
    for top in range(0, len(size), turn):
        own = rows[top : top + turn, None]
        a, b = np.nonzero((component[own] != component) & (own > rows))
        a += top
        near = 100 * np.minimum(size[a], size[b]) >= least_percent * np.maximum(size[a], size[b])
        # Sets of one band also meet on the next level, where they need not be compared again.
        near &= ((step[a] == 0) | (step[b] == 0)) & meet(block, other, a, b)
        a, b = a[near], b[near]
        times, first = np.zeros(len(a), np.int32), np.zeros(len(a), np.int32)
        for at in range(0, len(a), 50_000):
            x, y = a[at : at + 50_000], b[at : at + 50_000]
            same = (signs[x] == signs[y]) & (signs[x] != 0)
            times[at : at + 50_000], first[at : at + 50_000] = same.sum(axis=1), same.argmax(axis=1)
        # Of all buckets where a pair meets, the first reports it.
        enough = (times >= np.where(np.minimum(size[a], size[b]) >= SEVERAL, 3, 1)) & (first == part[a])
        a, b, times = a[enough], b[enough], times[enough]
        enough = np.ones(len(a), bool)
        for at in range(0, len(a), 20_000):
            x, y = a[at : at + 20_000], b[at : at + 20_000]
            enough[at : at + 20_000] = may_be_linked(sketch[x], sketch[y], size[x] + size[y], least_percent)
        yield a[enough], b[enough], times[enough]


def _closest(least_percent: int):
    """For each set of a unit the one of another component that it agrees with most often, if enough to be linked.

    A set without such a partner leaves no row.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            if unit.num_rows < 2:
                continue
            ids = unit.column("id").to_numpy()
            found = [_nearest(ids, np.r_[a, b], np.r_[b, a], np.tile(times, 2)) for a, b, times in _candidates(unit, unit.column("component").to_numpy(), least_percent)]
            a, b, times = _nearest(ids, *(np.concatenate(x) for x in zip(*found, strict=True)))
            place = unit.select(["unit", "block", "other", "part"]).take(pa.array(a)).combine_chunks()
            columns = [*(pa.array(c.to_numpy()) for c in place.columns), pa.array(ids[a]), pa.array(ids[b]), pa.array(times)]
            yield pa.RecordBatch.from_arrays(columns, [*place.column_names, "id", "closest", "times"])

    return compare


def joining_links(sets: list[np.ndarray], component: np.ndarray, pairs: Iterator[tuple[np.ndarray, ...]], least_percent: int) -> list[tuple[int, int]]:
    """The links among pairs (a, b, times), by their shingles, that join two components; others are implied.

    pairs come by turns in the order of a; component, one number per set, is updated on the way.
    There are fewer links than sets, however many pairs are compared.
    """
    flat, column = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(s) for s in sets])
    columns = [column[end - len(s) : end] for s, end in zip(sets, ends, strict=True)]
    held = np.zeros(len(flat), np.int64)
    links = []

    def compare(a: int, others: np.ndarray) -> None:
        sizes = np.array([len(sets[b]) for b in others])
        common = np.add.reduceat(held[np.concatenate([columns[b] for b in others])], np.cumsum(sizes) - sizes)
        for b in others[100 * common >= least_percent * (len(sets[a]) + sizes - common)].tolist():
            if component[a] != component[b]:
                links.append((a, b))
                component[component == component[b]] = component[a]

    for a, b, times in pairs:
        order = np.lexsort((-times, a))
        a, b = a[order], b[order]
        starts = np.flatnonzero(np.diff(a, prepend=-1))
        for own, others in zip(a[starts].tolist(), np.split(b, starts[1:]), strict=False):
            held[columns[own]] = 1
            # First the likeliest partner in each component: where it is linked, the others there need no look.
            likeliest = np.unique(component[others], return_index=True)[1]
            for some in (others[likeliest], np.delete(others, likeliest)):
                some = some[component[some] != component[own]]
                for at in range(0, len(some), BLOCK // 8):
                    compare(own, some[at : at + BLOCK // 8])
            held[columns[own]] = 0
    return links


def _joining(least_percent: int):
    """Links (a, b) that join the components of a unit, checked by the shingles that its rows carry."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            if unit.num_rows < 2:
                continue
            ids, component = unit.column("id").to_numpy(), unit.column("component").to_numpy().copy()
            shingles = unit.column("shingles").combine_chunks().flatten().to_numpy().view(np.uint64)
            sets = np.split(shingles, np.cumsum(unit.column("n_shingles").to_numpy())[:-1])
            links = joining_links(sets, component, _candidates(unit, component, least_percent), least_percent)
            a, b = np.array(links, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return compare


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 250):
            part = batch.slice(at, 250)
            sets = [s.view(np.int64) for s in shingle_sets(part.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def shingles_of(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, shingles) for every id in pairs (a, b), once each; stored, so that joins can split popular ids."""
    needed = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct().join(nodes.select("id", "doc_id", "version"), "id")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), "text").join(grows(needed), ["doc_id", "version"])
    return saved(texts.dropDuplicates(["id"]).select("id", "text").mapInArrow(_hashed, "id long, shingles array<long>"), "shingle-sets")


def linked_pairs(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """Those of pairs (a, b) whose shingle sets overlap enough, by counting the shingles."""
    both = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    counted = both.select("a", "b", (F.size("x") + F.size("y")).alias("sum"), F.size(F.array_intersect("x", "y")).alias("common"))
    return saved(counted.where(100 * F.col("common") >= least_percent * (F.col("sum") - F.col("common"))).select("a", "b"), "linked-pairs")


def link_documents(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(doc_id, version, n_shingles, component_id) for each row of docs; version is a hash of its text.

    component_id is the smallest doc_id reached through links, where two
    documents are linked if they share least_percent of their distinct
    shingles. A text without words, or null, has no shingles and no links; a row
    without doc_id has no component. Rows that share a doc_id are judged by
    their own texts.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("version"), "text")
    signed = docs.mapInArrow(_signed(least_percent), "doc_id long, version long, n_shingles long, id long, signatures binary, sketch binary")
    signed = saved(signed, "signed-documents")
    # Documents with equal sets are one node, named by a hash of the set.
    one = F.min(F.struct("doc_id", "version", "n_shingles", "signatures", "sketch")).alias("x")
    nodes = saved(signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("id").agg(one).select("id", "x.*"), "nodes")
    # Rows without an id or without words have no class.
    known = saved(signed.select("doc_id", "version", "n_shingles", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"), F.col("id")).alias("id")), "documents")
    discard(signed)
    places = nodes.select("id", "signatures", "n_shingles").mapInArrow(_spread, "id long, bucket long, part int, n_shingles long")
    buckets = saved(places.groupBy("bucket").agg(F.min("id").alias("pivot"), F.count("*").alias("members")).where("members > 1"), "buckets")
    members = saved(places.join(buckets, "bucket"), "members")

    # First each set is compared with one only: of those that lead its buckets, the one it meets most often.
    met = members.where("id != pivot").groupBy("id", "pivot").agg(F.count("*").alias("times"))
    best = met.groupBy("id").agg(F.max(F.struct("times", "pivot")).alias("x")).join(nodes.select("id", "n_shingles"), "id")
    surely_several = F.col("n_shingles") >= 2 * SEVERAL
    stars = best.where(~surely_several | (F.col("x.times") >= 3)).select(F.col("id").alias("a"), F.col("x.pivot").alias("b"))
    stars = saved(stars, "stars")
    sets = shingles_of(stars, docs, nodes)
    links = linked_pairs(stars, sets, least_percent)
    discard(sets)

    own = F.coalesce("component", "id").alias("component")

    signed_level = F.expr(f"substring(signatures, 1 + {8 * PARTS} * (part div {PARTS}), {8 * PARTS})").alias("signatures")

    def compared(places: DataFrame, compare, schema: str) -> DataFrame:
        """The rows that compare puts out for each unit, whose sets come with the signatures on its bucket's level."""
        units = places.join(nodes.select("id", "n_shingles", "signatures", "sketch"), "id").select(*places.columns, "n_shingles", "sketch", signed_level)
        return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(compare, schema)

    # That joins many. Next each set is compared with all of other components in its buckets. Links to the
    # most similar ones join large groups around their origin.
    placed = saved(members.join(connected(links), "id", "left").select("id", "bucket", "part", "n_shingles", own), "placed")
    # Large sets count as several, so that no unit holds too many of their shingles.
    weight = F.sum(F.ceil(F.col("n_shingles") / USUAL)).alias("members")
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), weight)
    mixed = saved(mixed.where("low < high").select("bucket", "members"), "mixed-buckets")
    dealt = in_blocks(placed.join(mixed, "bucket"), BLOCK).select("id", "part", "component", "block", "other", "unit")
    closest = saved(compared(dealt, _closest(least_percent), "unit long, block long, other long, part int, id long, closest long, times int"), "closest")
    discard(placed, mixed)
    pairs = closest.groupBy("id").agg(F.max(F.struct("times", "closest")).alias("x"))
    pairs = saved(pairs.select(F.least("id", "x.closest").alias("a"), F.greatest("id", "x.closest").alias("b")).distinct(), "closest-pairs")
    sets = shingles_of(pairs, docs, nodes)
    links = links.unionByName(linked_pairs(pairs, sets, least_percent))

    # Any pair left has met in a unit where both its sets have a row. Such rows are few, so that shingles can
    # travel with them: the pairs are checked where they meet, and leave a row only where they join components.
    left = saved(closest.drop("closest", "times").join(connected(links), "id", "left").withColumn("component", own), "sets-left")
    mixed = left.groupBy("unit").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("unit")
    left = left.join(mixed, "unit").join(sets, "id")
    links = links.unionByName(saved(compared(left, _joining(least_percent), "a long, b long"), "joining-links"))
    discard(sets, closest)

    components = connected(links)
    classes = nodes.select("id", "doc_id").join(components, "id", "left").select("id", "doc_id", own)
    classes = saved(classes, "classes")
    first = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    classes = saved(classes.join(first, "component").select("id", "component_id"), "document-classes")
    return known.join(classes, "id", "left").select("doc_id", "version", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of docs without those that are linked, over others too, to a smaller doc_id.

    Of rows that share a doc_id only those go whose own text is linked. Rows
    without doc_id or without words stay.
    """
    copies = link_documents(docs, least_percent).where("doc_id != component_id").select("doc_id", "version").distinct()
    copies = saved(copies, "copies")
    return docs.join(grows(copies), (docs["doc_id"] == copies["doc_id"]) & (F.xxhash64(docs["text"]) == copies["version"]), "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle counts and components of similar documents, over all documents."""
    return link_documents(read_table(spark, folder, "documents")).drop("version")
