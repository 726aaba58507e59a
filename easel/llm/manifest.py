"""Proves with one digest that no document of a table has changed.

The digests of the documents are the leaves of a hash tree for each language,
whose roots are the leaves of one more tree. A document's proof lists the nodes
beside its way up, so one copy of a document can be checked against the root
without the others. A changed copy makes a version of the tree that copies only
the nodes on its way and shares all others. Trees are cut into blocks of 4096
neighbouring nodes: a task builds or copies the part of the tree within a block,
and the block's own node is a leaf of the level of blocks above.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from easel.llm.tables import saved

# Levels of the tree within one block.
LEVELS = 12
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = "tree string, at long, size long, node string"
# A way up: for each level the node beside it, with its side, or '' where there is none.
WAYS = "tree string, at long, subroot string, root string, way array<string>"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof string, received_root string, verified boolean"


def leaf(fields: list[Column]) -> Column:
    """Digest of values, each written as its length in bytes, a colon and its text, or as - if null."""
    texts = [F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")) for c in fields]
    return F.sha2(F.concat(*[F.coalesce(t, F.lit("-")) for t in texts]), 256)


def _digest(nodes: list[bytes]) -> bytes:
    return sha256(b"".join(nodes)).hexdigest().encode()


def _levels(nodes: list[bytes], size: int, depth: int) -> list[list[bytes]]:
    """The nodes of a block, level by level, up to `depth` levels above; `size` nodes of its tree are on the first."""
    levels = [nodes]
    for _ in range(min(depth, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([_digest(below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def _way(levels: list[list[bytes]], at: int) -> list[str]:
    """The nodes beside the way from node `at` up through its block."""
    way = []
    for level in levels[:-1]:
        beside = at ^ 1
        way.append(("<" if beside < at else ">") + level[beside].decode() if beside < len(level) else "")
        at >>= 1
    return way


def _climb(node: bytes, way: list[str]) -> bytes:
    """The root of the version of the tree in which `node` stands at the foot of `way`."""
    for beside in way:
        other = beside[1:].encode()
        node = _digest([other, node] if beside.startswith("<") else [node, other])
    return node


def _numbered(leaves: DataFrame, order: list[str], name: str) -> DataFrame:
    """leaves with their place `at` in their tree, counted from 0, and the tree's size."""
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The ids count on within a task; they are stored, so that they cannot change.
    stored = saved(ordered.withColumn("id", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("id", 33))
    tree = Window.partitionBy("tree")
    parts = stored.groupBy("tree", "part").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    parts = parts.withColumn("size", F.sum("n").over(tree)).withColumn("end", F.sum("n").over(tree.orderBy("part"))).withColumn("start", F.col("end") - F.col("n"))
    return stored.join(parts, ["tree", "part"]).withColumn("at", F.col("start") + F.col("id") - F.col("first")).drop("id", "part", "first", "n", "start", "end")


def _block(depth: int) -> Column:
    return F.shiftright("at", depth).alias("block")


def _build(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """The leaves of all trees, then the nodes above each level of blocks; the last level holds one node a tree."""

    def above(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        size = table["size"][0].as_py()
        top = _levels([n.encode() for n in table["node"].to_pylist()], size, depth)[-1][0]
        row = {"tree": table["tree"][0].as_py(), "at": table["at"][0].as_py() >> depth, "size": -(-size >> depth), "node": top.decode()}
        return pa.Table.from_pylist([row], pa.schema([("tree", pa.string()), ("at", pa.int64()), ("size", pa.int64()), ("node", pa.string())]))

    levels = [leaves]
    size = leaves.agg(F.max("size")).first()[0] or 0
    while len(levels) == 1 or size > 1:
        nodes = levels[-1].select("tree", "at", "size", "node")
        levels.append(saved(nodes.groupBy("tree", _block(depth)).applyInArrow(above, NODES), "manifest-nodes"))
        size = -(-size >> depth)
    return levels


def _down(nodes: DataFrame, ways: DataFrame, depth: int, rows: Callable[[pa.Table, pa.Table, list[list[str]]], list], schema: str) -> DataFrame:
    """Continues the ways of the nodes of blocks down to the nodes within; `rows` puts out the columns of schema."""
    names = [field.split()[0] for field in schema.split(", ")]

    def down(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        levels = _levels([n.encode() for n in block["node"].to_pylist()], block["size"][0].as_py(), depth)
        end = above["way"][0].as_py()
        return pa.table(rows(block, above, [_way(levels, i) + end for i in range(block.num_rows)]), names)

    return nodes.groupBy("tree", _block(depth)).cogroup(ways.groupBy("tree", "at")).applyInArrow(down, schema)


def _ways(levels: list[DataFrame], ways: DataFrame, depth: int) -> DataFrame:
    """The ways of the nodes just above the leaves, from those of the last level."""

    def rows(block: pa.Table, above: pa.Table, ways: list[list[str]]) -> list:
        same = [pa.array([above[c][0].as_py()] * len(ways), pa.string()) for c in ("subroot", "root")]
        return [block["tree"], block["at"], *same, pa.array(ways, pa.list_(pa.string()))]

    for nodes in levels[-2:0:-1]:
        ways = _down(nodes, ways, depth, rows, WAYS)
    return ways


def _language_ways(block: pa.Table, above: pa.Table, ways: list[list[str]]) -> list:
    roots = pa.array([above["root"][0].as_py()] * len(ways), pa.string())
    return [block["language"], pa.array([0] * len(ways)), block["node"], roots, pa.array(ways, pa.list_(pa.string()))]


def _proofs(block: pa.Table, above: pa.Table, ways: list[list[str]]) -> list:
    subroot, root = above["subroot"][0].as_py(), above["root"][0].as_py()
    copies = zip(block["node"].to_pylist(), block["copy"].to_pylist(), ways, strict=True)
    # An unchanged copy shares every node of the tree, the root included.
    received = [root if copy is None or copy == node else _climb(copy.encode(), way).decode() for node, copy, way in copies]
    same = [pa.array([value] * len(ways), pa.string()) for value in (subroot, root)]
    proofs = pa.array(["".join(beside[1:] for beside in way) for way in ways], pa.string())
    return [block["doc_id"], block["node"], *same, proofs, pa.array(received, pa.string()), pa.array([r == root for r in received])]


def manifest(docs: DataFrame, depth: int = LEVELS) -> DataFrame:
    """Proofs for each row of docs: (doc_id, leaf, subroot, root, proof, received_root, verified).

    Rows are ordered by lang (null first) and doc_id; rows that share both are
    ordered by their digests. proof holds the digests beside a document's way to
    the root, from the bottom up, written one after the other. If docs has a column
    `received`, a struct with the fields of a document, that is taken for a copy of
    the row: received_root is the root that the copy leads to with the row's
    proof, and verified tells whether that is the root. Without it the row itself is
    checked. An empty table has no rows and no root; other columns are ignored.
    depth is the number of levels within a block of the tree.
    """
    own = leaf([F.col(c) for c in FIELDS])
    copy = own
    if "received" in docs.columns:
        unchanged = F.struct(*FIELDS).eqNullSafe(F.struct(*[F.col(f"received.{c}") for c in FIELDS]))
        copy = F.when(~unchanged, leaf([F.col(f"received.{c}") for c in FIELDS]))
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = saved(docs.select(tree.alias("tree"), "doc_id", own.alias("node"), copy.alias("copy")), "manifest-digests")
    levels = _build(_numbered(leaves, ["doc_id", "node", "copy"], "manifest-leaves"), depth)

    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("language"), "node")
    top = _build(_numbered(subroots, ["language"], "manifest-languages"), depth)
    root = top[-1].select("tree", "at", F.lit(None).cast("string").alias("subroot"), F.col("node").alias("root"), F.array().cast("array<string>").alias("way"))
    ways = saved(_down(top[0], _ways(top, root, depth), depth, _language_ways, WAYS), "manifest-ways")
    return _down(levels[0], _ways(levels, ways, depth), depth, _proofs, PROOFS)
