"""A Merkle manifest of a corpus, and proofs that rows of a copy belong to it.

Every row is a leaf: the SHA-256 of its columns, each written as its length in bytes, a
colon and its value, or ``-`` for null. The leaves of one group (a language) form a binary
tree in order of their id; the roots of the groups, in order of the group with null
first, form a tree whose root stands for the corpus. An odd node at the end of a level is
hashed alone.

Trees are built in blocks of neighbouring nodes: a block becomes a subtree in one task,
and the tops of the blocks are the next round's nodes. For the proofs, every block of
leaves lists the fewest nodes that it cannot work out from its own leaves, fetches these
once, derives the nodes between, and reads each row's proof from them.

Rows may repeat and ids may be null (they come first) or shared (such rows are ordered by
their hash). An empty table gives an empty result. Other columns have no influence.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubestar.session import stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 12  # a block holds up to 4,096 neighbouring nodes
NODE = "tree string, level int, idx long, hash string"
TOP = "/"  # the tree over the groups' roots; other trees are named '' (null group) or '=<group>'


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row's values, with lengths so that no two rows spell the same text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
                             for t in texts]), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their place ``idx`` (from 0) in their ``tree`` and the tree's ``size``.

    Rows are dealt by ranges of (tree, order), so a tree that holds most rows is spread over
    many tasks; each piece of a tree then starts where the earlier ones end.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(parts, "tree", *order).withColumn("piece", F.spark_partition_id()), "ordered_leaves")
    pieces = dealt.groupBy("tree", "piece").agg(F.count(F.lit(1)).alias("here"))
    earlier = Window.partitionBy("tree").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("tree", "piece", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before"),
                           F.sum("here").over(Window.partitionBy("tree")).alias("size"))
    local = F.row_number().over(Window.partitionBy("tree", "piece").orderBy(*order)) - 1
    placed = dealt.withColumn("local", local).join(pieces, ["tree", "piece"])
    return placed.withColumn("idx", F.col("before") + F.col("local")).drop("piece", "local", "before")


def width(size: int, level: int) -> int:
    """Nodes of a level in a tree with ``size`` leaves."""
    return (size + (1 << level) - 1) >> level


def height(size: int) -> int:
    return (size - 1).bit_length()


def raised(nodes: dict[tuple[int, int], str], level: int, top: int, size: int, indices: list[int]) -> None:
    """Add to ``nodes`` every node above ``indices`` up to level ``top``."""
    for level in range(level, top):
        last = width(size, level) - 1
        indices = sorted({i >> 1 for i in indices})
        for i in indices:
            children = (nodes[level, c] for c in (2 * i, 2 * i + 1) if c <= last)
            nodes[level + 1, i] = digest(*children)


def missing(size: int, indices: list[int]) -> Iterator[tuple[int, int]]:
    """The fewest (level, idx) that lead, with the leaves ``indices``, to the root."""
    for level in range(height(size)):
        have, last = set(indices), width(size, level) - 1
        yield from ((level, i ^ 1) for i in sorted(have) if i ^ 1 not in have and i ^ 1 <= last)
        indices = sorted({i >> 1 for i in indices})


def build_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, size, idx, leaf), leaves included."""
    def subtrees(key: tuple, block: pa.Table) -> pa.Table:
        tree, size, level = key[0].as_py(), block.column("size")[0].as_py(), block.column("level")[0].as_py()
        at = block.column("idx").to_pylist()
        nodes = {(level, i): h for i, h in zip(at, block.column("hash").to_pylist())}
        raised(nodes, level, min(level + BLOCK_LEVELS, height(size)), size, at)
        above = [(tree, size, lv, i, h) for (lv, i), h in nodes.items() if lv > level]
        names = ["tree", "size", "level", "idx", "hash"]
        types = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
        return pa.table([pa.array([r[k] for r in above], t) for k, t in enumerate(types)], names)

    nodes = leaves.select("tree", "size", F.lit(0).alias("level"), "idx", F.col("leaf").alias("hash"))
    largest = leaves.agg(F.max("size")).first()[0] or 0
    rounds = [nodes]
    for level in range(0, height(largest) if largest else 0, BLOCK_LEVELS):
        below = rounds[-1].where((F.col("level") == level) & (F.col("size") > (1 << level)))
        block = F.shiftright("idx", BLOCK_LEVELS).alias("block")
        rounds.append(stored(below.groupBy("tree", block).applyInArrow(
            subtrees, "tree string, size long, level int, idx long, hash string"), "merkle_nodes"))
    out = rounds[0]
    for r in rounds[1:]:
        out = out.unionByName(r)
    return out


def _requests(key: tuple, block: pa.Table) -> pa.Table:
    """Nodes that a block of leaves cannot derive itself, in its own tree and in the top tree."""
    tree, number = key[0].as_py(), key[1].as_py()
    size, top_size, top_idx = (block.column(c)[0].as_py() for c in ("size", "top_size", "top_idx"))
    wanted = [(tree, lv, i) for lv, i in missing(size, block.column("idx").to_pylist())]
    wanted += [(TOP, lv, i) for lv, i in missing(top_size, [top_idx])]
    return pa.table([pa.array([tree] * len(wanted), pa.string()), pa.array([number] * len(wanted), pa.int64()),
                     pa.array([w[0] for w in wanted], pa.string()), pa.array([w[1] for w in wanted], pa.int32()),
                     pa.array([w[2] for w in wanted], pa.int64())], ["of", "block", "tree", "level", "idx"])


def _proofs(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Proof of every leaf of one block, and the root that its received value leads to."""
    size, top_size, top_idx = (leaves.column(c)[0].as_py() for c in ("size", "top_size", "top_idx"))
    own, top = {}, {}
    for tree, level, i, h in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "idx", "hash"))):
        (top if tree == TOP else own)[level, i] = h
    indices, hashes = leaves.column("idx").to_pylist(), leaves.column("leaf").to_pylist()
    own.update({(0, i): h for i, h in zip(indices, hashes)})
    raised(own, 0, height(size), size, indices)

    proofs, folded = [], []
    for i, value in zip(indices, leaves.column("received").to_pylist()):
        siblings = []
        for nodes, leaf_count, at in ((own, size, i), (top, top_size, top_idx)):
            for level in range(height(leaf_count)):
                beside = nodes[level, at ^ 1] if at ^ 1 < width(leaf_count, level) else ""
                if beside:
                    siblings.append(beside)
                value = digest(beside, value) if at & 1 else digest(value, beside)
                at >>= 1
        proofs.append(digest(*siblings))
        folded.append(value)
    subroot = own[height(size), 0]
    return pa.table([leaves.column("row"), leaves.column("leaf"), pa.array([subroot] * len(indices)),
                     pa.array(proofs), pa.array(folded)], ["row", "leaf", "subroot", "proof_sha256", "folded_root"])


def prove(docs: DataFrame, received: dict[str, str] | None = None, columns: tuple[str, ...] = COLUMNS,
          group: str = "lang", order: str = "doc_id") -> DataFrame:
    """The manifest of ``docs`` and, for every row, whether its received copy belongs to it.

    ``received`` names, for columns of the leaf, the column with the value that the copy
    has; without it the rows are checked against themselves. Result: the ``order`` column,
    ``leaf``, ``subroot`` (the group's root), ``root``, ``proof_sha256`` (digest of the
    siblings from leaf to root), ``folded_root`` (what the copy and the siblings lead to) and
    ``verified``.
    """
    received = received or {}
    copy = leaf_hash([F.col(received.get(c, c)) for c in columns])
    changed = F.lit(False)
    for c, other in received.items():
        changed = changed | ~F.col(c).eqNullSafe(F.col(other))
    tree = F.when(F.col(group).isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    rows = docs.select(tree.alias("tree"), F.col(order).alias("row"), leaf_hash([F.col(c) for c in columns]).alias("leaf"),
                       F.when(changed, copy).alias("received"))
    rows = stored(rows.withColumn("received", F.coalesce("received", "leaf")), "merkle_leaves")
    leaves = stored(numbered(rows, ["row", "leaf", "received"]), "numbered_leaves")
    nodes = build_nodes(leaves)

    highest = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    groups = nodes.where((F.col("idx") == 0) & (F.col("level") == highest)).select(
        F.lit(TOP).alias("tree"), F.col("tree").alias("of"), F.col("hash").alias("leaf"))
    tops = stored(numbered(groups, ["of"]), "numbered_groups")
    top_nodes = build_nodes(tops)
    last = top_nodes.orderBy(F.desc("level")).select("hash").first()
    root = F.lit(last["hash"] if last else None).cast("string")

    placed = leaves.join(tops.select(F.col("of").alias("tree"), F.col("idx").alias("top_idx"), F.col("size").alias("top_size")), "tree")
    placed = placed.withColumn("block", F.shiftright("idx", BLOCK_LEVELS))
    wanted = stored(placed.select("tree", "block", "size", "idx", "top_size", "top_idx").groupBy("tree", "block").applyInArrow(
        _requests, "of string, block long, tree string, level int, idx long"), "missing_nodes")
    every = nodes.unionByName(top_nodes).select("tree", "level", "idx", "hash")
    fetched = stored(every.join(wanted, ["tree", "level", "idx"]), "fetched_nodes")
    row_type = docs.schema[order].dataType.simpleString()
    proofs = placed.groupBy("tree", "block").cogroup(fetched.groupBy("of", "block")).applyInArrow(
        _proofs, f"row {row_type}, leaf string, subroot string, proof_sha256 string, folded_root string")
    return proofs.select(F.col("row").alias(order), "leaf", "subroot", root.alias("root"), "proof_sha256",
                         "folded_root", (F.col("folded_root") == root).alias("verified"))
