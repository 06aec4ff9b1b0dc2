"""A Merkle manifest of a table: one root digest for all rows, and a proof for each row.

Rows are leaves, ordered by key within their group. While a group has more than one node, each run of 16
becomes the digest of its members, up to the group's own root; the groups' roots, in order of the groups,
likewise give the root of the table.

Leaves are cut into aligned runs of 4096, and each run is a subtree that one task builds and one row of the
manifest stores. Its nodes lie in van Emde Boas order: the upper half of the levels first, then each subtree
below it, every part laid out the same way, so that a node and its relatives lie close together whatever
the size of a memory page or cache line. Addresses are computed, no pointers are stored. The subtrees' roots
are the leaves of the next height, until one subtree is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamkeep.operators.reuse import broadcast_if_small, reuse

FANOUT = 16
#: Levels of a stored subtree, from its root to its leaves.
LEVELS = 4
DIGEST_BYTES, HEX = 32, 64
#: The tree whose leaves are the roots of the groups' trees.
TOP = -1

_PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 in hex of some values; null is ``-``, any other value its length in bytes, a colon and its text."""
    texts = [F.when(c.isNull(), "-").otherwise(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string"))) for c in columns]
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def nodes_in(levels: int) -> int:
    """Number of nodes of a full subtree."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def addresses(depth: int, index: np.ndarray, levels: int) -> np.ndarray:
    """Where the nodes of one depth lie in a subtree of so many levels; the root has depth 0."""
    if levels == 1:
        return np.zeros(len(index), dtype=np.int64)
    upper = levels // 2
    if depth < upper:
        return addresses(depth, index, upper)
    below, within = np.divmod(index, FANOUT ** (depth - upper))
    return nodes_in(upper) + below * nodes_in(levels - upper) + addresses(depth - upper, within, levels - upper)


class Subtree:
    """The nodes above some leaves, up to a single one, in one array of digests."""

    def __init__(self, leaves: int, total: int, nodes: np.ndarray | None = None):
        """``total`` is the number of leaves of the whole tree at this height: a part of a larger tree has all its levels."""
        self.sizes = [leaves]
        while self.sizes[0] > 1 or (total > FANOUT ** (LEVELS - 1) and len(self.sizes) < LEVELS):
            self.sizes.insert(0, -(-self.sizes[0] // FANOUT))
        self._places = [addresses(depth, np.arange(n), len(self.sizes)) for depth, n in enumerate(self.sizes)]
        self.nodes = np.zeros((1 + max(int(p[-1]) for p in self._places), DIGEST_BYTES), np.uint8) if nodes is None else nodes

    @classmethod
    def over(cls, digests: list[bytes], total: int) -> Subtree:
        """The subtree of some leaves."""
        tree = cls(len(digests), total)
        level = b"".join(digests)
        for depth in range(len(tree.sizes) - 1, -1, -1):
            tree.nodes[tree._places[depth]] = np.frombuffer(level, np.uint8).reshape(-1, DIGEST_BYTES)
            text, run = level.hex().encode(), HEX * FANOUT
            level = b"".join(sha256(text[k : k + run]).digest() for k in range(0, len(text), run))
        return tree

    def level(self, depth: int) -> bytes:
        """The digests of one depth in hex, one after the other."""
        return self.nodes[self._places[depth]].tobytes().hex().encode()

    def siblings(self) -> list[bytes]:
        """The levels that hold siblings of a leaf or of a node above it, lowest first."""
        return [self.level(depth) for depth in range(len(self.sizes) - 1, 0, -1)]


def _beside(levels: list[bytes], leaf: int) -> Iterator[tuple[bytes, bytes]]:
    """On each level, the members of the leaf's run before and after the node above the leaf."""
    for text in levels:
        run = leaf // FANOUT * FANOUT * HEX
        yield text[run : leaf * HEX], text[(leaf + 1) * HEX : run + FANOUT * HEX]
        leaf //= FANOUT


def _stored(row: dict) -> Subtree:
    return Subtree(row["leaves"], row["total"], np.frombuffer(row["nodes"], np.uint8).reshape(-1, DIGEST_BYTES))


def _numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows``, computed once, with their place in the given order as ``number``, from 0.

    Rows are dealt to sorted ranges; only the number of rows of each range is summed up in one task.
    """
    within = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    placed = reuse(within.withColumns({"_range": F.shiftright("_at", 33), "_row": F.col("_at").bitwiseAND((1 << 33) - 1)}))
    before = F.sum("_n").over(Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(ranges), "_range").withColumn("number", F.col("_before") + F.col("_row")).drop("_at", "_range", "_row", "_before")


def place_leaves(rows: DataFrame, group: str, key: str, leaf: str) -> DataFrame:
    """``rows`` with ``tree``, the number of their group, ``position`` in it and ``total``, its number of rows.

    Groups are in order, a null one first, and so are keys; rows that share both are ordered by leaf.
    Columns that already have one of these names are replaced.
    """
    rows = rows.drop("tree", "position", "total")
    # copies of a row are told apart, so that very many of them are dealt to several ranges
    order = [F.col(c).asc_nulls_first() for c in (group, key, leaf, "_nth")]
    numbered = _numbered(rows.withColumn("_nth", F.monotonically_increasing_id()), *order).drop("_nth")
    groups = numbered.groupBy(F.col(group).alias("_group")).agg(F.min("number").alias("_first"), F.count(F.lit(1)).alias("total"))
    groups = broadcast_if_small(_numbered(groups, F.col("_group").asc_nulls_first()).withColumnRenamed("number", "tree"))
    found = numbered.join(groups, F.col(group).eqNullSafe(F.col("_group")))
    return found.withColumn("position", F.col("number") - F.col("_first")).drop("number", "_first", "_group")


def _heights(nodes: DataFrame) -> list[DataFrame]:
    """The subtrees over nodes (tree, position, total, digest) of some trees, a table for each height."""

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        total = block["total"][0].as_py()
        tree = Subtree.over(block["digest"].to_pylist(), total)
        first = block.select(["tree", "block", "total"]).slice(0, 1)
        return first.append_column("leaves", pa.array([len(block)], pa.int64())).append_column("nodes", pa.array([tree.nodes.tobytes()], pa.binary())).append_column("root", pa.array([tree.nodes[0].tobytes()], pa.binary()))

    span, found = FANOUT ** (LEVELS - 1), []
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most:
        dealt = nodes.select("tree", F.floor(F.col("position") / span).alias("block"), "total", "position", "digest")
        found.append(reuse(dealt.groupBy("tree", "block").applyInArrow(build, "tree long, block long, total long, leaves long, nodes binary, root binary")))
        roots = found[-1].where(F.col("total") > span)
        nodes = roots.select("tree", F.col("block").alias("position"), F.ceil(F.col("total") / span).alias("total"), F.col("root").alias("digest"))
        most = -(-most // span) if most > span else 0
    return found


def build_manifest(placed: DataFrame, leaf: str) -> DataFrame:
    """The manifest of rows that ``place_leaves`` returned: (tree, height, block, total, leaves, nodes, root) of each subtree.

    The root of the table is that of the only subtree of tree ``TOP`` with the greatest height. An empty table has no subtree.
    """
    span = FANOUT ** (LEVELS - 1)
    heights = _heights(placed.select("tree", "position", "total", F.unhex(leaf).alias("digest")))
    if not heights:
        return placed.sparkSession.createDataFrame([], "tree long, height int, block long, total long, leaves long, nodes binary, root binary")
    tables = list(enumerate(heights))
    tops = [found.where(F.col("total") <= span).select("tree", "root") for found in heights]
    roots = tops[0]
    for more in tops[1:]:
        roots = roots.unionByName(more)
    roots = reuse(roots)
    groups = roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(roots.count()).cast("long").alias("total"), F.col("root").alias("digest"))
    tables += enumerate(_heights(groups))
    manifest = None
    for h, found in tables:
        part = found.select("tree", F.lit(h).alias("height"), "block", "total", "leaves", "nodes", "root")
        manifest = part if manifest is None else manifest.unionByName(part)
    return manifest


def _paths(subtrees: DataFrame) -> DataFrame:
    """For each leaf of subtrees that know their own ``path``: (tree, position, path, group_root, table_root)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                tree = _stored(row)
                levels, own = tree.siblings(), tree.level(len(tree.sizes) - 1)
                for at in range(0, row["leaves"], 256):
                    leaves = range(at, min(at + 256, row["leaves"]))
                    paths = [[{"before": a.decode(), "after": b.decode()} for a, b in _beside(levels, k)] + row["path"] for k in leaves]
                    digests = [own[k * HEX : (k + 1) * HEX].decode() for k in leaves]
                    group = digests if row["tree"] == TOP else [row["group_root"]] * len(leaves)
                    yield pa.RecordBatch.from_pydict({
                        "tree": pa.array([row["tree"]] * len(leaves), pa.int64()), "position": pa.array([row["block"] * FANOUT ** (LEVELS - 1) + k for k in leaves], pa.int64()),
                        "path": pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))),
                        "group_root": group, "table_root": [row["table_root"]] * len(leaves),
                    })

    columns = ["tree", "block", "total", "leaves", "nodes", "path", "group_root", "table_root"]
    return subtrees.select(*columns).mapInArrow(run, f"tree long, position long, path {_PATH}, group_root string, table_root string")


def _with_paths(manifest: DataFrame) -> DataFrame:
    """The lowest subtrees of the groups' trees, each with the siblings on the way from its root to that of the table."""
    tops = {r["is_top"]: r["height"] for r in manifest.groupBy((F.col("tree") == TOP).alias("is_top")).agg(F.max("height").alias("height")).collect()}
    highest = manifest.where((F.col("tree") == TOP) & (F.col("height") == tops[True]))
    root = F.lower(F.hex("root"))
    known = highest.withColumns({"path": F.array().cast(_PATH), "group_root": root, "table_root": root})
    above = ["path", "group_root", "table_root"]
    for height in range(tops[True] - 1, -1, -1):
        lower = manifest.where((F.col("tree") == TOP) & (F.col("height") == height))
        known = lower.join(_paths(known).select(F.col("position").alias("block"), *above), "block")
    # the leaves of the last one are the roots of the groups' trees, whose heights differ
    of_group = reuse(_paths(known).select(F.col("position").alias("tree"), *above))
    is_whole = F.col("total") <= FANOUT ** (LEVELS - 1)
    known = None
    for height in range(tops[False], -1, -1):
        level = manifest.where((F.col("tree") != TOP) & (F.col("height") == height))
        whole = level.where(is_whole).join(of_group, "tree")
        if known is not None:
            parts = level.where(~is_whole).join(_paths(known).select("tree", F.col("position").alias("block"), *above), ["tree", "block"])
            whole = whole.unionByName(parts)
        known = whole
    return known


def prove(placed: DataFrame, manifest: DataFrame, key: str, received: str) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) of every row of ``placed``.

    ``received`` is the digest of the row as it is now, in hex. It is folded with the siblings that the manifest
    holds for the row's place, and ``verified`` tells whether that gives the root. proof_sha256 is the digest of
    those siblings, level by level. Rows without a received digest are not verified and fold to null.
    """
    kind = placed.schema[key].dataType.simpleString()
    result = f"key {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    span = FANOUT ** (LEVELS - 1)
    if manifest.isEmpty():
        return placed.sparkSession.createDataFrame([], result).withColumnRenamed("key", key)

    def check(leaves: pa.Table, trees: pa.Table) -> pa.Table:
        row = trees.to_pylist()[0]
        tree = _stored(row)
        levels, own = tree.siblings(), tree.level(len(tree.sizes) - 1)
        above = [(step["before"].encode(), step["after"].encode()) for step in row["path"]]
        root, digests, proofs, folded = row["table_root"], [], [], []
        for position, digest in zip(leaves["position"].to_pylist(), leaves["received"].to_pylist(), strict=True):
            at = position % span
            proof, up = sha256(), digest and digest.hex().encode()
            for before, after in (*_beside(levels, at), *above):
                proof.update(before + after)
                up = up and sha256(before + up + after).hexdigest().encode()
            digests.append(own[at * HEX : (at + 1) * HEX].decode())
            proofs.append(proof.hexdigest())
            folded.append(up and up.decode())
        return pa.table({
            "key": leaves["key"], "leaf": digests, "subroot": [row["group_root"]] * len(leaves), "root": [root] * len(leaves), "proof_sha256": proofs,
            "folded_root": pa.array(folded, pa.string()), "verified": [up == root for up in folded],
        })

    dealt = placed.select(F.col(key).alias("key"), "tree", F.floor(F.col("position") / span).alias("block"), "position", F.unhex(received).alias("received"))
    found = dealt.groupBy("tree", "block").cogroup(_with_paths(manifest).groupBy("tree", "block")).applyInArrow(check, result)
    return found.withColumnRenamed("key", key)
