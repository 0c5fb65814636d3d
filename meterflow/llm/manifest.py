"""A Merkle manifest of a table: digests that prove which rows are still as they were recorded.

The rows of each tree are its leaves, in order; every run of eight neighbouring
nodes has one parent, up to the tree's own root, and the trees' roots are the
leaves of one last tree.  Spark deals the leaves out in aligned blocks of 512,
which each give one node to the next table of blocks, so no task holds more than a
block, however large a tree is.

A changed row does not alter the tree.  It makes a new version of it, which copies
the changed leaf's ancestors and shares every other node.  Within a block that is a
copied path; above it, the version goes on along the siblings of its block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.tables import broadcast_if_small, map_batches, stored

RUN = 8
LEVELS = 3
BLOCK = RUN ** LEVELS
# A table with the first place of each tree in each partition is broadcast up to this size.
BROADCAST_STARTS = 200_000


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, as lowercase hex.

    Each value is written as its length in bytes, a colon and its text, and a null as
    ``-``, so that no two different rows read the same.
    """
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


# ---------------------------------------------------------------- one block, in memory


class Node(NamedTuple):
    digest: str
    children: tuple[Node, ...] = ()


def parent_of(nodes: tuple[Node, ...]) -> Node:
    return Node(sha256("".join(n.digest for n in nodes).encode()).hexdigest(), nodes)


def grow(digests: list[str], whole: bool) -> tuple[Node, int]:
    """The root of a block and its height: ``LEVELS``, or as low as one node allows where the block is a whole tree."""
    nodes, height = [Node(d) for d in digests], 0
    while len(nodes) > 1 or (height < LEVELS and not whole):
        nodes = [parent_of(tuple(nodes[i:i + RUN])) for i in range(0, len(nodes), RUN)]
        height += 1
    return nodes[0], height


def with_leaf(node: Node, height: int, at: int, digest: str) -> Node:
    """A version of the tree below ``node`` with another leaf at ``at``; nodes off the path to it are shared."""
    if height == 0:
        return Node(digest)
    i, rest = divmod(at, RUN ** (height - 1))
    copy = with_leaf(node.children[i], height - 1, rest, digest)
    return parent_of((*node.children[:i], copy, *node.children[i + 1:]))


def leaf_paths(node: Node, height: int, above: tuple[str, ...] = ()) -> Iterator[tuple[str, ...]]:
    """For each leaf, the digests left and right of its path at every level, lowest level first."""
    if height == 0:
        yield above
        return
    digests = [c.digest for c in node.children]
    for i, child in enumerate(node.children):
        yield from leaf_paths(child, height - 1, ("".join(digests[:i]), "".join(digests[i + 1:]), *above))


def climb(digest: str, path: tuple[str, ...]) -> str:
    """The root that ``digest`` leads to along ``path``."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        digest = sha256(f"{left}{digest}{right}".encode()).hexdigest()
    return digest


# ---------------------------------------------------------------- tables of blocks


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at``, a row's place in its ``tree``, and ``total``, the rows of that tree.

    Sorted ranges are numbered where they lie; only how many rows of a tree each
    range holds is summed up.
    """
    by = ["tree", *order]
    ranges = leaves.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*by, "tie").sortWithinPartitions(*by, "tie")
    placed = stored(ranges.drop("tie").withColumn("place", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("place", 33)))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
                    .select("tree", "part", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
                            F.sum("n").over(Window.partitionBy("tree")).alias("total")))
    return (placed.join(broadcast_if_small(starts, BROADCAST_STARTS), ["tree", "part"])
            .withColumn("at", F.col("before") + F.col("place") - F.col("first")).drop("part", "place", "first", "before"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """One stored row for every aligned block of a tree's ``nodes``, in order."""
    rest = [c for c in nodes.columns if c not in ("tree", "total")]
    return stored(nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"), "total")
                  .agg(F.sort_array(F.collect_list(F.struct("at", *(c for c in rest if c != "at")))).alias("nodes")))


def _roots(blocks: DataFrame) -> DataFrame:
    """Each block's root as a node of the next table of blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [grow([n["digest"] for n in nodes.as_py()], total.as_py() <= BLOCK)[0].digest
                     for total, nodes in zip(batch.column("total"), batch.column("nodes"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), batch.column("total"), pa.array(roots, pa.string())],
                                             names=["tree", "at", "total", "digest"])

    roots = map_batches(blocks, run, "tree string, at long, total long, digest string")
    return stored(roots.withColumn("total", F.ceil(F.col("total") / BLOCK)))


def _below(blocks: DataFrame, above: DataFrame, visit: Callable, schema: str) -> DataFrame:
    """``visit`` every block together with the ``path`` and ``root`` (and more) that its own root has in ``above``."""
    return map_batches(blocks.join(above.withColumnRenamed("at", "block"), ["tree", "block"]), visit, schema)


def _paths(nodes: DataFrame) -> DataFrame:
    """``tree``, ``at``, ``path`` and ``root`` of every node: the way from it to the root of its tree."""
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return nodes.select("tree", "at", F.array().cast("array<string>").alias("path"), F.col("digest").alias("root"))
    blocks = _blocks(nodes)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                top, height = grow([n["digest"] for n in row["nodes"]], row["total"] <= BLOCK)
                paths = [[*p, *row["path"]] for p in leaf_paths(top, height)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(paths), pa.string()), pa.array([n["at"] for n in row["nodes"]], pa.int64()),
                     pa.array(paths, pa.list_(pa.string())), pa.array([row["root"]] * len(paths), pa.string())],
                    names=["tree", "at", "path", "root"])

    return stored(_below(blocks, _paths(_roots(blocks)), visit, "tree string, at long, path array<string>, root string"))


def audit_rows(rows: DataFrame, key: str, tree: str, recorded: Column, present: Column) -> DataFrame:
    """Check every row against the manifest of the recorded rows.

    ``rows`` holds the recorded and the present values side by side, as a join of two
    copies of a table gives them; ``recorded`` and ``present`` are their
    :func:`row_digest`.  The rows of one ``tree`` value are ordered by ``key``, the
    trees by that value.  Returns ``key``, ``leaf`` (the recorded digest),
    ``subroot`` of its tree, ``root`` of the manifest, ``proof`` (the siblings on
    the way to the root: for each level, those to the left and those to the right),
    ``folded_root`` (the root of the version with the present row) and ``verified``
    (whether the two roots are equal).

    A null tree value is a tree of its own and comes first; so does a null key in its
    tree.  Rows that share a key are ordered by their digests; equal rows are leaves of
    their own.  An empty table has no rows and no root.
    """
    leaves = stored(rows.select(F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
                                F.col(key).alias("key"), recorded.alias("digest"), present.alias("now")))
    blocks = _blocks(_numbered(leaves, ["key", "digest"]))
    trunks = _paths(_roots(blocks))
    subroots = trunks.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("digest"))
    crown = _numbered(subroots, ["key"])
    crown = stored(crown.join(_paths(crown).withColumnRenamed("path", "crown").withColumnRenamed("root", "top"), ["tree", "at"])
                   .select(F.col("key").alias("tree"), "crown", "top"))
    above = trunks.join(broadcast_if_small(crown, BROADCAST_STARTS), "tree")

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("nodes")
            for i, row in enumerate(batch.drop_columns(["nodes"]).to_pylist()):
                members = keys[i].values
                leaf, now = members.field("digest").to_pylist(), members.field("now").to_pylist()
                top, height = grow(leaf, row["total"] <= BLOCK)
                beyond = (*row["path"], *row["crown"])
                proofs = [[*p, *beyond] for p in leaf_paths(top, height)]
                folded = [climb(with_leaf(top, height, at, digest).digest, beyond) for at, digest in enumerate(now)]
                n = len(leaf)
                yield pa.RecordBatch.from_arrays(
                    [members.field("key"), pa.array(leaf, pa.string()), pa.array([row["root"]] * n, pa.string()),
                     pa.array([row["top"]] * n, pa.string()), pa.array(proofs, pa.list_(pa.string())), pa.array(folded, pa.string()),
                     pa.array([f == row["top"] for f in folded], pa.bool_())],
                    names=[key, "leaf", "subroot", "root", "proof", "folded_root", "verified"])

    return _below(blocks, above, visit, f"`{key}` {rows.schema[key].dataType.simpleString()}, leaf string, subroot string, root string, "
                                        "proof array<string>, folded_root string, verified boolean")
