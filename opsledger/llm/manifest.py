"""Merkle manifest of a data set: one root for all rows, and for each row a proof that it is among them.

Rows are the leaves of one tree per group (source), in order of their ids; the
groups' roots are the leaves of one more tree, whose root stands for the whole
data set.  A node is the SHA-256 of its up to three children.  A row's proof is
its siblings on the way up; whoever has the root can check a row with them.

Proofs share most of their nodes, so they are not looked up row by row.  A
tree's leaves are cut into blocks of neighbours.  Each block works out which
nodes its proofs need that do not follow from its own leaves, fetches these few
once, derives all others itself, and writes out the proofs of its rows.  Tasks
hold one block at a time, however large a group is.

Defined cases: nulls are told apart from empty text; rows without an id come
first, rows with equal ids follow by their digest; repeated rows are leaves of
their own; a group of one row has that row's digest as its root; an empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsledger.session import scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN = 3                     # children of a node
CLIMB = 6                   # levels that one pass over the nodes adds
BLOCK = FAN ** CLIMB        # leaves that are handled together
SLICE = 50_000              # rows that one task sorts
STEPS = "array<struct<before:string,after:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length so that no two rows read the same."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and a proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i:i + FAN]).encode()).hexdigest() for i in range(0, len(nodes), FAN)]


def missing_nodes(low: int, high: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and place of all nodes that proofs of the leaves ``low`` to ``high`` need and these leaves do not give."""
    level = 0
    while size > 1:
        left, right = low // FAN, -(-high // FAN)
        yield from ((level, place) for place in range(left * FAN, low))
        yield from ((level, place) for place in range(high, min(right * FAN, size)))
        low, high, size, level = left, right, -(-size // FAN), level + 1


def _levels(nodes: list[str], low: int, size: int, fetched: dict[tuple[int, int], str]) -> Iterator[tuple[int, list[str]]]:
    """Each level below the root: the place of its first known node and the nodes, fetched ones included."""
    level = 0
    while size > 1:
        left, high = low // FAN * FAN, low + len(nodes)
        right = min(-(-high // FAN) * FAN, size)
        nodes = [*(fetched[level, p] for p in range(left, low)), *nodes, *(fetched[level, p] for p in range(high, right))]
        yield left, nodes
        nodes, low, size, level = _parents(nodes), left // FAN, -(-size // FAN), level + 1


def _proofs(places: np.ndarray, levels: list[tuple[int, list[str]]], above: list[dict]) -> pa.Array:
    """Proof of the leaf at each place: the siblings before and after its ancestor on each level, then ``above``."""
    before, after, picks = [], [], []
    for level, (left, nodes) in enumerate(levels):
        picks.append(places // FAN ** level - left + len(before))
        for i in range(len(nodes)):
            run = i - i % FAN
            before.append("".join(nodes[run:i]))
            after.append("".join(nodes[i + 1:run + FAN]))
    for step in above:
        picks.append(np.full(len(places), len(before)))
        before.append(step["before"])
        after.append(step["after"])
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    chosen = np.array(picks, np.int64).reshape(len(picks), len(places)).T.ravel()
    return pa.ListArray.from_arrays(np.arange(len(places) + 1, dtype=np.int32) * len(picks), steps.take(pa.array(chosen)))


def _stored(table: DataFrame, name: str) -> DataFrame:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, a leaf's position in its tree, and ``size``, the tree's number of leaves."""
    leaves = _stored(leaves.withColumn("nth", F.monotonically_increasing_id()), "leaves")
    order = ["tree", *order, "nth"]     # the last column spreads repeated rows
    ordered = _stored(leaves.repartitionByRange(max(1, math.ceil(leaves.count() / SLICE)), *order)
                      .sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
                      .withColumn("slice", F.spark_partition_id()), "ordered-leaves")
    of_tree = Window.partitionBy("tree")
    slices = (ordered.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("tree", "slice", (F.sum("n").over(of_tree.orderBy("slice")) - F.col("n") - F.col("first")).alias("shift"),
                      F.sum("n").over(of_tree).alias("size")))
    return (ordered.join(slices, ["tree", "slice"]).withColumn("place", F.col("at") + F.col("shift"))
            .drop("nth", "at", "slice", "shift"))


def _block(place: str = "place") -> Column:
    return F.floor(F.col(place) / BLOCK).alias("block")


def _upper_nodes(placed: DataFrame) -> DataFrame:
    """``(tree, level, size, place, digest)`` of every root and of all nodes above the blocks of leaves."""
    longest = placed.agg(F.max("size")).first()[0] or 0
    nodes = placed.select("tree", F.lit(0).alias("level"), "size", "place", F.col("leaf").alias("digest"))
    found, reached = [], 0
    while True:
        def climb(table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            tree, level, size, place = (table.column(c)[0].as_py() for c in ("tree", "level", "size", "place"))
            nodes, rows = table.column("digest").to_pylist(), []
            start, top = level, level + CLIMB
            while True:
                # Nodes inside a block follow from its leaves; a pass's own first nodes are stored already.
                if size == 1 or level == top or 0 < start < level:
                    rows += [(tree, level, size, place + i, node) for i, node in enumerate(nodes)]
                if size == 1 or level == top:
                    break
                nodes, level, size, place = _parents(nodes), level + 1, -(-size // FAN), place // FAN
            return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.string()))], ["tree", "level", "size", "place", "digest"])

        above = _stored(nodes.groupBy("tree", _block()).applyInArrow(
            climb, "tree string, level int, size long, place long, digest string"), "tree-nodes")
        reached += CLIMB
        found.append(above)
        if longest <= FAN ** reached:
            break
        nodes = above.filter((F.col("level") == reached) & (F.col("size") > 1))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def _proved(placed: DataFrame, nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Leaves with their ``proof`` and the columns of ``above``: ``(tree, subroot, root, above)``."""
    blocks = placed.groupBy("tree", _block()).agg(F.max("size").alias("size"))

    def ask(batches):
        for batch in batches:
            rows = [(tree, block, level, place) for tree, block, size in zip(*(batch.column(i).to_pylist() for i in range(3)))
                    for level, place in missing_nodes(block * BLOCK, min((block + 1) * BLOCK, size), size)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.int64(), pa.int32(), pa.int64()))], names=["tree", "block", "level", "place"])

    fetched = (blocks.mapInArrow(ask, "tree string, block long, level int, place long")
               .join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
               .groupBy("tree", "block").agg(F.collect_list(F.struct("level", "place", "digest")).alias("fetched")))
    known = blocks.drop("size").join(fetched, ["tree", "block"], "left").join(above, "tree")
    known = known.toDF(*known.columns)      # both sides stem from ``placed``; new columns keep them apart
    leaves = placed.withColumn("block", _block())
    schema = StructType([*(f for f in placed.schema if f.name not in ("tree", "place", "size")),
                         *StructType.fromDDL(f"subroot string, root string, proof {STEPS}")])

    def expand(leaves: pa.Table, known: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("place")
        places, size = leaves.column("place").to_numpy(), leaves.column("size")[0].as_py()
        known = known.to_pylist()[0]
        fetched = {(n["level"], n["place"]): n["digest"] for n in known["fetched"] or ()}
        levels = list(_levels(leaves.column("leaf").to_pylist(), int(places[0]), size, fetched))
        leaves = leaves.select([f for f in schema.names if f in leaves.column_names])
        for name in ("subroot", "root"):
            leaves = leaves.append_column(name, pa.array([known[name]] * len(places), pa.string()))
        return leaves.append_column("proof", _proofs(places, levels, known["above"]))

    return leaves.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(expand, schema)


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "source",
                   carry: dict[str, Column] | None = None) -> DataFrame:
    """Every row's id and ``carry`` columns with ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``.

    ``proof`` lists, level by level, the siblings before and after the row's
    ancestor; :func:`folded_root` turns it and a leaf into the root again.
    """
    group = F.col(group_col).cast("string")
    leaves = docs.select(F.struct(F.col(id_col).alias(id_col), *[c.alias(n) for n, c in (carry or {}).items()]).alias("row"),
                         F.col(id_col).alias("id"), leaf_digest(*[F.col(f) for f in fields]).alias("leaf"),
                         F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"))   # null before all others
    leaves = _placed(leaves, ["id", "leaf"])
    nodes = _upper_nodes(leaves)
    roots = nodes.filter("size = 1").select("tree", F.col("digest").alias("leaf"))
    groups = _placed(roots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "leaf"), ["group"])
    top = _upper_nodes(groups)
    root = top.filter("size = 1").select("tree", F.col("digest").alias("subroot"), F.col("digest").alias("root"),
                                         F.array().cast(STEPS).alias("above"))
    of_group = _proved(groups, top, root).select(
        F.col("group").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("above"))
    return _proved(leaves, nodes, _stored(of_group, "group-proofs")).select("row.*", "leaf", "subroot", "root", "proof")
