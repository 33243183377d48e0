"""Find all links between similar items without listing the pairs inside tight groups.

Hashing puts similar items under common keys.  A key shared by a third of all
items would give far too many pairs, so items are first gathered into *balls*:
every item is compared with the leader of each of its keys, and items within
half the linking distance of a leader are all linked with each
other by the triangle inequality; no pair of them needs a look.  The leader of a key is
the item that meets most others under all its keys: the text that others were
copied from is closer to the copies than they are to each other.  Only balls that
meet under some key are compared, centre with centre: beyond twice the linking
distance no members can be linked, and for the rest the members are compared.

Where it only matters which items are connected (``connect``), links with the
leaders are united first, and items that are connected by then are not compared
any more.  What a large key leaves is not paired up row by row: its items are
packed into blocks by what they are connected to, and a task compares
two whole blocks and hands on one link for each two groups that it joins.

Similarity must stem from a metric (Jaccard distance, angle).  Joins are keyed
by node or key and free to be split by Spark where one side is skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.operators.graph import connected_components
from opsledger.session import checkpoint_root

PAIRS_AT_ONCE = 4096
CROWD = 64               # nodes under a key from which on they are compared in blocks
BLOCK = 512              # nodes of a block
BLOCK_BYTES = 1 << 23    # and the size of their items
TASK_LINKS = 1 << 17     # links that one task unites


class Bounds(NamedTuple):
    """Similarities at a link's distance and at half, one and a half and two times that distance."""

    link: float
    tight: float
    near: float
    loose: float


class Links(NamedTuple):
    """``balls``: ``(node, centre)`` of every node that shares a key; ``links``: ``(a, b)`` between balls."""

    balls: DataFrame
    links: DataFrame


def _measured(pairs: DataFrame, items: DataFrame, similarity: Callable, least: float) -> DataFrame:
    """``(a, b, sim)`` of the pairs with at least the given similarity."""
    both = (pairs.join(items.select(F.col("node").alias("a"), F.col("item").alias("item_a")), "a")
            .join(items.select(F.col("node").alias("b"), F.col("item").alias("item_b")), "b")
            .select("a", "b", "item_a", "item_b"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAIRS_AT_ONCE):
                part = batch.slice(start, PAIRS_AT_ONCE)
                found = np.asarray(similarity(part.column(2), part.column(3)), np.float64)
                keep = np.flatnonzero(found >= least)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(keep)), part.column(1).take(pa.array(keep)), pa.array(found[keep])],
                    names=["a", "b", "sim"])

    return both.mapInArrow(measure, "a long, b long, sim double")


def _led(postings: DataFrame, items_of: Callable, similarity: Callable, link: float) -> tuple[DataFrame, ...]:
    """Postings under shared keys, how many others each node meets, the items, and the links with the leaders of keys."""
    checkpoint_root(postings.sparkSession)
    sizes = postings.groupBy("key").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    shared = postings.join(sizes, "key").checkpoint()
    met = shared.groupBy("node").agg(F.sum("size").alias("met")).checkpoint()
    items = items_of(met.select("node")).checkpoint()
    leaders = (shared.select("node", "key").join(met, "node").groupBy("key")
               .agg(F.max(F.struct("met", "node")).alias("leader")))
    to_leader = (shared.select("node", "key").join(leaders.select("key", F.col("leader.node").alias("leader")), "key")
                 .filter("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct())
    return shared, met, items, _measured(to_leader, items, similarity, link).checkpoint()


def find_links(postings: DataFrame, items_of: Callable[[DataFrame], DataFrame], similarity: Callable,
               bounds: Bounds) -> Links:
    """Links between the nodes of ``postings`` (``node, key``).

    ``items_of(nodes)`` returns ``(node, item)`` for the nodes that share a key
    with another; ``similarity`` takes two Arrow arrays of items.
    """
    shared, met, items, star = _led(postings, items_of, similarity, bounds.link)
    nodes = met.select("node")
    centres = (star.filter(F.col("sim") >= bounds.tight).join(met.withColumnRenamed("node", "b"), "b")
               .groupBy(F.col("a").alias("node")).agg(F.max(F.struct("met", "b"))["b"].alias("centre")))
    balls = nodes.join(centres, "node", "left").select("node", F.coalesce("centre", "node").alias("centre"))
    balls = balls.checkpoint()
    meeting = shared.select("key", "node").join(balls, "node").select("key", "centre").distinct()
    ball_pairs = (meeting.select("key", F.col("centre").alias("a")).join(meeting.select("key", F.col("centre").alias("b")), "key")
                  .filter("a < b").select("a", "b").distinct())
    near = _measured(ball_pairs, items, similarity, bounds.loose)
    # Two balls of one item each are done with; others are opened.
    crowds = balls.groupBy("centre").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("only"))
    crowds = crowds.filter("n > 1 or only != centre").select("centre", F.lit(True).alias("crowd"))
    judged = (near.join(crowds.toDF("a", "crowd_a"), "a", "left").join(crowds.toDF("b", "crowd_b"), "b", "left")
              .withColumn("single", F.coalesce("crowd_a", "crowd_b").isNull()).select("a", "b", "sim", "single").checkpoint())
    opened = judged.filter("not single")
    # Only members near the other ball's centre can have a link into that ball.
    to_ball = opened.select(F.col("a").alias("centre"), "b").unionByName(
        opened.select(F.col("b").alias("centre"), F.col("a").alias("b")))
    edge = (_measured(to_ball.join(balls.select("centre", F.col("node").alias("a")), "centre").select("a", "b"),
                      items, similarity, bounds.near)
            .join(balls.select(F.col("node").alias("a"), F.col("centre").alias("ball")), "a")
            .select("a", "ball", F.col("b").alias("other")).checkpoint())
    members = (edge.filter("ball < other").join(
        edge.select(F.col("a").alias("b"), F.col("ball").alias("other"), F.col("other").alias("ball")), ["ball", "other"])
        .select("a", "b"))
    links = _measured(members, items, similarity, bounds.link).select("a", "b")
    links = links.unionByName(judged.filter(F.col("single") & (F.col("sim") >= bounds.link)).select("a", "b"))
    return Links(balls.select("node", "centre"), links.checkpoint())


def _blocks(members: DataFrame) -> DataFrame:
    """``(block, crowd, label_from, label_to, labels, nodes, items)``: nodes of a crowd, packed together by label.

    Blocks hold about ``BLOCK`` nodes or ``BLOCK_BYTES`` of items, however many partitions there are; a label that
    fills several blocks has them to itself.
    """
    parts = lambda count, size: F.ceil(F.greatest(F.col(count) / BLOCK, F.col(size) / BLOCK_BYTES))
    labels = members.groupBy("crowd", "label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("item")).alias("bytes"))
    crowds = labels.groupBy("crowd").agg(F.sum("n").alias("crowd_n"), F.sum("bytes").alias("crowd_bytes"))
    own, common = parts("n", "bytes"), parts("crowd_n", "crowd_bytes")
    slots = labels.join(crowds, "crowd").select("crowd", "label", F.when(own > 1, own).alias("own"), common.alias("common"))
    slot = F.when(F.col("own").isNotNull(), F.struct("label", F.pmod(F.xxhash64("node"), "own").alias("part"))).otherwise(
        F.struct(F.lit(None).cast("long").alias("label"), F.pmod(F.xxhash64("label"), "common").alias("part")))
    return (members.join(slots, ["crowd", "label"]).groupBy("crowd", slot.alias("slot"))
            .agg(F.min("label").alias("label_from"), F.max("label").alias("label_to"),
                 F.collect_list(F.struct("label", "node", "item")).alias("m"))
            .select(F.monotonically_increasing_id().alias("block"), "crowd", "label_from", "label_to",
                    F.col("m.label").alias("labels"), F.col("m.node").alias("nodes"), F.col("m.item").alias("items")))


def connect(postings: DataFrame, items_of: Callable[[DataFrame], DataFrame], similarity: Callable, compare: Callable,
            link: float) -> DataFrame:
    """``(node, label)``: the smallest node reachable from each node that shares a key, over links of nodes that share one.

    As in :func:`find_links`; ``compare`` takes two lists of items and returns the matrix of their similarities.
    """
    shared, met, items, star = _led(postings, items_of, similarity, link)
    star = star.select("a", "b")
    labels = (met.select("node").join(unite(star), "node", "left")
              .select("node", F.coalesce("label", "node").alias("label")).checkpoint())
    open_keys = shared.join(labels, "node").groupBy("key").agg(
        F.first("size").alias("size"), F.min("node").alias("first"), (F.min("label") != F.max("label")).alias("open")).filter("open")
    meeting = (shared.select("key", "node").join(open_keys.select("key", "size", "first"), "key").join(labels, "node")
               .checkpoint())
    few = meeting.filter(F.col("size") <= CROWD)
    pairs = (few.select("key", F.col("node").alias("a"), F.col("label").alias("label_a"))
             .join(few.select("key", F.col("node").alias("b"), F.col("label").alias("label_b")), "key")
             .filter("a < b and label_a != label_b").select("a", "b").distinct())
    links = _measured(pairs, items, similarity, link).select("a", "b")
    # Large keys mostly hold the same nodes, so nodes that meet under any of them form one crowd.
    many = meeting.filter(F.col("size") > CROWD).select(F.col("node").alias("a"), F.col("first").alias("b"))
    crowds = unite(many).select("node", F.col("label").alias("crowd"))
    blocks = _blocks(crowds.join(labels, "node").join(items, "node")).checkpoint()
    names = blocks.select("block", "label_from", "label_to", "crowd")
    left, right = (names.toDF(f"block_{s}", f"from_{s}", f"to_{s}", "crowd") for s in "ab")
    # Two blocks of one and the same label have nothing to add.
    meets = (F.col("block_a") <= F.col("block_b")) & ((F.least("from_a", "from_b") != F.greatest("to_a", "to_b")))
    block_pairs = left.join(right, "crowd").filter(meets).select("block_a", "block_b")
    for side in "ab":
        block_pairs = block_pairs.join(blocks.select(*[F.col(c).alias(f"{c}_{side}") for c in ("block", "labels", "nodes", "items")]),
                                       f"block_{side}")

    def join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].values for c in batch.schema.names if not c.startswith("block")}
                (label_a, node_a), (label_b, node_b) = ((row[f"labels_{s}"].to_numpy(), row[f"nodes_{s}"].to_numpy()) for s in "ab")
                a, b = np.nonzero((compare(row["items_a"], row["items_b"]) >= link) & (label_a[:, None] != label_b))
                once = np.unique(np.stack([label_a[a], label_b[b]]), axis=1, return_index=True)[1]
                yield pa.RecordBatch.from_arrays([pa.array(node_a[a[once]]), pa.array(node_b[b[once]])], names=["a", "b"])

    crowded = block_pairs.select("labels_a", "nodes_a", "items_a", "labels_b", "nodes_b", "items_b").mapInArrow(
        join_groups, "a long, b long")
    return unite(star.unionByName(links).unionByName(crowded).checkpoint())


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a task's links: every node once, with its group's smallest node."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    roots = [(x, root(x)) for x in parent]
    if roots:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*roots)], names=["a", "b"])


def unite(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``(node, label)``: the smallest node reachable over ``links`` (``a, b``) from each node in them.

    Links are first united within tasks, which leaves fewer links than nodes
    per task.  What is left is dealt to as many tasks as it fills; rounds across
    tasks follow only if it fills more than one.
    """
    united = links.filter("a != b").mapInArrow(_joined, "a long, b long").filter("a != b").checkpoint()
    tasks = -(-united.count() // task_links)
    if tasks <= 1:
        return united.coalesce(1).mapInArrow(_joined, "a long, b long").toDF("node", "label").checkpoint()
    united = united.coalesce(tasks).mapInArrow(_joined, "a long, b long").filter("a != b").distinct().checkpoint()
    arcs = united.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    arcs = arcs.unionByName(united.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    return (connected_components(arcs.select(F.col("src").alias("v")).distinct(), arcs)
            .select(F.col("v").alias("node"), "label"))


def group_linked(found: Links) -> DataFrame:
    """``(node, label)``: the smallest node reachable from each node that has a link."""
    return unite(found.links.unionByName(found.balls.select(F.col("node").alias("a"), F.col("centre").alias("b"))))
