"""Cut vertices (articulation points) of an undirected graph held as an edge table.

Depth-first search does not distribute, so this follows the parallel
biconnectivity method of Tarjan and Vishkin (SIAM J. Computing, 1985) with
DataFrame joins and aggregates:

1. A breadth-first forest grown from the smallest vertex of every component.
   Each vertex keeps its root path; rounds grow with the graph's diameter.
2. Subtree sizes, preorder numbers and, for every vertex, the least and
   greatest preorder number reachable from its subtree through one non-tree
   edge (``low`` / ``high``), all computed by exploding root paths and
   aggregating: a vertex with a huge subtree is combined map-side.
3. An auxiliary graph whose vertices are the tree edges (named by their child)
   links two tree edges that lie on a common cycle.  Its components are the
   biconnected blocks; a vertex is a cut vertex when its tree edges fall into
   two or more blocks.

Iterative state is checkpointed to the session's checkpoint folder every
round, so lineage stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.operators.scans import id_bucket, running_sum_before
from opsledger.session import checkpoint_root


def _persist(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def undirected_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges ``(a, b)`` with ``a < b``; self-loops and NULL ends dropped."""
    e = edges.select(F.col(src).alias("_s"), F.col(dst).alias("_d")).filter(
        F.col("_s").isNotNull() & F.col("_d").isNotNull() & (F.col("_s") != F.col("_d")))
    return e.select(F.least("_s", "_d").alias("a"), F.greatest("_s", "_d").alias("b")).distinct()


def _both_ways(und: DataFrame) -> DataFrame:
    return und.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        und.select(F.col("b").alias("src"), F.col("a").alias("dst")))


def bfs_forest(und: DataFrame) -> DataFrame:
    """Per vertex: ``path`` from its component's smallest vertex (the root) down to itself.

    A vertex's parent is its smallest neighbour one level closer to the root.
    Each round every vertex takes the least (root, level, parent) offered by a
    neighbour; the state stops changing after about diameter + depth rounds.
    """
    arcs = _both_ways(und)
    state = _persist(arcs.select(F.col("src").alias("v")).distinct()
                     .select("v", F.array("v").alias("path")))
    while True:
        offers = (arcs.join(state.select(F.col("v").alias("src"), "path"), "src")
                  .select(F.col("dst").alias("v"), F.array_append("path", F.col("dst")).alias("path"),
                          F.lit(None).cast("array<long>").alias("_old")))
        # The vertex's own row carries its current path, so a round knows what changed.
        candidates = state.select("v", "path", F.col("path").alias("_old")).unionByName(offers)
        rank = F.struct(F.col("path")[0], F.size("path"), F.get("path", F.size("path") - 2))
        best = _persist(candidates.groupBy("v").agg(F.min_by("path", rank).alias("path"),
                                                    F.max("_old").alias("_old"))
                        .withColumn("_changed", F.col("_old").isNull() | (F.col("path") != F.col("_old")))
                        .drop("_old"))
        changed = best.filter("_changed").limit(1).count()
        state = best.drop("_changed")
        if changed == 0:
            return state


def connected_components(vertices: DataFrame, arcs: DataFrame) -> DataFrame:
    """``(v, label)`` with label = smallest vertex of its component.

    ``vertices`` has column ``v``; ``arcs`` has ``src``, ``dst`` in both
    directions.  Each round takes the least label among a vertex and its
    neighbours, then jumps once more through the label's own label (pointer
    jumping), so a long chain settles in far fewer rounds than its length.
    A label is always a vertex of the same component and only decreases.
    """
    labels = _persist(vertices.select("v", F.col("v").alias("label")))
    while True:
        offers = arcs.join(labels.select(F.col("v").alias("src"), "label"), "src").select(
            F.col("dst").alias("v"), "label")
        hooked = labels.unionByName(offers).groupBy("v").agg(F.min("label").alias("label"))
        jumped = (hooked.join(hooked.select(F.col("v").alias("label"), F.col("label").alias("_next")),
                              "label", "left")
                  .select("v", F.least("label", F.coalesce("_next", "label")).alias("label")))
        best = _persist(jumped.join(labels.select("v", F.col("label").alias("_old")), "v")
                        .withColumn("_changed", F.col("label") != F.col("_old")).drop("_old"))
        changed = best.filter("_changed").limit(1).count()
        labels = best.drop("_changed")
        if changed == 0:
            return labels


def articulation_points(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Vertices whose removal disconnects their component; returns column ``v``.

    Repeated edges count once and self-loops are ignored.  The graph may have
    any number of components.
    """
    und = _persist(undirected_edges(edges, src, dst))
    forest = bfs_forest(und)
    tree = forest.select("v", F.size("path").alias("depth"),
                         F.get("path", F.size("path") - 2).alias("parent"))
    # Every (ancestor, descendant) pair, the vertex itself included.
    lineage = forest.select(F.col("v").alias("u"), F.explode("path").alias("a"))
    size = lineage.groupBy("a").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed("a", "v")
    children = tree.filter(F.col("parent").isNotNull()).join(size, "v")
    # Siblings in vertex order; a child's preorder offset is 1 + sizes of earlier siblings.
    offsets = running_sum_before(children, ["parent"], ["v"], id_bucket("v"), F.col("size"), "_earlier")
    offsets = offsets.select("v", (F.col("_earlier") + 1).alias("offset"))
    pre = (lineage.join(offsets.withColumnRenamed("v", "a"), "a")
           .groupBy("u").agg(F.sum("offset").alias("pre")).withColumnRenamed("u", "v"))
    nodes = _persist(tree.join(size, "v").join(pre, "v", "left")
                     .withColumn("pre", F.coalesce("pre", F.lit(0)).cast("long")))
    arcs = _both_ways(und)
    tree_arcs = nodes.filter(F.col("parent").isNotNull()).select(
        F.col("v").alias("src"), F.col("parent").alias("dst"))
    non_tree = (arcs.join(tree_arcs, ["src", "dst"], "left_anti")
                .join(tree_arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                      ["src", "dst"], "left_anti"))
    npre = nodes.select(F.col("v").alias("dst"), F.col("pre").alias("_p"))
    local = (non_tree.join(npre, "dst").groupBy("src")
             .agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi")).withColumnRenamed("src", "v"))
    local = (nodes.select("v", "pre").join(local, "v", "left")
             .select("v", F.least("pre", F.coalesce("_lo", "pre")).alias("_lo"),
                     F.greatest("pre", F.coalesce("_hi", "pre")).alias("_hi")))
    reach = (lineage.join(local.withColumnRenamed("v", "u"), "u")
             .groupBy("a").agg(F.min("_lo").alias("low"), F.max("_hi").alias("high"))
             .withColumnRenamed("a", "v"))
    nodes = _persist(nodes.join(reach, "v"))
    # Auxiliary graph over tree edges, each named by its child vertex.
    n = nodes.select("v", "pre", "size")
    ends = (non_tree.filter(F.col("src") < F.col("dst"))
            .join(n.select(F.col("v").alias("src"), F.col("pre").alias("ps"), F.col("size").alias("ss")), "src")
            .join(n.select(F.col("v").alias("dst"), F.col("pre").alias("pd"), F.col("size").alias("sd")), "dst"))
    unrelated = (F.col("ps") + F.col("ss") <= F.col("pd")) | (F.col("pd") + F.col("sd") <= F.col("ps"))
    links_cycle = ends.filter(unrelated).select("src", "dst")
    child = nodes.filter(F.col("parent").isNotNull()).select("v", "parent", "low", "high")
    parent = nodes.filter(F.col("depth") > 1).select(
        F.col("v").alias("parent"), F.col("pre").alias("_pp"), F.col("size").alias("_sp"))
    links_tree = (child.join(parent, "parent")
                  .filter((F.col("low") < F.col("_pp")) | (F.col("high") >= F.col("_pp") + F.col("_sp")))
                  .select(F.col("v").alias("src"), F.col("parent").alias("dst")))
    links = links_cycle.unionByName(links_tree)
    aux_arcs = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    blocks = connected_components(child.select("v"), aux_arcs)
    incident = (blocks.select("v", "label")
                .unionByName(blocks.join(child.select("v", "parent"), "v")
                             .select(F.col("parent").alias("v"), "label")))
    return (incident.groupBy("v").agg(F.count_distinct("label").alias("_blocks"))
            .filter(F.col("_blocks") >= 2).select("v"))
