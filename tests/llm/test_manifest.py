"""Merkle manifest against a plain model that builds every tree in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from opsledger.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, tree int"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root and, per leaf, the siblings before and after its ancestor on every level."""
    nodes, own, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, proof in enumerate(proofs):
            run = own[i] // 3 * 3
            proof.append(("".join(nodes[run:own[i]]), "".join(nodes[own[i] + 1:run + 3])))
            own[i] //= 3
        nodes = [_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.fixture(scope="module")
def docs(spark):
    """A large source, small ones, nulls, repeated rows and columns named like the operator's own."""
    rows = [(i, "big", "en", i % 7, f"text {i}\né", "x", 1) for i in range(2500)]
    rows += [(5, None, None, None, None, None, None), (None, None, None, 0, "", "x", 1), (None, "", None, 1, "a", "x", 1),
             (7, "é", "de", 2, "b", "x", 1), (8, "~", "de", 2, "b", "x", 1), (9, "~", "de", 2, "b", "x", 1), (9, "~", "de", 2, "b", "x", 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_manifest_equals_plain_trees(docs):
    def leaf(r):
        return _hash(*["-" if r[f] is None else f"{len(str(r[f]).encode())}:{r[f]}" for f in manifest.FIELDS])

    groups = {}
    for r in docs.collect():
        groups.setdefault(r.source, []).append(r)
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    for s in sources:
        groups[s].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
    trees = [_tree([leaf(r) for r in groups[s]]) for s in sources]
    root, above = _tree([subroot for subroot, _ in trees])
    want = [(r.doc_id, leaf(r), subroot, root, proof + top) for s, (subroot, proofs), top in zip(sources, trees, above)
            for r, proof in zip(groups[s], proofs)]
    found = [(*r[:4], [tuple(step) for step in r.proof]) for r in manifest.build_manifest(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_changed_rows_do_not_fold_to_the_root(docs):
    text = F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))     # made-up damage
    received = manifest.leaf_digest(*[text if f == "text" else F.col(f) for f in manifest.FIELDS])
    proved = manifest.build_manifest(docs, carry={"received": received})
    found = proved.select("doc_id", (manifest.folded_root(F.col("received"), F.col("proof")) == F.col("root")).alias("same"))
    assert all(r.same == (r.doc_id is None or r.doc_id % 2 == 1) for r in found.collect())


def test_missing_nodes_are_those_that_leaves_do_not_give():
    assert list(manifest.missing_nodes(3, 6, 10)) == [(1, 0), (1, 2), (2, 1)]
    assert list(manifest.missing_nodes(0, 10, 10)) == []
    assert list(manifest.missing_nodes(4, 5, 5)) == [(0, 3), (1, 0)]


def test_empty_table(docs):
    assert manifest.build_manifest(docs.filter("false")).count() == 0
