"""Groups of linked items."""

from __future__ import annotations

import random

import pytest

from opsledger.llm import near_links


def _groups(pairs):
    """Smallest member reachable from each node, by plain search."""
    least = {x: x for pair in pairs if pair[0] != pair[1] for x in pair}
    while True:
        before = dict(least)
        for a, b in pairs:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
        if least == before:
            return least


@pytest.mark.parametrize("task_links", [near_links.TASK_LINKS, 20])
def test_linked_nodes_share_a_label(spark, monkeypatch, task_links):
    dice = random.Random(5)
    pairs = [(dice.randrange(150), dice.randrange(150)) for _ in range(90)] + [(i, i + 1) for i in range(200, 240)]
    if task_links > len(pairs):     # fit one task: no rounds over all partitions
        monkeypatch.setattr(near_links, "connected_components", None)
    found = near_links.unite(spark.createDataFrame(pairs, "a long, b long").repartition(6), task_links)
    assert sorted(map(tuple, found.select("node", "label").collect())) == sorted(_groups(pairs).items())


def test_no_links(spark):
    assert near_links.unite(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
