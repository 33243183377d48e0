"""Hard negatives against plain scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opsledger.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, cell int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres, with copies (ties), and rows that take no part."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((4, 20))
    out = [(i, [float(x) for x in centres[i % 4] + rng.standard_normal(20) * 0.8], int(i % 3)) for i in range(300)]
    out += [(300 + i, out[i][1], (out[i][2] + i % 2) % 3) for i in range(40)]
    return out


def _expected(rows):
    ids, labels = (np.array([r[c] for r in rows]) for c in (0, 2))
    width = max(len(r[1]) for r in rows)
    numbers = np.array([[*np.floor(np.array(r[1]) * 256).astype(int), *[0] * (width - len(r[1]))] for r in rows])
    want = []
    for a in np.flatnonzero(ids % 10 == 0):
        scores = numbers @ numbers[a]
        order = np.lexsort((ids, -scores))
        other = order[labels[order] != labels[a]]
        for p in [p for p in order if labels[p] == labels[a] and p != a][:5]:
            fits = other[(50 * scores[p] <= 100 * scores[other]) & (100 * scores[other] <= 95 * scores[p])][:3]
            want += [(int(ids[a]), int(ids[p]), i + 1, int(ids[n]), int(scores[p]), int(scores[n])) for i, n in enumerate(fits)]
    return sorted(want)


@pytest.mark.parametrize("size", [1.0, 1e5])
def test_equals_scores_of_all_pairs(spark, rows, size, monkeypatch):
    monkeypatch.setattr(hn, "ANCHORS", 8)
    monkeypatch.setattr(hn, "CANDIDATES", 50)
    rows = [(i, [x * size for x in v], label) for i, v, label in rows] + [(999, [size] * 3, 0)]
    nothing = [(None, [1.0], 1), (10_000, None, 1), (10_010, [1.0], None), (10_020, [float("nan")], 1), (10_030, [None, 1.0], 1),
               (10_040, [float("inf")], 1), (10_050, [1e300], 1)]
    table = spark.createDataFrame([(*r, 1) for r in rows + nothing + rows[:3]], SCHEMA).repartition(3)
    found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows)
    assert hn.hard_negatives(table.filter("false"), F.col("vec_id") % 10 == 0).count() == 0


def test_looked_up_scores_are_inner_products():
    rng = np.random.default_rng(1)
    for top in (1, 100, 2 ** 28):
        a, c = rng.integers(-top, top + 1, (7, 16)), rng.integers(-top, top + 1, (9, 16))
        assert (hn.looked_up_scores(hn.bit_planes(c), hn.subset_sums(a)) == c @ a.T).all()
