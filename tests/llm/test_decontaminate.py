"""Benchmark matches against a plain search for every window."""

import random
import re

import numpy as np
import pytest

from opsledger.llm import decontaminate as dc


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _windows(items):
    windows = {}
    for item_id, text in items:
        words = _words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).add(item_id)
    return windows


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up texts of few words, so that passages recur by chance, with benchmark items planted whole and in part."""
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["a", "Bc", "d-e", "f9", "é", "g\n"]) for _ in range(n))
    items = [(i, prose(rng.choice([3, 9, 10, 11, 40]))) for i in range(12)]
    items += [(20, items[4][1]), (21, None), (22, " -!"), (None, prose(12)), (23, prose(900))]
    texts = [prose(n) for n in (0, 1, 5, 9, 10, 300, 5000)] + [prose(20) + " " + text + " " + prose(5) for _, text in items[:8] if text]
    texts += [items[4][1].upper(), items[4][1][:30], items[-1][1], None, "", "...", texts[5], "x" * 3000]
    docs = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, texts[5], "x", 1), (3, texts[3], "x", 1)]
    return (spark.createDataFrame(docs, "doc_id long, text string, items string, runs int").repartition(3),
            spark.createDataFrame(items, "item_id int, text string"))


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_search(tables, small, monkeypatch):
    if small:   # several passes over the documents, texts searched in parts
        for name, value in (("BLOCK_WORDS", 320), ("SHARD_WORDS", 100), ("SHARD_BYTES", 900)):
            monkeypatch.setattr(dc, name, value)
    docs, benchmark = tables
    windows = _windows([tuple(r) for r in benchmark.collect()])
    want, clean = [], 0
    for r in docs.collect():
        words, hit, items = _words(r.text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (found := windows.get(tuple(words[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    items |= found
        runs = [(i, next(j for j in range(i, len(words) + 1) if j not in hit)) for i in sorted(hit) if i - 1 not in hit]
        want.append((r.doc_id, len(words), len(hit), runs, sorted(str(i) for i in items if i is not None)))
        clean += not hit
    found = [(*r[:3], [tuple(run) for run in r.runs], r["items"]) for r in dc.benchmark_matches(docs, benchmark).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    kept = dc.without_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == clean


def test_empty_tables(tables):
    docs, benchmark = tables
    assert dc.benchmark_matches(docs.filter("false"), benchmark).count() == 0
    assert dc.benchmark_matches(docs, benchmark.filter("false")).filter("n_hit > 0").count() == 0


def test_suffixes_are_in_order():
    words = np.random.default_rng(1).integers(0, 3, 400).astype(np.uint64)
    for depth in (1, 2, 10, 33):
        places = dc.suffix_array(words, depth)
        suffixes = [tuple(words[p:p + depth]) for p in places]
        assert sorted(places) == list(range(400)) and suffixes == sorted(suffixes)
