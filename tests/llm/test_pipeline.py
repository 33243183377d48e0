"""The whole corpus pipeline on made-up documents, and the source mix against plain arithmetic."""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from opsledger.llm import source_mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int"


def _prose(rng, n):
    return " ".join("".join(rng.choice("aeioubcdrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_whole_pipeline(spark, tmp_path):
    rng = random.Random(8)
    clean = [_prose(rng, rng.randint(60, 200)) for _ in range(40)]
    texts = [*clean, clean[0], clean[1].replace(" ", "\n"), clean[2] + " more", "12 34 !!", "", None]
    rows = [(i, t, "en" if i % 3 else None, "ab"[i % 2], None, 1) for i, t in enumerate(texts)]
    root = _write(spark, rows, tmp_path)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    copies = [{0, 40}, {1, 41}, {2, 42}]
    some_letter = set(range(43))
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, root).write.parquet(f"{root}/{step}")
        found = spark.read.parquet(f"{root}/{step}")
        assert found.columns == docs.columns, name
        docs = found
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) >= set(range(3, 40)) and set(ids) <= some_letter, name
        assert [len(group & set(ids)) for group in copies] == [[2, 2, 2], [1, 1, 2], [1, 1, 1]][step], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    result = corpus_pipeline.run(spark, root).collect()
    assert result and all(r.text == kept[r.doc_id] for r in result)
    words = {source: sum(len(r.text.split()) for r in result if r.doc_id % 2 == i) for i, source in enumerate("ab")}
    assert words["a"] > words["b"] > 0


@pytest.mark.parametrize("rows", [[], [(None,) * 6], [(1, None, None, None, None, None), (2, "", "en", "a", 0, 1)]],
                         ids=["empty", "null row", "no text"])
def test_pipeline_without_texts(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, _write(spark, rows, tmp_path)).count() == 0


def test_mix_targets_like_plain_arithmetic(spark):
    rng = random.Random(9)
    rows = [(i, _prose(rng, rng.randint(0, 60)), None, rng.choice(["a", "b", "c", "é", "Z", None, "b", "b", "b"]), None, 1)
            for i in range(400)]
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text))
    sources = sorted({r[3] for r in rows if r[3] is not None}) + [None]
    sizes = {s: sum(size(r[1]) for r in rows if r[3] == s) for s in sources}
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    full: set = set()
    while True:
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        shares = {s: rest * weight[s] / sum(weight[t] for t in sources if t not in full) for s in sources if s not in full}
        above = {s for s, share in shares.items() if share > 2 * sizes[s]}
        if not above:
            break
        full |= above
    target = {s: shares.get(s, 2 * sizes[s]) for s in sources}
    found = {r.doc_id: r for r in source_mix.mix_plan(spark.createDataFrame(rows, SCHEMA)).collect()}
    taken = dict.fromkeys(sources, 0)
    for doc_id, text, _, source, _, _ in rows:
        r = found[doc_id]
        assert (r.size, r.source_size) == (size(text), sizes[source]) and r.target == pytest.approx(target[source])
        taken[source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 120 for s in sources)
