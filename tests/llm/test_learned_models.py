"""Learned models against known truth: labeller estimates, and accuracy on texts that were not learned from."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from opsledger.llm import language_mix, quality_score


def test_labellers_with_known_errors():
    # Made-up answers: each labeller is silent on 20 % of the texts and else right with a rate of its own.
    rng = np.random.default_rng(5)
    n, right = 60_000, np.array([0.95, 0.9, 0.9, 0.85, 0.85, 0.8, 0.8, 0.75])
    good = rng.random(n) < 0.7
    answer = np.where(rng.random((n, 8)) < right, good[:, None], ~good[:, None]).astype(int)
    answer = np.where(rng.random((n, 8)) < 0.2, quality_score.SILENT, answer)
    numbers, which, counts = np.unique(answer @ 3 ** np.arange(8), return_inverse=True, return_counts=True)
    found = quality_score.fit_labellers(numbers, counts)[which]
    weight = np.log(right / (1 - right))
    odds = np.log(0.7 / 0.3) + ((answer == quality_score.GOOD) * weight - (answer == quality_score.BAD) * weight).sum(1)
    best = 1 / (1 + np.exp(-odds))
    assert np.abs(found - best).mean() < 0.02
    assert ((found > 0.5) == good).mean() > ((best > 0.5) == good).mean() - 0.005


def _sentences(rng, letters, n):
    word = lambda: "".join(rng.choice(letters) for _ in range(rng.randint(3, 7)))
    return " ".join(" ".join(word() for _ in range(8)).capitalize() + "." for _ in range(n))


def test_quality_tells_prose_from_debris(spark):
    rng = random.Random(1)
    debris = lambda: " ".join(rng.choice(["|||", "$$#", "MENU", "404", "{};", "><", "CLICK", "0x1F"]) for _ in range(80))
    rows = [(i, debris() if i % 5 == 0 else _sentences(rng, "aeioubcdrstlmn", rng.randint(5, 30))) for i in range(600)]
    found = quality_score.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 600 and sum(r.kept == (r.doc_id % 5 != 0) for r in found) >= 594


def test_languages_of_texts_not_learned_from(spark):
    # Made-up languages that share half of their letters.
    rng = random.Random(2)
    letters = {"aa": "aeioubcd", "bb": "aeiorstl", "cc": "ouyabcst"}
    rows = [(i, _sentences(rng, letters[lang], rng.randint(3, 20)), lang) for i, lang in enumerate(list(letters) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_mix.learn_languages(docs.filter("doc_id % 4 != 0"))
    held_out = language_mix.identify_languages(docs.filter("doc_id % 4 = 0").withColumn("lang", F.lit(None).cast("string")), model)
    found = {r.doc_id: r.lang_pred for r in held_out.collect()}
    assert len(found) == 75 and sum(found[i] == rows[i][2] for i in found) >= 74
