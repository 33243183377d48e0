"""Score the quality of documents without hand-made labels.

Several simple labellers look at a text and call it good, bad, or say nothing.
They overlap and err.  Expectation-maximisation over all documents estimates
how often each labeller gives each answer on good and on bad documents, and
with that the probability that a document is good.  As the labellers have few
answers, one count per combination of answers holds all that the estimate needs.

These probabilities are the labels from which a linear scorer over hashed
features learns to judge text directly.  It is fitted on at most
``TRAINING_ROWS`` documents, drawn by a hash of their ids; everything else uses
all documents.

Defined cases: texts without a word, null included, score 0 and are not kept;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_ROWS = 10_000
BUCKETS = 1 << 12         # hashed features
KEEP = 0.1                # least score of a document to keep: when in doubt it stays
CHUNK = 1 << 20           # characters handled at a time
ROUNDS = 100              # of expectation-maximisation
STEPS = 300               # of gradient descent
BAD, GOOD, SILENT = 0, 1, 2

_SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)


class Measure(NamedTuple):
    """A labeller: it calls a text good up to one value and bad from another; ``usual`` is that of plain prose."""

    name: str
    usual: float
    good: float
    bad: float


MEASURES = [
    Measure("symbols per character", 0.0, 0.01, 0.03),
    Measure("capitals per letter", 0.02, 0.1, 0.3),
    Measure("digits per character", 0.0, 0.05, 0.2),
    Measure("repeated word triples", 0.0, 0.05, 0.3),
    Measure("repeated lines", 0.0, 0.05, 0.3),
    Measure("lines without an end mark", 0.0, 0.1, 0.5),
    Measure("characters that are no letters", 0.19, 0.22, 0.3),
    Measure("distance from usual word length", 0.5, 1.0, 2.5),
]
USUAL_WORD_LENGTH = 5.0
FEW_WORDS = 20

_classes: list[np.ndarray] = []


def _character_class() -> np.ndarray:
    """Class of every code point."""
    if not _classes:
        def kind(c: str) -> int:
            return (_UPPER if c.isupper() else _LOWER if c.isalpha() else _DIGIT if c.isdigit() else
                    _SPACE if c.isspace() else _PUNCTUATION if c in ".,;:!?'\"()-–—‘’“”" else _SYMBOL)
        _classes.append(np.fromiter((kind(chr(c)) for c in range(0x110000)), np.int8, 0x110000))
    return _classes[0]


def _word_measures(text: str) -> tuple[float, ...]:
    """Share of repeated word triples and lines, of lines without an end mark, and the mean word length."""
    words = text.split()
    triples = len(words) - 2
    lines = [line for line in (part.rstrip() for part in text.split("\n")) if line]
    return (1 - len(set(zip(words, words[1:], words[2:]))) / triples if triples > 0 else 0.0,
            1 - len(set(lines)) / len(lines) if lines else 0.0,
            sum(line[-1] not in ".!?\"”" for line in lines) / max(len(lines), 1),
            sum(map(len, words)) / max(len(words), 1))


def measure(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the labellers' measures and the shares of its hashed features."""
    points = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le", "replace"), "<u4")
    sizes = np.array([len(t) + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), sizes)
    kind = _character_class()[points].astype(np.int64)
    counts = np.bincount(text * 6 + kind, minlength=len(texts) * 6).reshape(-1, 6)
    letters = counts[:, _LOWER] + counts[:, _UPPER]
    words = np.array([_word_measures(t) for t in texts]).reshape(-1, 4)
    measures = np.column_stack([
        counts[:, _SYMBOL] / sizes, counts[:, _UPPER] / np.maximum(letters, 1), counts[:, _DIGIT] / sizes,
        words[:, 0], words[:, 1], words[:, 2], 1 - letters / sizes, np.abs(words[:, 3] - USUAL_WORD_LENGTH)])
    # A few words say little: their measures are drawn towards the usual.
    usual = np.array([m.usual for m in MEASURES])
    evidence = counts[:, _SPACE, None] / (counts[:, _SPACE, None] + FEW_WORDS)
    measures = usual + (measures - usual) * evidence
    # Features: runs of three characters, letters by class only, and the measures in steps.
    shape = np.where(kind <= _DIGIT, kind, points.astype(np.int64) + 4)
    runs = (shape[:-2] * 73856093 ^ shape[1:-1] * 19349663 ^ shape[2:] * 83492791) * 2654435761 >> 7
    features = np.bincount(text[2:] * BUCKETS + runs % BUCKETS, minlength=len(texts) * BUCKETS).reshape(-1, BUCKETS)
    features = np.sqrt(features / (sizes[:, None] + 6 * FEW_WORDS)).astype(np.float32)
    steps = np.minimum(measures / [m.bad for m in MEASURES] * 4, 9).astype(np.int64)
    at = ((np.arange(len(MEASURES)) * 10 + steps + 1) * 2654435761 >> 7) % BUCKETS
    np.add.at(features, (np.arange(len(texts))[:, None], at), 0.5)
    return measures, features


def answers(measures: np.ndarray) -> np.ndarray:
    """The labellers' answers as one number per text, a digit to the base three for each labeller."""
    bad, good = (np.array([getattr(m, side) for m in MEASURES]) for side in ("bad", "good"))
    given = np.where(measures >= bad, BAD, np.where(measures <= good, GOOD, SILENT))
    return given @ 3 ** np.arange(len(MEASURES))


def fit_labellers(combinations: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that a document is good, per combination of answers.

    Expectation-maximisation from the majority's opinion; labellers are taken
    to err independently of each other.
    """
    given = combinations[:, None] // 3 ** np.arange(len(MEASURES)) % 3
    chosen = np.eye(3)[given]
    good = (1 + (given == GOOD).sum(1)) / (2 + (given != SILENT).sum(1))
    good = np.where((given == BAD).any(1), np.minimum(good, 0.5), good)
    for _ in range(ROUNDS):
        log_odds = 0.0
        for side, weight in ((1, good * counts), (-1, (1 - good) * counts)):
            rates = np.einsum("c,clo->lo", weight, chosen) + 1
            rates /= rates.sum(1, keepdims=True)
            log_odds = log_odds + side * (np.log(weight.sum() + 1) + np.einsum("clo,lo->c", chosen, np.log(rates)))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def fit_scorer(features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of a logistic model, the last one constant, with both classes of equal weight."""
    weight = np.where(good > 0.5, 0.5 / max((good > 0.5).sum(), 1), 0.5 / max((good <= 0.5).sum(), 1)).astype(np.float32)
    w, speed = np.zeros((2, features.shape[1] + 1), np.float32)
    for _ in range(STEPS):
        error = ((1 / (1 + np.exp(-(features @ w[:-1] + w[-1]))) - good) * weight).astype(np.float32)
        speed = 0.9 * speed - 1.0 * (np.append(error @ features, error.sum()) + 1e-5 * w)
        w = w + speed
    return w


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    for batch in batches:
        first, texts, size = 0, [], 0
        for i, text in enumerate(batch.column(1)):
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= CHUNK or len(texts) >= 500:
                yield batch.column(0).slice(first, len(texts)), texts
                first, texts, size = i + 1, [], 0
        if texts:
            yield batch.column(0).slice(first, len(texts)), texts


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, kept)`` of every document; the score is the probability that it is good."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    worded = rows.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))

    def vote(batches):
        counts: dict[int, int] = {}
        for _, texts in _chunks(batches):
            for combination, n in zip(*np.unique(answers(measure(texts)[0]), return_counts=True)):
                counts[int(combination)] = counts.get(int(combination), 0) + int(n)
        if counts:
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())],
                                             names=["combination", "n"])

    votes = (worded.mapInArrow(vote, "combination long, n long").groupBy("combination")
             .agg(F.sum("n").alias("n")).orderBy("combination").toArrow())
    combinations, counts = votes.column("combination").to_numpy(), votes.column("n").to_numpy()
    good = fit_labellers(combinations, counts)

    def prepare(batches):
        for _, texts in _chunks(batches):
            measures, features = measure(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(answers(measures)), pa.array([f.tobytes() for f in features.astype(np.float16)], pa.binary())],
                names=["combination", "features"])

    share = min(1.0, TRAINING_ROWS * 0.95 / max(int(counts.sum()), 1))
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit("quality")), 11) <= F.lit(share * (1 << 53))
    sample = (worded.filter(draw).mapInArrow(prepare, "combination long, features binary").limit(TRAINING_ROWS).toArrow())
    # Half precision on the way and one matrix here keep the sample small in the driver's memory.
    features = np.empty((sample.num_rows, BUCKETS), np.float32)
    for row, packed in zip(features, sample.column("features")):
        row[:] = np.frombuffer(packed.as_buffer(), np.float16)
    weights = fit_scorer(features, good[np.searchsorted(combinations, sample.column("combination").to_numpy())])

    def score(batches):
        for ids, texts in _chunks(batches):
            found = 1 / (1 + np.exp(-(measure(texts)[1] @ weights[:-1] + weights[-1]).astype(np.float64)))
            found = np.where([bool(t.strip(" \t\n\v\f\r")) for t in texts], found, 0.0)
            yield pa.RecordBatch.from_arrays([ids, pa.array(found), pa.array(found >= KEEP)],
                                             names=["doc_id", "score", "kept"])

    return rows.mapInArrow(score, rows.select("doc_id", F.lit(0.5).alias("score"), F.lit(True).alias("kept")).schema)


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_quality(spark.read.parquet(f"{root}/documents.parquet"))
