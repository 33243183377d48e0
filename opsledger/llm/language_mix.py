"""Identify the languages of documents as mixtures.

Every language is a distribution over letter trigrams, learned by counting
labelled documents.  A document is taken as a mixture: each of its words is
written in one language, and expectation-maximisation finds the proportions
that make its words most likely.  More languages always fit a text better, so
the set of languages is chosen by penalised likelihood; the document's language
is the largest part of the chosen mixture and its score is that part.

The model has ``BUCKETS`` hashed trigrams per language, however large the
corpus, and is the only thing that reaches the driver.

Defined cases: null texts and texts without a letter are ``UNDETERMINED`` with
score 0, as is everything when no labelled text was given to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsledger.llm.batches import small_text_batches

UNDETERMINED = "und"
BUCKETS = 1 << 16        # hashed trigrams per language
SMOOTHING = 0.5          # added to every trigram count
ROUNDS = 8               # expectation-maximisation rounds
PENALTY = 4.0            # log-likelihood per word count's logarithm that a further language must gain
CHUNK = 1 << 21          # characters handled at a time

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def has_letter(text: Column) -> Column:
    """Whether a text has a letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


class Words(NamedTuple):
    """Trigrams of several texts: bucket per letter, first letter per word, text per word."""

    buckets: np.ndarray
    starts: np.ndarray
    text: np.ndarray


def words_of(texts: list[str]) -> Words:
    """Split lower-cased texts into words; every letter gives the trigram around it."""
    lowered = [t.lower() for t in texts]
    points = np.frombuffer((" " + " ".join(lowered) + " ").encode("utf-32-le", "replace"), "<u4")
    ends = np.cumsum([len(t) + 1 for t in lowered])
    letter = _is_letter()[points]
    points = np.where(letter, points, 0).astype(np.uint32)
    at = np.flatnonzero(letter)
    mixed = (points[at - 1] * np.uint32(0x9E3779B1)) ^ (points[at] * np.uint32(0x85EBCA77)) ^ (
        points[at + 1] * np.uint32(0xC2B2AE3D))
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    starts = np.flatnonzero(~letter[at - 1])
    return Words((mixed >> np.uint32(16)).astype(np.int64), starts,
                 np.searchsorted(ends, at[starts] - 1, side="right"))


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about ``CHUNK`` characters together, with the index of the first."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(text or "")
        size += len(held[-1])
        if size >= CHUNK:
            yield first, held
            first, held, size = i + 1, [], 0
    if held:
        yield first, held


class LanguageModel(NamedTuple):
    """Trigram log-probabilities, one column per language."""

    languages: list[str]
    log_p: np.ndarray


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count trigrams of all labelled documents; rows without text or label are left out."""
    small_text_batches(docs.sparkSession)
    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            texts = np.array(batch.column(1).to_pylist(), object)
            for lang in set(langs):
                total = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for _, part in _chunks(list(texts[langs == lang])):
                    total += np.bincount(words_of(part).buckets, minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(total[seen])],
                names=["lang", "bucket", "n"])

    counted = (labelled.mapInArrow(count, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    found = np.array(counted.column("lang").to_pylist(), object)
    languages = sorted(set(found))
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    column = np.searchsorted(np.array(languages, object), found) if languages else np.zeros(0, int)
    counts[counted.column("bucket").to_numpy(), column] += counted.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _fit(likelihood: np.ndarray, first: np.ndarray, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation of the languages' shares of each text, and the log-likelihoods reached.

    ``likelihood`` has a row per word, ``first`` the first word of each text.
    """
    sizes = np.diff(np.append(first, len(likelihood)))
    for _ in range(ROUNDS):
        part = likelihood * np.repeat(shares, sizes, axis=0)
        part /= part.sum(1, keepdims=True)
        shares = np.add.reduceat(part, first, axis=0) / sizes[:, None]
    total = np.einsum("wl,wl->w", likelihood, np.repeat(shares, sizes, axis=0))
    return shares, np.add.reduceat(np.log(total), first)


def mixtures(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Share of every language in every text; a row of zeros where nothing can be said."""
    out = np.zeros((len(texts), len(model.languages)))
    for at, part in _chunks(texts) if model.languages else ():
        words = words_of(part)
        if not len(words.starts):
            continue
        log_p = np.add.reduceat(model.log_p[words.buckets], words.starts, axis=0)
        best = log_p.max(1, keepdims=True)
        likelihood = np.exp(np.maximum(log_p - best, -60)).astype(np.float64)
        first = np.flatnonzero(np.diff(words.text, prepend=-1))
        sizes = np.diff(np.append(first, len(log_p)))
        # One language: no proportions to fit.
        alone = np.add.reduceat(np.log(likelihood), first, axis=0)
        chosen = np.eye(len(model.languages))[alone.argmax(1)]
        score = alone.max(1)
        shares, fitted = _fit(likelihood, first, np.full(chosen.shape, 1 / len(model.languages)))
        price = PENALTY * np.log(sizes + 1)
        # No set of languages fits better than all of them; where even that would not pay for k, the search ends.
        for k in range(2, len(model.languages) + 1):
            open_texts = np.flatnonzero(fitted - price * (k - 1) > score)
            if not len(open_texts):
                break
            inside = np.isin(np.repeat(np.arange(len(first)), sizes), open_texts)
            few, begin = likelihood[inside], np.cumsum(sizes[open_texts]) - sizes[open_texts]
            rank = (-shares[open_texts]).argsort(1).argsort(1)
            start = np.where(rank < k, shares[open_texts] + 1e-6, 0)
            mixed, reached = _fit(few, begin, start / start.sum(1, keepdims=True))
            reached -= price[open_texts] * (k - 1)
            better = reached > score[open_texts]
            chosen[open_texts[better]] = mixed[better]
            score[open_texts[better]] = reached[better]
        out[at + words.text[first]] = chosen
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text column, with ``lang_pred``, ``score`` and ``languages`` (largest share first)."""
    small_text_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "score", "languages")]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).alias("_text"))

    def identify(batches):
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            shares = mixtures(batch.column(batch.num_columns - 1).to_pylist(), model)
            shares = np.column_stack([shares, np.where(shares.sum(1) > 0, 0, 1e-9)])
            order = (-shares).argsort(1, kind="stable")
            top = order[:, 0]
            score = np.where(top == len(model.languages), 0.0, np.minimum(shares[np.arange(len(top)), top], 1.0))
            found = [[names[i] for i in row if s[i] > 1e-3] for row, s in zip(order, shares)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(names[top], pa.string()), pa.array(score),
                 pa.array(found, pa.list_(pa.string()))], names=[*kept, "lang_pred", "score", "languages"])

    schema = rows.drop("_text").schema
    for name, kind in (("lang_pred", "string"), ("score", "double"), ("languages", T.ArrayType(T.StringType()))):
        schema = schema.add(name, kind)
    return rows.mapInArrow(identify, schema)


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Languages of all documents, learned from two thirds of them; ``held_out`` marks the others."""
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = learn_languages(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model)
