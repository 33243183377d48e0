"""Near-duplicate documents by SuperMinHash.

A document is its set of word shingles.  SuperMinHash gives every shingle a
random permutation of the signature's slots; in round ``j`` the shingle offers
``j`` plus a random fraction to the ``j``-th slot of its permutation, and a slot
keeps the least offer.  As ranks of one shingle never repeat, slots are less
correlated than independent hashes would be, and a document is finished in the
first round after which no slot can improve: a few rounds for long texts.
Permutations are taken from the affine ones modulo the prime signature length,
which give every slot every rank equally often.

Signatures are cut into bands; documents that agree on a band are candidates,
which are confirmed on their full shingle sets, and confirmed links are united
into groups.  Documents with the same set are one node from the start.

Defined cases: only A-Z are lower-cased; texts with fewer words than a shingle
are one shingle; texts without words, null texts and rows without an id link
with nothing and stay; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.batches import small_text_batches
from opsledger.llm.near_links import connect
from opsledger.llm.words import mix, word_hashes
from opsledger.session import checkpoint_root, short_lived_shuffles

SLOTS = 127              # signature length, a prime
BAND_ROWS = 5            # slots that must agree
BANDS = SLOTS // BAND_ROWS
SIMILARITY = 0.8         # shared shingles over all shingles of two documents
SHINGLE_WORDS = 5
CHUNK_BYTES = 1 << 19    # text handled at a time
LONG_SET = 1 << 17       # shingles of a set that are hashed at a time
COLUMNS = 1 << 13        # shingles that two blocks of sets are compared on at a time

_FACTOR = np.uint64(0x9E3779B97F4A7C17)
_IN_WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text, as 64-bit hashes."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64)), *word_hashes(np.frombuffer(b" ".join(texts), np.uint8), _IN_WORD)]
    begin, words = (np.concatenate(c) for c in zip(*found))
    first = np.searchsorted(begin, starts)
    shingles = words[:max(len(words) - width + 1, 0)].copy()
    for k in range(1, width):
        shingles = mix(shingles * _FACTOR + words[k:k + len(shingles)])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            out.append(np.unique(shingles[a:b - width + 1]))
        else:
            whole = words[a:b][:1].copy()
            for word in words[a + 1:b]:
                whole = mix(whole * _FACTOR + word)
            out.append(whole)
    return out


def super_min_hash(sets: list[np.ndarray]) -> np.ndarray:
    """Signatures of non-empty sets, one row each: the round and fraction of every slot's least offer."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    element = mix(np.concatenate(sets) + np.uint64(0x5851F42D4C957F2D))
    at = (element % np.uint64(SLOTS)).astype(np.int64)
    step = (element // np.uint64(SLOTS) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    signature = np.full(len(sets) * SLOTS, np.iinfo(np.uint64).max, np.uint64)
    fraction_bits = np.uint64(56)
    for turn in range(SLOTS):
        element = mix(element)
        offer = (np.uint64(turn) << fraction_bits) | (element >> np.uint64(8))
        np.minimum.at(signature, owner * SLOTS + at, offer)
        worst = signature.reshape(-1, SLOTS).max(1)
        going = (worst >= (np.uint64(turn + 1) << fraction_bits))[owner]
        if not going.any():
            break
        if not going.all():
            owner, element, at, step = owner[going], element[going], at[going], step[going]
        at = (at + step) % SLOTS
    return signature.reshape(-1, SLOTS)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """As :func:`super_min_hash`; long sets are hashed in parts, whose least offers are the set's."""
    out = super_min_hash([s[:LONG_SET] for s in sets])
    for row, s in zip(out, sets):
        for start in range(LONG_SET, len(s), LONG_SET):
            np.minimum(row, super_min_hash([s[start:start + LONG_SET]])[0], out=row)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    bands = signatures[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for row in range(BAND_ROWS):
        keys = mix(keys * _FACTOR + bands[:, :, row])
    return keys.view(np.int64)


def _sets_in_chunks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and shingle sets of a batch of ``(doc_id, text)``, some megabytes of text at a time."""
    ids, texts, size = [], [], 0
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        ids.append(doc_id)
        texts.append((text.as_py() or "").encode("utf-8", "replace"))
        size += len(texts[-1])
        if size >= CHUNK_BYTES:
            yield ids, shingle_sets(texts, width)
            ids, texts, size = [], [], 0
    if ids:
        yield ids, shingle_sets(texts, width)


def _digest(shingles: np.ndarray) -> str:
    return hashlib.md5(shingles.tobytes()).hexdigest()


def _sketches(rows: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, digest, keys)``; digest and keys are null for empty sets."""
    def sketch(batches):
        for batch in batches:
            for ids, sets in _sets_in_chunks(batch, width):
                full = [s for s in sets if len(s)]
                keys = iter(band_keys(signatures(full)) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([_digest(s) if len(s) else None for s in sets], pa.string()),
                     pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "keys"])

    return rows.mapInArrow(sketch, "doc_id long, n_shingles long, digest string, keys array<long>")


def _jaccard(left: pa.Array, right: pa.Array) -> list[float]:
    out = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
        both = np.concatenate([a, b])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        out.append(shared / (len(both) - shared))
    return out


def jaccard_matrix(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Jaccard similarities of all sets of one block with all of another."""
    sides = [[np.frombuffer(x.as_buffer(), np.uint64) for x in side] for side in (left, right)]
    values = [np.concatenate(side) for side in sides]
    owners = [np.repeat(np.arange(len(side)), [len(x) for x in side]) for side in sides]
    common = np.intersect1d(*values)
    shared = np.zeros([len(side) for side in sides])
    for start in range(0, len(common), COLUMNS):
        columns = common[start:start + COLUMNS]
        tables = []
        for side, value, owner in zip(sides, values, owners):
            at = np.minimum(np.searchsorted(columns, value), len(columns) - 1)
            held = columns[at] == value
            tables.append(np.zeros((len(side), len(columns)), np.float32))
            tables[-1][owner[held], at[held]] = 1
        shared += tables[0] @ tables[1].T
    sizes = [np.array([len(x) for x in side]) for side in sides]
    return shared / (sizes[0][:, None] + sizes[1] - shared)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Every document's shingle count, group (smallest id in it) and whether it is the one to keep."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    checkpoint_root(docs.sparkSession)
    small_text_batches(docs.sparkSession)
    with short_lived_shuffles(docs.sparkSession):
        sketches = _sketches(rows, width).checkpoint()
        # A node is a distinct set.  Its number is fixed by the checkpoint.
        nodes = (sketches.filter("digest is not null and doc_id is not null").groupBy("digest")
                 .agg(F.min("doc_id").alias("first_id"), F.first("keys").alias("keys"))
                 .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    def full_sets(wanted: DataFrame) -> DataFrame:
        named = nodes.select("node", "digest", "first_id").join(wanted, "node")

        def sets_of(batches):
            for batch in batches:
                for _, sets in _sets_in_chunks(batch, width):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([_digest(s) for s in sets]), pa.array([s.tobytes() for s in sets], pa.binary())],
                        names=["digest", "item"])

        texts = rows.join(named.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id")
        return (texts.select("doc_id", "text").mapInArrow(sets_of, "digest string, item binary")
                .join(named, "digest").select("node", "item").dropDuplicates(["node"]))

    with short_lived_shuffles(docs.sparkSession):
        labels = connect(nodes.select("node", F.explode("keys").alias("key")), full_sets, _jaccard, jaccard_matrix, similarity)
    labelled = nodes.select("node", "digest", "first_id").join(labels, "node", "left")
    groups = labelled.filter("label is not null").groupBy("label").agg(F.min("first_id").alias("least_id"))
    of_digest = (labelled.join(groups, "label", "left")
                 .select("digest", F.coalesce("least_id", "first_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "digest").join(of_digest, "digest", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).alias("kept")))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on pairs of words."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), width=2)
