"""Near-duplicate embeddings by cross-polytope hashing.

A hash turns a vector by a pseudo-random rotation (random signs and a fast
Hadamard transform, three times) and takes the nearest of the 2d points
``+-e_i``.  Several hashes together name a bucket.  Vectors are also posted to
the buckets next in line, where one hash takes its second or third nearest
point, so fewer tables are needed.  How many hashes name a bucket follows from
the number of vectors, so that strangers seldom meet; how many tables there are
follows from how often simulated pairs right at the threshold meet, so that a
link is missed less than once in ``1 / MISS``.  Candidates are confirmed by
their cosine in double precision.

Defined cases: null, empty and zero vectors and vectors with null or non-finite
parts link with nothing, as do vectors of different length; equal directions
are one node from the start; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.near_links import Bounds, find_links, group_linked
from opsledger.session import checkpoint_root

COSINE = 0.9
PROBES = 4          # further buckets of a vector in each table
SPARE_BUCKETS = 8   # buckets per posting in a table
MISS = 1e-4         # accepted chance to miss a pair right at the threshold
SIMULATED = 4000    # pairs that estimate how often such a pair meets


def _rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Three rounds of random signs and Hadamard transform; rows have a power of two as length."""
    for sign in signs:
        x = x * sign
        width = 1
        while width < x.shape[1]:
            pairs = x.reshape(len(x), -1, 2, width)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(x.shape)
            width *= 2
    return x


def bucket_keys(vectors: np.ndarray, hashes: int, table: int) -> np.ndarray:
    """Keys of each vector's own bucket and of its ``PROBES`` next ones in one table."""
    width = max(4, 1 << max(vectors.shape[1] - 1, 0).bit_length())
    x = np.zeros((len(vectors), width), np.float32)
    x[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng([11, table])
    points, losses = [], []
    for _ in range(hashes):
        turned = _rotated(x, random.choice(np.array([-1, 1], np.float32), (3, width)))
        size = np.abs(turned)
        near = np.argpartition(-size, 2, axis=1)[:, :3]
        near = np.take_along_axis(near, (-np.take_along_axis(size, near, 1)).argsort(1, kind="stable"), 1)
        reach = np.take_along_axis(size, near, 1)
        points.append(near * 2 + (np.take_along_axis(turned, near, 1) > 0))
        losses += [(reach[:, 0] - reach[:, 1]) / reach[:, 0], (reach[:, 0] - reach[:, 2]) / reach[:, 0]]
    home = np.stack([p[:, 0] for p in points], 1)
    keys = [home]
    cheapest = np.argsort(np.stack(losses, 1), axis=1)[:, :PROBES]
    rows = np.arange(len(x))
    for probe in cheapest.T:
        other = home.copy()
        other[rows, probe // 2] = np.stack(points, 1)[rows, probe // 2, probe % 2 + 1]
        keys.append(other)
    key = np.full((len(x), len(keys)), table, np.uint64)
    for part in np.moveaxis(np.stack(keys, 1), 2, 0):
        key = (key ^ part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C17)
        key ^= key >> np.uint64(29)
    return key.view(np.int64)


def tables_needed(dimension: int, hashes: int, cosine: float) -> int:
    """Tables for which a pair at the threshold meets nowhere with a chance of at most ``MISS``."""
    random = np.random.default_rng(5)
    a, b = random.standard_normal((2, SIMULATED, dimension))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine ** 2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-30)
    met = (bucket_keys(a, hashes, 0)[:, :, None] == bucket_keys(b, hashes, 0)[:, None, :]).any((1, 2)).mean()
    return max(1, math.ceil(math.log(MISS) / math.log(1 - min(max(met, 0.01), 0.9999))))


def _directions(batches):
    """``(vec_id, digest, item, dimension)``: unit vectors in double precision; null where there is none."""
    for batch in batches:
        out = []
        for vec_id, parts in zip(batch.column(0).to_pylist(), batch.column(1)):
            v = np.array(parts.as_py() or [], object)
            v = np.array([math.nan if x is None else x for x in v], np.float64)
            top = np.abs(v).max(initial=0.0)
            if not np.isfinite(v).all() or top == 0:
                out.append((vec_id, None, None, None))
                continue
            v /= top  # so that squares neither overflow nor vanish
            v /= np.linalg.norm(v)
            out.append((vec_id, hashlib.md5(v.tobytes()).hexdigest(), v.tobytes(), len(v)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int64(), pa.string(), pa.binary(), pa.int32()))], names=["vec_id", "digest", "item", "dimension"])


def _unpacked(items: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.float64) for x in items]


def _cosines(left: pa.Array, right: pa.Array) -> list[float]:
    return [float(a @ b) if len(a) == len(b) else -1.0 for a, b in zip(_unpacked(left), _unpacked(right))]


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                       cosine: float = COSINE) -> DataFrame:
    """Every vector's number of links, group (smallest id in it) and whether it is the one to keep."""
    checkpoint_root(vectors.sparkSession)
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v"))
            .mapInArrow(_directions, "vec_id long, digest string, item binary, dimension int").checkpoint())
    nodes = (rows.filter("digest is not null and vec_id is not null").groupBy("digest")
             .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("item").alias("item"),
                  F.first("dimension").alias("dimension"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    total = nodes.agg(F.count(F.lit(1)), F.max("dimension")).first()
    n, dimension = total[0], total[1] or 1
    points = 2 * max(4, 1 << (dimension - 1).bit_length())
    hashes = max(1, math.ceil(math.log(max(n, 1) * (PROBES + 1) * SPARE_BUCKETS) / math.log(points)))
    tables = tables_needed(dimension, hashes, cosine)

    def post(batches):
        for batch in batches:
            items = _unpacked(batch.column(1))
            node = batch.column(0).to_numpy()
            for length in {len(v) for v in items}:
                at = [i for i, v in enumerate(items) if len(v) == length]
                x = np.stack([items[i] for i in at])
                for table in range(tables):
                    keys = bucket_keys(x, hashes, table)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(node[at], keys.shape[1])), pa.array(keys.ravel())], names=["node", "key"])

    postings = nodes.select("node", "item").mapInArrow(post, "node long, key long")
    at = lambda times: math.cos(min(times * math.acos(cosine), math.pi))
    found = find_links(postings, lambda wanted: nodes.select("node", "item").join(wanted, "node"), _cosines,
                       Bounds(cosine, at(0.5) + 1e-9, at(1.5) - 1e-9, at(2) - 1e-9))
    copies = nodes.select("node", "copies")
    in_ball = found.balls.join(copies, "node").groupBy("centre").agg(F.sum("copies").alias("in_ball"))
    ends = found.links.unionByName(found.links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    outside = (ends.join(copies.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
               .agg(F.sum("copies").alias("outside")))
    labelled = (nodes.select("node", "digest", "first_id", "copies").join(group_linked(found), "node", "left")
                .join(found.balls.join(in_ball, "centre"), "node", "left").join(outside, "node", "left"))
    groups = labelled.filter("label is not null").groupBy("label").agg(F.min("first_id").alias("least_id"))
    of_digest = labelled.join(groups, "label", "left").select(
        "digest", F.coalesce("least_id", "first_id").alias("component_id"),
        (F.coalesce("in_ball", "copies") + F.coalesce("outside", F.lit(0)) - 1).alias("n_links"))
    return (rows.select("vec_id", "digest").join(of_digest, "digest", "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0)))
                    .cast("long").alias("n_links"),
                    F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").isNull() | (F.col("vec_id") == F.col("component_id"))))


def near_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vector_groups(spark.read.parquet(f"{root}/embeddings.parquet"))
