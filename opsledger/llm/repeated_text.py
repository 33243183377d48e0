"""Remove long passages that occur more than once anywhere in a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
somewhere else.  Comparing every such string with every other would need a
record per byte, so strings are compared in steps, always by 64-bit
fingerprints that running sums give for any substring:

1. Every string contains an *anchor*: its ``GRAM`` bytes with the least hash.
   Equal strings have equal anchors at equal places.  Neighbouring strings with
   the same anchor form a *stretch*; where a whole stretch occurs twice, all its
   strings are repeated.  That settles copies with one record per stretch.
2. A string reaches far to the left or to the right of its anchor, so it can
   only be repeated if the text on that side of the anchor occurs in a different
   stretch too.  Only the strings of such stretches, the edges of repeated
   passages, are fingerprinted one by one.

Defined cases: a null text is empty; texts shorter than ``LENGTH`` stay whole;
a string may be repeated within its own document; equal rows are copies of each
other; strings are judged on the input, not on what is left of it.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.session import scratch_path, short_lived_shuffles

LENGTH = 400
GRAM = 24
SIDE = (LENGTH + GRAM + 1) // 2   # bytes from the anchor's far end that one side of a string has at least
CHUNK = 1 << 21                   # bytes handled at a time

_FACTOR = 0x9E3779B97F4A7C17      # odd, so it has an inverse modulo 2^64
_BYTE_VALUES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
_LOW = np.uint64(0xFFFFFFFF)


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse modulo 2^64."""
    out = []
    for base in (_FACTOR, pow(_FACTOR, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers))
    return out[0], out[1]


class Fingerprints:
    """Fingerprints of any substrings of a text."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, len(data).bit_length())
        self.powers, self.inverse = _powers(size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.powers[:len(data)], out=self.sums[1:])

    def raw(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        x = self.raw(start, stop) + (stop - start).astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (x ^ (x >> np.uint64(31))).view(np.int64)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbouring values, from running minima of blocks."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[:len(values) - width + 1], forward[width - 1:len(values)])


def stretches(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Stretches of all texts: text index, first and last string start, anchor, and three fingerprints.

    ``whole`` covers all strings of the stretch, ``left`` and ``right`` what a
    string has at least on that side of the anchor; null (0) beyond the text.
    """
    ends = np.cumsum([len(t) for t in texts])
    starts = ends - [len(t) for t in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return {}
    prints = Fingerprints(data)
    gram = prints.raw(slice(0, len(data) - GRAM + 1), slice(GRAM, len(data) + 1)) * np.uint64(0xD6E8FEB86659FD93)
    ranked = (gram & ~_LOW) | np.arange(len(gram), dtype=np.uint64)  # leftmost among equals
    anchor = (_sliding_least(ranked, LENGTH - GRAM + 1) & _LOW).astype(np.int64)
    inside = [np.arange(a, b - LENGTH + 1) for a, b in zip(starts, ends) if b - a >= LENGTH]
    if not inside:
        return {}
    text = np.repeat([i for i, t in enumerate(texts) if len(t) >= LENGTH], [len(x) for x in inside])
    start = np.concatenate(inside)
    anchor = anchor[start]
    cut = np.flatnonzero(np.diff(anchor, prepend=-1) | np.diff(text, prepend=-1))
    first, last, anchor, text = start[cut], start[np.append(cut[1:], len(start)) - 1], anchor[cut], text[cut]
    left, right = anchor + GRAM - SIDE, anchor + SIDE
    return {"text": text, "first": first - starts[text], "last": last - starts[text], "anchor": anchor - starts[text],
            "whole": prints.of(first, last + LENGTH),
            "left": np.where(left >= starts[text], prints.of(np.maximum(left, 0), anchor + GRAM), 0),
            "right": np.where(right <= ends[text], prints.of(anchor, np.minimum(right, len(data))), 0)}


def _doc_key(doc_id: Column, text: Column) -> Column:
    """Names a row by its content; equal rows are treated alike, so they may share a name."""
    return F.xxhash64(doc_id, text)


def _in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    for batch in batches:
        keys, texts, size = [], [], 0
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            keys.append(key)
            texts.append(text.as_py().encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= CHUNK:
                yield np.array(keys), texts
                keys, texts, size = [], [], 0
        if keys:
            yield np.array(keys), texts


def _find_stretches(batches):
    for keys, texts in _in_chunks(batches):
        found = stretches(texts)
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[found["text"]]), *[pa.array(found[c].astype(np.int32)) for c in ("first", "last", "anchor")],
                 *[pa.array(found[c]) for c in ("whole", "left", "right")]],
                names=["doc", "first", "last", "anchor", "whole", "left", "right"])


def _edge_strings(batches):
    """Fingerprints of single strings on the asked side of each stretch's anchor."""
    for batch in batches:
        for key, text, tasks in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
            data = np.frombuffer(text.as_py().encode("utf-8", "replace"), np.uint8)
            prints = Fingerprints(data)
            tasks = tasks.values
            first, last, anchor = (tasks.field(c).to_numpy() for c in ("first", "last", "anchor"))
            # Strings up to this start have enough text left of the anchor; the others have it on the right.
            border = np.clip(anchor + GRAM - SIDE + 1, first, last + 1)
            left = tasks.field("on_left").to_numpy(zero_copy_only=False)
            begin, stop = np.where(left, first, border), np.where(left, border, last + 1)
            size = stop - begin
            start = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
            known = np.repeat(tasks.field("known").to_numpy(zero_copy_only=False), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(start), key)), pa.array(start.astype(np.int32)), pa.array(known),
                 pa.array(prints.of(start, start + LENGTH))], names=["doc", "start", "known", "print"])


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written to the shared folder and read again: what was shuffled to make them can go."""
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repeated_strings(rows: DataFrame) -> DataFrame:
    """``(doc, first, last)``: ranges of starts of repeated strings, from ``(doc, text)``."""
    with short_lived_shuffles(rows.sparkSession):
        found = _stored(rows.filter(F.octet_length("text") >= LENGTH).mapInArrow(
            _find_stretches, "doc long, first int, last int, anchor int, whole long, left long, right long"), "stretches")
        found = found.withColumn("place", F.xxhash64("doc", "first"))
        # One stretch stands for all equal ones.
        kinds = found.groupBy("whole").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
        copies = _stored(found.select("doc", "first", "last", "whole")
                         .join(kinds.filter("n > 1").select("whole"), "whole").select("doc", "first", "last"), "copies")
        sides = found.join(kinds, ["whole", "place"]).select(
            "doc", "first", "last", "anchor", (F.col("n") > 1).alias("known"),
            F.explode(F.array(F.struct(F.col("left").alias("side"), F.lit(True).alias("on_left")),
                              F.struct(F.col("right").alias("side"), F.lit(False).alias("on_left")))).alias("s"))
        sides = sides.select("*", "s.*").drop("s").filter("side != 0")
        shared = sides.groupBy("side", "on_left").agg(F.count(F.lit(1)).alias("n"),
                                                      F.min("known").alias("all_known")).filter("n > 1 and not all_known")
        tasks = _stored(sides.join(shared.select("side", "on_left"), ["side", "on_left"]).groupBy("doc")
                        .agg(F.collect_list(F.struct("first", "last", "anchor", "on_left", "known")).alias("tasks")), "tasks")
        strings = _stored(rows.join(tasks, "doc").dropDuplicates(["doc"]).select("doc", "text", "tasks")
                          .mapInArrow(_edge_strings, "doc long, start int, known boolean, print long"), "strings")
        twice = _stored(strings.groupBy("print").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("print"), "twice")
        edges = strings.filter("not known").join(twice, "print").select("doc", F.col("start").alias("first"),
                                                                       F.col("start").alias("last"))
        return _stored(copies.unionByName(edges).distinct(), "repeated")


def _without(data: bytes, ranges: pa.Array | None) -> tuple[bytes, int]:
    """``data`` without the strings that start in ``ranges``, and the number of removed runs."""
    if ranges is None or not len(ranges):
        return data, 0
    first, last = ranges.field("first").to_numpy(), ranges.field("last").to_numpy()
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int((gone & ~np.append(False, gone[:-1])).sum())


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its bytes, how many went in how many runs, and ``kept``, the bytes that stay."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), _doc_key(F.col(id_col), text).alias("doc"),
                       text.alias("text"))
    ranges = (repeated_strings(rows.select("doc", "text")).groupBy("doc")
              .agg(F.collect_list(F.struct("first", "last")).alias("ranges")))

    def remove(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, out = batch.slice(start, 500), []
                for doc_id, text, found in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    data = text.as_py().encode("utf-8", "replace")
                    kept, runs = _without(data, found.values)
                    out.append((doc_id, len(data), len(data) - len(kept), runs, kept))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (rows.join(ranges, "doc", "left").select("doc_id", "text", "ranges")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_text_job(spark: SparkSession, root: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    found = remove_repeated_text(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
