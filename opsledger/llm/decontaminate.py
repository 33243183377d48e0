"""Find benchmark text in training documents with suffix arrays, and drop the documents that hold some.

Documents are read as sequences of words.  A task collects some hundred
thousand words at a time and sorts the places in them by the words that follow:
a suffix array, as deep as the longest window.  Every place in the benchmark is
then searched by bisection, one word deeper at a time, which gives the length
of its longest verbatim match and, once a whole window matches, all its
locations.  Nothing but the findings leaves the task.

A window is ``width`` neighbouring words of a benchmark item, or a whole item
that is shorter.  The benchmark is searched in blocks of a bounded number of
words, so that what is sent to each task stays small; one that does not fit
a block costs further passes over the documents.

Defined cases: null texts and texts without a word hold nothing and match
nothing; repeated rows and rows without an id are judged each; items with the
same text are all reported; items without an id only count as hits; an empty
benchmark leaves all documents clean; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.batches import small_text_batches
from opsledger.llm.words import mix, word_hashes

WIDTH = 10                   # words of a window
SHARD_BYTES = 1 << 20        # text that is collected for a suffix array
SHARD_WORDS = 1 << 18        # words of a suffix array
BLOCK_WORDS = 1 << 20        # benchmark words that are searched in one pass

_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_GAP = np.uint64(0)          # between documents; no word has this hash


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts with a gap after each text, and where each text's gap is.

    Letters and digits make words, as does everything beyond ASCII.
    """
    ends = np.cumsum([len(t) + 1 for t in texts])
    found = list(word_hashes(np.frombuffer(b"\0".join(texts) + b"\0", np.uint8), _IN_WORD))
    begin, words = (np.concatenate(c) for c in zip(*found))
    text = np.searchsorted(ends, begin, "right")
    out = np.full(len(words) + len(texts), _GAP)
    out[np.arange(len(words)) + text] = np.maximum(words, np.uint64(1))
    return out, np.cumsum(np.bincount(text, minlength=len(texts)) + 1) - 1


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``words`` in order of the ``depth`` words that start there."""
    key, reached = words, 1
    while True:
        order = np.argsort(key)
        if reached >= depth:
            return order
        rank = np.empty_like(key)
        rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0).astype(np.uint64) + np.uint64(1)
        # The ranks of several neighbours in a row fit one number, so each sort looks several times as deep.
        bits = int(rank.max(initial=1)).bit_length()
        key, parts = rank.copy(), 64 // bits
        for part in range(1, parts):
            step = min(part * reached, depth - reached)
            key <<= np.uint64(bits)
            key[:max(len(key) - step, 0)] |= rank[step:]
        reached = min(parts * reached, depth)


class Windows(NamedTuple):
    """Distinct windows of a benchmark block: their words one after another, where each starts, its length, its items."""

    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    item_set: np.ndarray
    items: list[list[str]]


def windows_of(items: list[tuple[str | None, np.ndarray]], width: int) -> Windows:
    """Distinct windows of ``(item_id, words)``."""
    lengths = np.array([len(words) for _, words in items], np.int64)
    words = np.concatenate([*(w for _, w in items), np.zeros(width, np.uint64)])
    first = np.cumsum([0, *lengths])[:-1]
    size = np.minimum(lengths, width)
    counts = np.where(size > 0, lengths - size + 1, 0)
    owner = np.repeat(np.arange(len(items)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + first[owner]
    length = size[owner]
    key = length.astype(np.uint64)
    for i in range(width):
        key = np.where(i < length, mix(key * np.uint64(0x9E3779B97F4A7C17) + words[start + i]), key)
    _, chosen, same = np.unique(key, return_index=True, return_inverse=True)
    # Windows with the same items share one list of them.
    pairs = np.unique(np.stack([same, owner]), axis=1)
    sets: dict[tuple[int, ...], int] = {}
    item_set = np.array([sets.setdefault(tuple(group.tolist()), len(sets))
                         for group in np.split(pairs[1], np.flatnonzero(np.diff(pairs[0])) + 1)] if len(owner) else [], np.int64)
    ids = [sorted({items[i][0] for i in group if items[i][0] is not None}) for group in sets]
    return Windows(words, start[chosen], length[chosen], item_set, ids)


def _bisect(words: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, deep: int, sought: np.ndarray,
            past: bool) -> np.ndarray:
    """First index from ``low`` to ``high`` whose suffix has the sought word or a greater one ``deep`` words in.

    With ``past``, the first with a greater one.
    """
    while (going := low < high).any():
        middle = (low + high) // 2
        there = words[order[np.minimum(middle, len(order) - 1)] + deep]
        before = (there <= sought) if past else (there < sought)
        low, high = np.where(going & before, middle + 1, low), np.where(going & ~before, middle, high)
    return low


def find_windows(words: np.ndarray, windows: Windows, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and place of every match; all windows are followed as deep as the words agree."""
    order = suffix_array(words, width)
    words = np.concatenate([words, np.full(width, _GAP)])
    alive = np.arange(len(windows.start))
    low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(order))
    found, places = [], []
    for deep in range(width):
        sought = windows.words[windows.start[alive] + deep]
        if deep == 0:
            low, high = (np.searchsorted(words[order], sought, side) for side in ("left", "right"))
        else:
            low = _bisect(words, order, low, high, deep, sought, past=False)
            high = _bisect(words, order, low, high, deep, sought, past=True)
        whole = (windows.length[alive] == deep + 1) & (low < high)
        size = (high - low)[whole]
        found.append(np.repeat(alive[whole], size))
        places.append(order[np.repeat(low[whole] - np.cumsum(size) + size, size) + np.arange(size.sum())])
        going = (low < high) & ~whole
        alive, low, high = alive[going], low[going], high[going]
    return np.concatenate(found), np.concatenate(places)


def findings(texts: list[bytes], windows: Windows, width: int) -> list[tuple[int, list[dict], list[str]]]:
    """Per text its number of words, the runs of words that matched, and the ids of the matched items."""
    words, gaps = words_of(texts)
    starts = np.concatenate([[0], gaps[:-1] + 1])
    matches = [(np.zeros(0, np.int64),) * 2]
    # A long text is searched in parts, each with the words that a window may reach beyond it.
    for start in range(0, len(words) if len(windows.start) else 0, SHARD_WORDS):
        window, place = find_windows(words[start:start + SHARD_WORDS + width - 1], windows, width)
        own = place < SHARD_WORDS
        matches.append((window[own], place[own] + start))
    window, place = (np.concatenate(c) for c in zip(*matches))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, place, 1)
    np.add.at(change, place + windows.length[window], -1)
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    runs: dict[int, list[dict]] = {}
    for start, stop in edges.reshape(-1, 2):
        text = int(np.searchsorted(gaps, start))
        runs.setdefault(text, []).append({"start": int(start - starts[text]), "stop": int(stop - starts[text])})
    items: dict[int, set[str]] = {}
    for text, item_set in np.unique(np.stack([np.searchsorted(gaps, place), windows.item_set[window]]), axis=1).T.tolist():
        items.setdefault(text, set()).update(windows.items[item_set])
    return [(size, runs.get(text, []), sorted(items.get(text, ()))) for text, size in enumerate((gaps - starts).tolist())]


def _benchmark_blocks(items: DataFrame, width: int) -> Iterator[Windows]:
    """Windows of the items ``(item_id, text)`` in blocks of about ``BLOCK_WORDS`` words; long items are cut."""
    def hashed(batches):
        for batch in batches:
            for item_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of([(text.as_py() or "").encode("utf-8", "replace")])[0][:-1]
                step = BLOCK_WORDS // 16
                parts = [words[i:i + step + width - 1] for i in range(0, max(len(words) - width, 0) + 1, step)]
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(parts), pa.string()),
                                                  pa.array([p.tobytes() for p in parts], pa.binary())], names=["item_id", "words"])

    pieces = items.mapInArrow(hashed, "item_id string, words binary").filter(F.octet_length("words") > 0)
    blocks = math.ceil((pieces.agg(F.sum(F.octet_length("words"))).first()[0] or 0) / 8 / BLOCK_WORDS)
    for block in range(blocks):
        part = pieces.filter(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block)
        yield windows_of([(r.item_id, np.frombuffer(r.words, np.uint64)) for r in part.collect()], width)


def _search(rows: DataFrame, windows: Windows, width: int) -> DataFrame:
    def search(batches):
        for batch in batches:
            ids, keys, texts, size = [], [], [], 0
            last = batch.num_rows - 1
            for i, (doc_id, key, text) in enumerate(zip(*map(pa.Array.to_pylist, batch.columns[:2]), batch.column(2))):
                ids.append(doc_id)
                keys.append(key)
                texts.append((text.as_py() or "").encode("utf-8", "replace"))
                size += len(texts[-1])
                if size >= SHARD_BYTES or i == last:
                    columns = zip(*findings(texts, windows, width))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(keys, pa.string()), *(pa.array(c, t) for c, t in zip(columns, (
                            pa.int64(), pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})), pa.list_(pa.string()))))],
                        names=["doc_id", "text_key", "n_words", "runs", "items"])
                    ids, keys, texts, size = [], [], [], 0

    return rows.mapInArrow(search, "doc_id long, text_key string, n_words long, "
                                   "runs array<struct<start:long,stop:long>>, items array<string>")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text", width: int = WIDTH,
                      keyed: bool = False) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words in matches), ``runs`` (the longest matches, as places of words) and ``items``.

    With ``keyed``, also ``text_key``, the MD5 of the text.
    """
    small_text_batches(docs.sparkSession)
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text"))
    blocks = list(_benchmark_blocks(items, width)) or [windows_of([], width)]
    key = F.md5(text_col) if keyed or len(blocks) > 1 else F.lit(None).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), key.alias("text_key"), F.col(text_col).alias("text"))
    found = _search(rows, blocks[0], width)
    if len(blocks) > 1:
        # What a text holds is the same for all its copies, so later passes add to it by text.
        more = None
        for block in blocks[1:]:
            part = _search(rows, block, width).filter(F.size("runs") > 0).dropDuplicates(["text_key"])
            more = part if more is None else more.unionByName(part)
        more = more.groupBy("text_key").agg(F.flatten(F.collect_list("runs")).alias("more_runs"),
                                            F.flatten(F.collect_list("items")).alias("more_items"))
        found = found.join(more, "text_key", "left").select(
            "doc_id", "text_key", "n_words", F.array_sort(F.concat("runs", F.coalesce("more_runs", F.array()))).alias("runs"),
            F.array_sort(F.array_distinct(F.concat("items", F.coalesce("more_items", F.array())))).alias("items"))
        found = found.withColumn("runs", F.aggregate("runs", F.slice("runs", 1, 0), _joined))
    n_hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["stop"] - run["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "runs", "items", *["text_key"] * keyed)


def _joined(runs: Column, run: Column) -> Column:
    """``runs`` with one more that starts no earlier, joined to the last where they touch."""
    last = F.element_at(runs, -1)
    longer = F.struct(last["start"].alias("start"), F.greatest(last["stop"], run["stop"]).alias("stop"))
    return (F.when(F.size(runs) == 0, F.array(run)).when(last["stop"] < run["start"], F.array_append(runs, run))
            .otherwise(F.array_append(F.slice(runs, 1, F.size(runs) - 1), longer)))


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **names) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""
    texts = docs.select(F.lit(None).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    hit = benchmark_matches(texts, benchmark, keyed=True, **names).filter("n_hit > 0").select("text_key").distinct()
    columns = [f"c{i}" for i in range(len(docs.columns))]      # apart from the operator's own names
    plain = docs.toDF(*columns)
    clean = plain.join(hit, F.md5(columns[docs.columns.index(text_col)]) == F.col("text_key"), "left_anti")
    return clean.toDF(*docs.columns)


def benchmark_matches_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents hold, with the number of words they share."""
    found = benchmark_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
