"""Mine hard negatives: rows of another label that score nearly as high with an anchor as its own kind does.

Components are scaled to whole numbers, so scores are exact.  An inner product
is looked up instead of multiplied out (the method of the Four Russians): for
every eight dimensions, an anchor has a table of the sums of all 256 subsets of
its components.  The candidates' numbers are cut into bit planes, eight
dimensions to a byte; a byte picks a subset sum, and the sums of a plane are
added with that plane's weight.

Anchors and candidates are packed into blocks, and every block of anchors meets
every block of candidates once per pass: first those that share a label, for
the positives, then the others, for negatives within the positives' score band.
A pair of blocks hands on no more than the best few rows of each anchor.

Defined cases: rows without id or label, with a null vector or with null or
non-finite components take no part, nor do vectors so long that a score may not
fit a long integer; shorter vectors count as padded with zeros; of rows that
share an id, the least by label and vector takes part; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsledger.session import scratch_path

SCALE = 256
ANCHORS = 256           # anchors of a block
CANDIDATES = 4096       # candidates of a block
AT_ONCE = 1024          # candidates scored at a time, so that sums stay in the processor's cache
LARGEST = 2.0 ** 62     # squared length beyond which a score may not fit a long integer

BLOCK = "label_from long, label_to long, ids binary, labels binary, numbers binary, positives binary"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of every eight dimensions: ``(dimensions / 8, 256, anchors)``."""
    eights = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(eights), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + eights[:, bit, None]
    return sums


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Two's complement bits of the numbers, eight dimensions to a byte: ``(planes, dimensions / 8, rows)``."""
    bits = max(int(numbers.max(initial=0)).bit_length(), int(~numbers.min(initial=0)).bit_length()) + 1
    return np.stack([np.packbits((numbers >> bit & 1).astype(np.uint8), axis=1, bitorder="little").T for bit in range(bits)])


def looked_up_scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with all anchors; whole numbers wrap around, so only the result has to fit."""
    scores = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    plane_sum, looked_up = np.empty_like(scores), np.empty_like(scores)
    for bit in reversed(range(len(planes))):
        plane_sum[:] = 0
        for eight, table in zip(planes[bit], sums):
            np.take(table, eight, axis=0, out=looked_up, mode="clip")
            plane_sum += looked_up
        # The highest bit of two's complement counts negative.
        scores = -plane_sum if bit == len(planes) - 1 else (scores << 1) + plane_sum
    return scores


def _packed(rows: DataFrame, size: int, positives: int) -> DataFrame:
    """Blocks of up to ``size`` rows ``(vec_id, label, numbers, positives)``, neighbours in label and id."""
    def block(part: pa.Table) -> pa.RecordBatch:
        part = part.sort_by("vec_id")
        labels = part.column("label").to_numpy()
        width = max(8, -(-max(len(v) for v in part.column("numbers")) // 8) * 8)
        numbers = np.zeros((len(part), width), np.int64)
        for row, v in zip(numbers, part.column("numbers")):
            row[:len(v)] = v.values.to_numpy()
        known = np.full((len(part), positives, 2), -1)      # a negative score leaves no room for negatives
        for row, found in zip(known, part.column("positives").to_pylist()):
            if found:
                row[:len(found)] = [(x["id"], x["score"]) for x in found]
        return pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (int(labels.min()), int(labels.max()), part.column("vec_id").to_numpy().tobytes(),
                                     labels.tobytes(), numbers.tobytes(), known.tobytes())],
            names=["label_from", "label_to", "ids", "labels", "numbers", "positives"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = table if waiting is None else pa.concat_tables([waiting, table])
            while len(waiting) >= size:
                yield block(waiting.slice(0, size))
                waiting = waiting.slice(size)
        if waiting is not None and len(waiting):
            yield block(waiting)

    parts = max(1, math.ceil(rows.count() / size))
    return rows.repartitionByRange(parts, "label", "vec_id").sortWithinPartitions("label", "vec_id").mapInArrow(pack, BLOCK)


def _best(anchor: np.ndarray, score: np.ndarray, place: np.ndarray, most: int) -> np.ndarray:
    """Indexes of the ``most`` best rows of every anchor: highest score, then first place."""
    order = np.lexsort((place, -score, anchor))
    ranked = anchor[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < most]


class Block:
    """One side of a pair of blocks."""

    def __init__(self, row: dict, prefix: str = ""):
        self.ids, self.labels = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "labels"))
        self.numbers = np.frombuffer(row[prefix + "numbers"], np.int64).reshape(len(self.ids), -1)
        self.positives = np.frombuffer(row[prefix + "positives"], np.int64).reshape(len(self.ids), -1, 2)

    def longest(self) -> float:
        return math.sqrt((self.numbers.astype(np.float64) ** 2).sum(1).max())


def _scored(anchors: Block, candidates: Block) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact scores of some candidates at a time with all anchors."""
    width = max(anchors.numbers.shape[1], candidates.numbers.shape[1])
    small = anchors.longest() * candidates.longest() < 2 ** 31
    padded = [np.pad(b.numbers, ((0, 0), (0, width - b.numbers.shape[1]))) for b in (anchors, candidates)]
    sums = subset_sums(padded[0].astype(np.int32 if small else np.int64))
    planes = bit_planes(padded[1])
    for start in range(0, len(candidates.ids), AT_ONCE):
        yield slice(start, start + AT_ONCE), looked_up_scores(planes[:, :, start:start + AT_ONCE], sums).astype(np.int64)


def _nearest_of_label(anchors: Block, candidates: Block, most: int) -> list[np.ndarray]:
    """Anchor, candidate and score of the best other rows of each anchor's label."""
    found = []
    for part, scores in _scored(anchors, candidates):
        ids, labels = candidates.ids[part], candidates.labels[part]
        scores[(labels[:, None] != anchors.labels) | (ids[:, None] == anchors.ids)] = np.iinfo(np.int64).min
        least = np.partition(scores, max(0, len(scores) - most), axis=0)[max(0, len(scores) - most)]
        row, anchor = np.nonzero((scores >= least) & (scores > np.iinfo(np.int64).min))
        kept = _best(anchor, scores[row, anchor], row, most)
        found.append((anchor[kept], part.start + row[kept], scores[row[kept], anchor[kept]]))
    anchor, row, score = (np.concatenate(c) for c in zip(*found))
    kept = _best(anchor, score, row, most)
    return [anchors.ids[anchor[kept]], candidates.ids[row[kept]], score[kept]]


def _hardest(anchors: Block, candidates: Block, band: tuple[int, int], most: int) -> list[np.ndarray]:
    """Anchor, positive, its score, candidate and score of the best rows of other labels in each positive's band."""
    known = anchors.positives[:, :, 1]
    low, high = (np.array([f(int(x)) for x in known.ravel()], np.int64).reshape(known.shape) for f in (
        lambda x: -(-x * band[0] // 100), lambda x: x * band[1] // 100))
    found = []
    for part, scores in _scored(anchors, candidates):
        row, anchor = np.nonzero((scores >= low.min(1)) & (scores <= high.max(1)) &
                                 (candidates.labels[part][:, None] != anchors.labels))
        score = scores[row, anchor]
        for turn in range(known.shape[1]):
            fits = np.flatnonzero((score >= low[anchor, turn]) & (score <= high[anchor, turn]))
            fits = fits[_best(anchor[fits], score[fits], row[fits], most)]
            found.append((anchor[fits] * known.shape[1] + turn, part.start + row[fits], score[fits]))
    pair, row, score = (np.concatenate(c) for c in zip(*found))
    kept = _best(pair, score, row, most)
    anchor, turn = np.divmod(pair[kept], known.shape[1])
    return [anchors.ids[anchor], *anchors.positives[anchor, turn].T, candidates.ids[row[kept]], score[kept]]


def _over_blocks(anchors: DataFrame, candidates: DataFrame, meet: Column, best, columns: list[str]) -> DataFrame:
    """``best`` of every pair of blocks that may meet.

    Spark sends the anchors to all tasks while they are few; otherwise each block of candidates is dealt to every cell
    of anchor blocks.
    """
    path = scratch_path(anchors.sparkSession, "anchor-blocks")
    anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns],
                   F.monotonically_increasing_id().alias("nth")).write.parquet(path)
    anchors = anchors.sparkSession.read.parquet(path)
    cells = max(1, anchors.count())
    anchors = anchors.withColumn("cell", F.pmod(F.xxhash64("nth"), F.lit(cells)).cast("int")).drop("nth")
    pairs = candidates.withColumn("cell", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))).join(anchors, "cell").filter(meet)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in best(Block(row, "anchor_"), Block(row))], names=columns)

    return pairs.mapInArrow(run, ", ".join(f"{c} long" for c in columns))


def _ranked(rows: DataFrame, keys: list[str], score: str, row_id: str, most: int) -> DataFrame:
    """The ``most`` best rows of each key with their ``rank``; Spark drops the others before it moves rows."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3,
                   band: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in a band of the positive's score.

    ``band`` gives the least and the greatest score of a negative in percent of the positive's score; ``is_anchor`` is a
    condition on the id column, under the name ``vec_id``.
    """
    spark = vectors.sparkSession
    number = lambda x: F.floor(x.cast("double") * SCALE)
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("long").alias("label"),
                           F.col(vector_col).alias("v"))
            .filter("vec_id is not null and label is not null and v is not null")
            .filter(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .filter(F.aggregate("v", F.lit(0.0), lambda total, x: total + F.pow(number(x).cast("double"), 2)) < LARGEST)
            .groupBy("vec_id").agg(F.min(F.struct("label", F.transform("v", number).alias("numbers"))).alias("row"))
            .select("vec_id", "row.*"))
    path = scratch_path(spark, "scaled-vectors")
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    none = F.lit(None).cast("array<struct<id:long,score:long>>").alias("positives")
    path = scratch_path(spark, "candidate-blocks")
    _packed(rows.select("*", none), CANDIDATES, 1).write.parquet(path)
    candidates = spark.read.parquet(path)
    anchors = rows.filter(is_anchor)
    overlap = (F.col("label_from") <= F.col("anchor_label_to")) & (F.col("anchor_label_from") <= F.col("label_to"))
    own = _ranked(_over_blocks(_packed(anchors.select("*", none), ANCHORS, 1), candidates, overlap,
                               lambda a, c: _nearest_of_label(a, c, positives), ["anchor_id", "id", "score"]),
                  ["anchor_id"], "score", "id", positives)
    own = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    one_label = ((F.col("label_from") == F.col("label_to")) & (F.col("anchor_label_from") == F.col("anchor_label_to"))
                 & (F.col("label_from") == F.col("anchor_label_from")))
    found = _over_blocks(_packed(anchors.join(own, "vec_id"), ANCHORS, positives), candidates, ~one_label,
                         lambda a, c: _hardest(a, c, band, negatives),
                         ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return (_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
