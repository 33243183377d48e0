"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of documents in a fixed shuffled order and is entitled
to a target number of words.  A document's virtual finish time is the number
of words its source has sent when the document ends, divided by the source's
target; a second pass over a source simply continues its queue.  Sorting all
copies by finish time interleaves the sources in proportion to their targets,
and the mix ends where the running total of that order reaches the budget.

The running totals are computed in slices of about ``SLICE_ROWS`` rows, so
neither a source with a third of all documents nor the global order is ever
sorted in one task.  What decides a document is then one cut per source and
pass: a table with one row per source, joined back to the documents.

Defined cases: a null text has no words; a null source is a source of its own,
ordered last; sources without words take nothing; repeated rows are documents
of their own; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsledger.operators.scans import running_sum_before
from opsledger.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)   # by source name, repeating
BUDGET_SHARE = 1.5           # words of the mix over words of all documents
MAX_PASSES = 2               # times a document may be used
SLICE_ROWS = 1000


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _queued(rows: DataFrame, id_col: str, text_col: str, source_col: str, *keep: Column) -> DataFrame:
    """Documents with source key, size and their place in the source's shuffled queue."""
    place = F.shiftrightunsigned(F.xxhash64(F.col(id_col), F.lit("mix")), 11) / F.lit(float(1 << 53))
    return rows.select(*keep, F.col(source_col).isNull().alias("no_source"),
                       F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source_name"),
                       word_count(F.col(text_col)).alias("size"),
                       F.struct(place.alias("place"), F.col(id_col).cast("string").alias("id")).alias("turn"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget_share: float,
                   max_passes: int) -> DataFrame:
    """Target words per source: shares by weight, capped at ``max_passes`` times the source's size.

    ``sizes`` has one row per source; only this summary is ever ordered as a
    whole.  What capped sources leave over is shared again by weight.  With the sources in
    order of cap / weight, a source is capped exactly when its cap is within
    the level that all sources from it on could still reach.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("no_source", "source_name")
    fullness = Window.orderBy("fill", "no_source", "source_name")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    d = (sizes.withColumn("weight", weight)
         .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
         .withColumn("cap", (F.col("source_size") * max_passes).cast("double"))
         .withColumn("fill", F.col("cap") / F.col("weight")))
    earlier = fullness.rowsBetween(Window.unboundedPreceding, -1)
    onwards = fullness.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    d = d.withColumn("level", (F.col("budget") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                     / F.sum("weight").over(onwards))
    d = d.withColumn("capped", F.col("fill") <= F.col("level"))
    shared = F.min(F.when(~F.col("capped"), F.struct("fill", "level"))).over(everything)["level"]
    return (d.withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(shared * F.col("weight")))
            .select("no_source", "source_name", "source_size", "slices", "target", "budget"))


def time_slice(finish: Column, slices: int) -> Column:
    """Slice of a finish time: ``slices`` up to 1, and as many again for every doubling after it.

    A source sends evenly, so whatever its target, no slice holds more than about ``2 / slices`` of its copies.
    """
    doublings = F.floor(F.log2(F.greatest(finish, F.lit(1.0))))
    return F.floor((doublings + finish / F.pow(F.lit(2.0), doublings)) * F.lit(slices))


def _cuts(queued: DataFrame, weights, budget_share: float, max_passes: int) -> DataFrame:
    """One row per source: its size, its target and, for every pass, the last turn inside the mix."""
    key = ["no_source", "source_name"]
    checkpoint_root(queued.sparkSession)
    queued = queued.checkpoint()
    sizes = queued.groupBy(*key).agg(F.sum("size").alias("source_size"),
                                     F.ceil(F.count(F.lit(1)) / SLICE_ROWS).alias("slices"))
    targets = source_targets(sizes, weights, budget_share, max_passes).checkpoint()
    slices = queued.join(targets.select(*key, "slices", "source_size", "target"), key)
    slice_of = F.floor(F.col("turn.place") * F.col("slices"))
    sent = running_sum_before(slices, key, ["turn", "size"], slice_of, F.col("size"), "sent")
    copies = (sent.filter((F.col("size") > 0) & (F.col("target") > 0))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
              .withColumn("start", F.col("pass") * F.col("source_size") + F.col("sent"))
              .withColumn("finish", (F.col("start") + F.col("size")) / F.col("target"))
              .select(*key, "pass", "turn", "size", "target", "start", "finish").checkpoint())
    total = targets.agg(F.max("budget").alias("budget"), F.sum("slices").alias("slices")).first()
    order = ["finish", *key, "pass", "turn"]
    queue = running_sum_before(copies, [], order, time_slice(F.col("finish"), total["slices"] or 1), F.col("size"), "before")
    end = queue.filter(F.col("before") + F.col("size") <= (total["budget"] or 0.0)).agg(F.max("finish")).first()[0] or 0.0
    # The document that the end of the mix cuts through is in when at least half of it fits.
    taken = copies.filter((F.col("start") + F.col("size") / 2) / F.col("target") <= F.lit(end))
    cuts = (taken.groupBy(*key, "pass").agg(F.max("turn").alias("cut"))
            .groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("pass", "cut"))).alias("cuts")))
    return targets.join(cuts, key, "left")


def _passes(max_passes: int) -> Column:
    """How often a document is in the mix, from its turn and its source's cuts."""
    inside = [F.coalesce(F.col("turn") <= F.try_element_at("cuts", F.lit(p)), F.lit(False)).cast("int")
              for p in range(max_passes)]
    return sum(inside[1:], inside[0])


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[float, ...] = SOURCE_WEIGHTS, budget_share: float = BUDGET_SHARE,
             max_passes: int = MAX_PASSES) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes from it."""
    queued = _queued(docs, id_col, text_col, source_col, F.col(id_col).alias("doc_id"))
    checkpoint_root(docs.sparkSession)
    queued = queued.checkpoint()
    cuts = _cuts(queued.drop("doc_id"), weights, budget_share, max_passes)
    return (queued.join(cuts, ["no_source", "source_name"])
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _passes(max_passes)).alias("taken")))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: tuple[float, ...] = SOURCE_WEIGHTS, budget_share: float = BUDGET_SHARE,
                  max_passes: int = MAX_PASSES) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix uses it."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    cuts = _cuts(_queued(docs, id_col, text_col, source_col), weights, budget_share, max_passes)
    return (_queued(docs, id_col, text_col, source_col, row).join(cuts, ["no_source", "source_name"])
            .withColumn("passes", _passes(max_passes)).filter("passes > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("passes")))).select("row.*"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Mix plan over all documents."""
    return mix_plan(spark.read.parquet(f"{root}/documents.parquet"))
