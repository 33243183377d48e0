"""Exact de-duplication of documents by content hash.

Two texts are the same when nothing but white space sets them apart.  Rows are
grouped by a 128-bit hash of the text without white space *and* that text
itself, so a hash collision can never merge two different texts: the hash
places and orders the groups, the grouping compares bytes.  Map-side
aggregation leaves at most one row per text and task, so a text that fills a
third of the corpus is no burden to any single task.

Defined cases: a null text counts as empty; all empty texts are equal to each
other; rows without an id rank after rows with one; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """``text`` without blanks, tabs and line ends; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _preference(text: Column, doc_id: Column) -> Column:
    """Smallest for the row to keep: longest original text, then smallest id, null ids last."""
    return F.struct((-F.length(F.coalesce(text, F.lit("")))).alias("shortness"),
                    doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Every row's id with the id that stays for its text, the group's size and the text's SHA-256.

    ``content_hash`` only decides where a group is formed; any function of the
    text gives the same result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    bare = without_white_space(F.col("text"))
    groups = (rows.select(content_hash(bare).alias("content_hash"), bare.alias("bare"),
                          _preference(F.col("text"), F.col("doc_id")).alias("preference"))
              .groupBy("content_hash", "bare")
              .agg(F.min("preference").alias("first"), F.count(F.lit(1)).alias("group_size"))
              .select("content_hash", F.sha2("bare", 256).alias("text_sha256"),
                      F.col("first.doc_id").alias("keep_id"), "group_size"))
    members = rows.select("doc_id", content_hash(bare).alias("content_hash"),
                          F.sha2(bare, 256).alias("text_sha256"))
    return (members.join(groups, ["content_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One whole row of ``docs`` per text, chosen as in :func:`duplicate_groups`; all columns stay."""
    bare = without_white_space(F.col(text_col))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), bare.alias("bare"),
                       _preference(F.col(text_col), F.col(id_col)).alias("preference"))
    return (rows.groupBy(F.md5("bare").alias("content_hash"), "bare")
            .agg(F.min_by("row", "preference").alias("row")).select("row.*"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Exact-duplicate groups of all documents."""
    return duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
