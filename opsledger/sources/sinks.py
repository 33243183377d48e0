"""Sinks: whole-table replacement and JSON export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from opsledger.session import scratch_path


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the whole content of the Parquet table at ``path`` with ``df``.

    ``df`` may be derived from the table it replaces: it is first written to a
    staging folder under the shared checkpoint folder, and the overwrite reads
    that fixed copy.  Fact tables are best partitioned by date.
    """
    spark = df.sparkSession
    staged = scratch_path(spark, "replace-staged")
    df.write.parquet(staged)
    writer = spark.read.parquet(staged).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write flat or nested rows as JSON lines, keeping NULL fields."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return path
