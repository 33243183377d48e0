"""How many texts go to a Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS = 500
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_text_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python workers a few hundred at a time.

    The usual ten thousand rows suit numbers; as many long texts, held by every
    worker and once more by the executor that sends them, take up its memory.
    """
    if not 0 < int(spark.conf.get(_SETTING)) <= ROWS:
        spark.conf.set(_SETTING, str(ROWS))
