"""Re-running a multi-table job into the same folder leaves the same tables."""

import os

from opsledger.plans import assistant, film
from opsledger.sources.tables import read_table
from tests.conftest import rows_of_spark, sf_dir


def test_command_log_rerun_counts_nothing_twice(spark, tmp_path):
    path = sf_dir("odd")
    out = str(tmp_path / "log")
    first = assistant.run_command_log(spark, os.path.join(path, "utterances.parquet"), out)
    daily = rows_of_spark(spark.read.parquet(first["daily"]))
    resolved = spark.read.parquet(first["resolved"]).count()
    assistant.run_command_log(spark, os.path.join(path, "utterances.parquet"), out)
    assert rows_of_spark(spark.read.parquet(first["daily"])) == daily
    assert spark.read.parquet(first["resolved"]).count() == resolved
    distinct = read_table(spark, path, "utterances").select("utterance_id").distinct().count()
    assert resolved == distinct


def test_movie_revisions_rerun_gives_same_tables(spark, tmp_path):
    revisions = read_table(spark, sf_dir("odd"), "movie_revisions")
    out = str(tmp_path / "movies")
    paths = film.run_movie_revisions(revisions, out)
    before = {k: rows_of_spark(spark.read.parquet(v)) for k, v in paths.items()}
    film.run_movie_revisions(revisions, out)
    after = {k: rows_of_spark(spark.read.parquet(v)) for k, v in paths.items()}
    assert before == after
    assert len(before["movies"]) == revisions.select("movie_id").distinct().count()
