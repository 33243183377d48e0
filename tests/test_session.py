"""Where intermediate tables go."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path
from types import SimpleNamespace

import pytest

from opsledger.llm.repeated_text import repeated_strings
from opsledger.session import checkpoint_root


def _session(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default), sparkContext=context)


def test_single_machine_may_use_its_temporary_folder():
    assert checkpoint_root(_session("local[4]"))


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(_session("spark://host:7077"))


def test_repeated_text_leaves_no_shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    shuffled = lambda: {p.name for p in Path(folder).glob("**/blockmgr-*/*/shuffle_*")}
    before = shuffled()
    passage = "".join(f"{i * i} " for i in range(200))     # made up for the test
    rows = spark.createDataFrame([(1, "a" + passage), (2, "b" + passage), (3, "c")], "doc long, text string")
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    kept = spark.conf.get(setting)
    assert {r.doc for r in repeated_strings(rows).collect()} == {1, 2}
    for _ in range(40):     # they are deleted in the background
        if not shuffled() - before:
            break
        time.sleep(0.25)
    assert not shuffled() - before
    assert spark.conf.get(setting) == kept
