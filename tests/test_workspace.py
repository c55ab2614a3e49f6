"""Tests that intermediate data is written only to shared storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.session import run_concurrently
from tallyhouse.workspace import (
    IterationCheckpointer,
    Scratch,
    materialize,
    get_workspace_root,
)
from tests.helpers import sort_rows


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_workspace_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert get_workspace_root(session) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_root(make_stub_session(master, {}))


def test_local_mode_creates_and_reuses_workspace_dir():
    session = make_stub_session("local[2]", {})
    assert Path(get_workspace_root(session)).is_dir()
    assert get_workspace_root(session) == get_workspace_root(session)


def test_materialized_dataframe_reads_from_workspace(spark):
    materialized_df = materialize(spark.range(3))
    assert sort_rows(materialized_df) == [(0,), (1,), (2,)]
    root = get_workspace_root(spark).removeprefix("file:")
    assert all(root in file for file in materialized_df.inputFiles())


def test_checkpointer_retains_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer()
    first_df, _ = checkpointer.advance(spark.range(3))
    files = [Path(file.removeprefix("file:")) for file in first_df.inputFiles()]
    second_df, metrics = checkpointer.advance(
        first_df.selectExpr("id + 1 AS id"), total=F.sum("id")
    )
    assert (sort_rows(second_df), metrics) == ([(1,), (2,), (3,)], {"total": 6})
    assert not any(file.exists() for file in files)


def test_scratch_cleans_up_only_its_own_tables_on_failure(spark):
    retained_df = materialize(spark.range(2))
    with pytest.raises(OSError, match="made-up"), Scratch(spark) as scratch:
        files = scratch.materialize(retained_df).inputFiles()
        raise OSError("made-up failure")
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert retained_df.count() == 2


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
