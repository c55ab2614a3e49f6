"""Tests for the corpus operators' CLI, run as a subprocess."""

import subprocess
import sys
from pathlib import Path

import tallyhouse
from tests.llm import corpora


def test_writes_shards_and_output_and_cleans_up_workspace(
    small_dir, tmp_path, monkeypatch
):
    conf_args = (
        f"--conf spark.checkpoint.dir={tmp_path} --conf spark.sql.shuffle.partitions=2"
    )
    monkeypatch.setenv(
        "PYSPARK_SUBMIT_ARGS", f"--master local[2] {conf_args} pyspark-shell"
    )
    output_args = [f"--output={tmp_path}/listed.parquet", f"--shards={tmp_path}/tokens"]
    subprocess.run(
        [
            sys.executable,
            "-m",
            "tallyhouse.llm",
            "tokens",
            "--data",
            small_dir,
            *output_args,
        ],
        cwd=Path(tallyhouse.__file__).parents[1],
        timeout=300,
        check=True,
    )
    output_rows = corpora.read_table_rows(str(tmp_path), "listed")
    assert len(output_rows) == len(corpora.read_table_rows(small_dir, "documents"))
    assert list(tmp_path.glob("tokens/shards/*.parquet"))
    assert not list(tmp_path.glob("tallyhouse-*"))
