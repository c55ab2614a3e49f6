"""Sinks round-trip data without loss and never expose uncommitted writes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from tallyhouse.sinks.changelog import ChangeLog, AdditiveChangeLog
from tallyhouse.sinks.clustered import ClusteredTable
from tallyhouse.sinks.marts import publish_marts
from tallyhouse.sinks.retention import obsolete_paths
from tallyhouse.sinks.snapshots import SnapshotTable
from tests.helpers import sort_rows, rows, table

KEY_VALUE_SCHEMA = "key int, value bigint"
EXISTING_ROWS = [(1, 10), (1, 10), (2, 20), (2, 21), (None, 30)]
INCOMING_ROWS = [(2, 99), (3, 99), (None, 99)]
MERGED_ROWS = [(None, 99), (1, 10), (1, 10), (2, 99), (3, 99)]

special_char_text = st.text(
    st.sampled_from(list(' ,"\\\t\n\r#\0\ufeff\u2028aя🙂')), max_size=6
)


@pytest.mark.usefixtures("like_a_cluster")
def test_clustered_files_are_sorted_and_split_a_hot_key(spark, tmp_path):
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS key", "if(id % 4 = 0, 0, id) AS value"
    )
    sink = ClusteredTable(spark, str(tmp_path / "table"), df.schema, ["key"])
    sink.create_if_absent()
    assert sink.read().isEmpty()
    sink.append(df)
    assert sort_rows(sink.read()) == sort_rows(df)

    file_keys = [
        pq.read_table(path)["key"].to_pylist() for path in tmp_path.glob("table/part-*")
    ]
    assert all(keys == sorted(keys) for keys in file_keys)
    key_ranges = sorted((keys[0], keys[-1]) for keys in file_keys)
    assert all(
        previous[1] <= current[0]
        for previous, current in zip(key_ranges, key_ranges[1:])
    )
    assert max(map(len, file_keys)) < 1000


def test_snapshot_upsert_replaces_by_key_and_is_idempotent(spark, tmp_path):
    sink = SnapshotTable(
        spark, str(tmp_path / "table"), table(spark, KEY_VALUE_SCHEMA, []).schema
    )
    assert sink.read().isEmpty()
    sink.replace(table(spark, KEY_VALUE_SCHEMA, EXISTING_ROWS))
    original_snapshot = sink.read()
    for _ in range(2):
        sink.upsert(table(spark, KEY_VALUE_SCHEMA, INCOMING_ROWS), ["key"])
        assert sort_rows(sink.read()) == MERGED_ROWS
    assert sort_rows(original_snapshot) == sort_rows(EXISTING_ROWS)


def test_uncommitted_snapshot_is_never_read(spark, tmp_path):
    sink = SnapshotTable(
        spark, str(tmp_path), table(spark, KEY_VALUE_SCHEMA, []).schema
    )
    sink.replace(table(spark, KEY_VALUE_SCHEMA, EXISTING_ROWS))
    uncommitted = sink.versions.write(2, table(spark, KEY_VALUE_SCHEMA, [(7, 7)]))
    assert sort_rows(sink.read()) == sort_rows(EXISTING_ROWS)

    sink.upsert(table(spark, KEY_VALUE_SCHEMA, INCOMING_ROWS), ["key"])
    assert sort_rows(sink.read()) == MERGED_ROWS
    (tmp_path / "notes").mkdir()
    marker, old_dir, orphan_dir = map(Path, obsolete_paths(spark, str(tmp_path)))
    assert (marker, orphan_dir) == (
        tmp_path / "_commits" / old_dir.name,
        tmp_path / uncommitted,
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (ChangeLog, [(None, 4), (0, 4), (1, 3)]),
        (AdditiveChangeLog, [(None, 10), (0, 6), (1, 4)]),
    ],
)
def test_changelog_is_unchanged_by_replays_compaction_and_cleanup(
    spark, tmp_path, kind, expected
):
    log = kind(spark, str(tmp_path / "log"), KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        log.publish(
            table(
                spark, KEY_VALUE_SCHEMA, [(None, batch_id), (batch_id % 2, batch_id)]
            ),
            batch_id,
        )
    assert sort_rows(log.read()) == expected
    assert sort_rows(log.current(log.versions(before=1))) == [(None, 0), (0, 0)]

    active_dirs = {Path(file).parent.name for file in log.versions().inputFiles()}
    assert len(active_dirs) == 2
    obsolete = [Path(path) for path in obsolete_paths(spark, str(tmp_path))]
    assert obsolete and active_dirs.isdisjoint(path.name for path in obsolete)

    for path in obsolete:
        remove = shutil.rmtree if path.is_dir() else Path.unlink
        remove(path)
    assert sort_rows(log.read()) == expected
    assert log.current(log.versions(before=4)).count() == 3
