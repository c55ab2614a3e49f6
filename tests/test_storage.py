"""Tests for directory operations on special-character names and non-directory paths."""

from tallyhouse import storage


def test_list_names_preserves_special_characters(spark, tmp_path):
    names = ["_commits", "a, b", "c%20d+e", "отчёт.csv"]
    for name in names:
        (tmp_path / name).touch()
    assert storage.list_names(spark, str(tmp_path)) == names


def test_list_names_is_empty_for_empty_directory_file_or_missing_path(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    (tmp_path / "file").touch()
    for name in ("empty", "file", "missing"):
        assert storage.list_names(spark, str(tmp_path / name)) == []
