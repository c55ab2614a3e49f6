"""Tests for reading, validating and loading text files. All data, valid or not, is synthetic."""

import os
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest

from tallyhouse import schemas
from tallyhouse.quality.audit import daily_coverage
from tallyhouse.quality.validation import find_invalid_lines
from tallyhouse.session import overriding
from tallyhouse.sources.delimited import (
    ITEM_FEED,
    read_delimited,
)
from tallyhouse.sources.lines import read_numbered_lines
from tests.datasets import LOG_LINES, TRANSACTION_LINES
from tests.helpers import sort_rows, rows, write_files

TX_HEADER = TRANSACTION_LINES[0]
LOG_HEADER = LOG_LINES[0]
DAY = date(2024, 1, 2)

TRANSACTION_PARSE_CASES = {
    "a,u,1.005,USD,2024-01-02,1": ("a", "u", 1.005, "USD", DAY, 1),
    '"b","","-2","US,D",2024-01-02 10:11:12,-1': ("b", None, -2.0, "US,D", DAY, -1),
    'c, u ,"12,50",\\N,2025-02-30,1.0': ("c", " u ", None, "\\N", None, None),
    "d,u,12f,руб,2024-01-02 noon,2147483648": ("d", "u", None, "руб", None, None),
    "#e,u": ("#e", "u", None, None, None, None),
    "f,u,3,EUR,2024-01-02,0,surplus": ("f", "u", 3.0, "EUR", DAY, 0),
    "g;u;3": ("g;u;3", None, None, None, None, None),
    ",,,,,": (None,) * 6,
    TX_HEADER: ("transaction_id", "user_id", None, "currency", None, None),
}

LONG_TEXT = "я" * 70_000
LOG_PARSE_CASES = {
    'a\tt\t2024-03-10 02:30:00\tauth\t say "hi", c:\\ ': (
        ("a", "t", datetime(2024, 3, 10, 2, 30), "auth", ' say "hi", c:\\ ')
    ),
    'b\tt\t2024-01-02T03:04:05.000006\t\t"x\ty"': (
        ("b", "t", datetime(2024, 1, 2, 3, 4, 5, 6), None, "x\ty")
    ),
    "c\tt\t2024-01-02 24:00:00\tauth\tx\ty": ("c", "t", None, "auth", "x"),
    f"d\t\t\t\t{LONG_TEXT}": ("d", None, None, None, LONG_TEXT),
    "\t\tunknown\t\t": (None,) * 5,
}


@pytest.fixture
def name() -> str:
    return f"table_{uuid.uuid4().hex}"


def test_csv_fields_are_cast_independently(spark, tmp_path):
    files = {
        "one.csv": [TX_HEADER, "", *TRANSACTION_PARSE_CASES, " \t"],
        "only_header.csv": [TX_HEADER],
    }
    parsed_df = read_delimited(
        spark, write_files(tmp_path, files), schemas.TRANSACTIONS
    )
    assert parsed_df.schema == schemas.TRANSACTIONS
    assert sort_rows(parsed_df) == sort_rows(TRANSACTION_PARSE_CASES.values())


def test_tsv_preserves_text_and_timestamps(spark, tmp_path):
    input_dir = write_files(tmp_path, {"one.txt": list(LOG_PARSE_CASES)})
    parsed_df = read_delimited(spark, input_dir, schemas.LOGS, sep="\t", header=False)
    assert sort_rows(parsed_df) == sort_rows(LOG_PARSE_CASES.values())


def test_multi_partition_read_preserves_lines_and_line_numbers(spark, tmp_path):
    lines = [TX_HEADER, *(f"t{i},u" if i % 7 else "" for i in range(500))]
    input_dir = write_files(tmp_path, {"big file+1.csv": lines, "small.csv": lines[:3]})
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        parsed_df = read_delimited(spark, input_dir, schemas.TRANSACTIONS)
        assert parsed_df.rdd.getNumPartitions() > 8
        assert parsed_df.count() == sum(map(bool, lines[1:] + lines[1:3]))
        numbered_lines = sort_rows(read_numbered_lines(spark, input_dir))
    assert numbered_lines == [
        *(
            ("big file+1.csv", line_number, line)
            for line_number, line in enumerate(lines, 1)
        ),
        *(
            ("small.csv", line_number, line)
            for line_number, line in enumerate(lines[:3], 1)
        ),
    ]


def test_validation_reports_first_error_per_line(spark, tmp_path):
    reason_by_line = {
        "i,o,p,4294967295,1": None,
        ',,"a,b",0,0': None,
        "  ": None,
        "i,o,p,4294967296,x": "quantity",
        "i,o,p,-1,1": "quantity",
        "i,o,p,1,": "unit_price",
        "i,o,p,x": "field_count",
        "i,o,p,1,1,": "field_count",
    }
    lines_df = read_numbered_lines(
        spark, write_files(tmp_path, {"items.csv": list(reason_by_line)})
    )
    assert sort_rows(find_invalid_lines(lines_df, ITEM_FEED)) == [
        ("items.csv", line_number, reason, line)
        for line_number, (line, reason) in enumerate(reason_by_line.items(), 1)
        if reason
    ]
