"""Tests for multi-megabyte texts, deliberately invalid UTF-8 and extra columns of unusual types."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import queries
from tests.helpers import table
from tests.llm.corpora import documents, generate_text

# Dummy credential, used only for testing.
TEXT_SUFFIX = (
    f"{generate_text(0, 30)} token=made-up-value\nReleased under the MIT License."
)
EXTRA_COLUMNS = [
    "map('k', array(1.5)) AS `a.b`",
    "TIMESTAMP_NTZ '2024-03-10 02:30:00' AS row",
    "named_struct('text', X'00ff') AS score",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("extremes")
    records = [
        (1, f"{generate_text(1, 400_000)} {TEXT_SUFFIX}"),
        (3, generate_text(3, 400_000)),
        (4, generate_text(4)),
    ]
    malformed_text = F.expr("if(doc_id = 4, concat(text, string(X'c328')), text)")
    docs = (
        documents(spark, records)
        .withColumn("text", malformed_text)
        .selectExpr("*", *EXTRA_COLUMNS)
    )
    docs.write.parquet(f"{root}/documents.parquet")
    docs.selectExpr("*", "source repository", "'a' path").write.parquet(
        f"{root}/files.parquet"
    )
    benchmark_df = table(
        spark, "item_id bigint, text string", [(1, generate_text(0, 30))]
    )
    benchmark_df.write.parquet(f"{root}/benchmark.parquet")
    return str(root)


@pytest.mark.parametrize(
    "query, column, expected",
    [
        (queries.secret_spans, "n_assign", [1, 0, 0]),
        (queries.file_licenses, "license", ["MIT", None, None]),
        (queries.language_model_scores, "n_tokens", [400_037, 400_001, 81]),
    ],
)
def test_queries_do_not_truncate_long_texts(spark, folder, query, column, expected):
    assert [
        row[column] for row in query(spark, folder).orderBy("doc_id").collect()
    ] == expected


def test_stages_can_be_chained_without_intermediate_writes(spark, folder):
    docs = input_df = spark.read.parquet(f"{folder}/documents.parquet")
    *filter_stages, (_, mix), (_, write_tokens) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = stage(spark, docs, folder)
    expected_df = input_df.filter("doc_id > 1").drop("text").orderBy("doc_id")
    assert docs.drop("text").orderBy("doc_id").collect() == expected_df.collect()
    mixed_df = mix(spark, docs, folder)
    assert write_tokens(spark, mixed_df, folder).count() == mixed_df.count()
