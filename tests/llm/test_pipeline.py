"""Per-stage and end-to-end tests for the corpus pipeline on a synthetic corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from tallyhouse.llm.token_shards import TokenShards
from tests.helpers import table
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text

BENCHMARK_TEXT = generate_text(999, 30)
CLEAN_DOCS = [
    (doc_id, generate_text(doc_id, 900, lang), lang, "web" if doc_id % 10 else "books")
    for doc_id, lang in enumerate(["en", "de", "es"] * 40)
]
LOW_QUALITY_DOCS = [(200, None, None, None), (201, ""), (202, "3.14 + 2")]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (210, CLEAN_DOCS[1][1]),
    (211, CLEAN_DOCS[3][1] + " more"),
    (None, CLEAN_DOCS[6][1].upper()),
]
CONTAMINATED_DOCS = [
    (220, f"{generate_text(220)} {BENCHMARK_TEXT} {generate_text(221)}")
]


def write_corpus(spark, folder, records) -> str:
    docs = corpora.with_conflicting_columns(documents(spark, records))
    docs.write.parquet(str(folder / "documents.parquet"))
    benchmark_df = table(spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)])
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    records = CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    return write_corpus(spark, tmp_path_factory.mktemp("corpus"), records)


@pytest.fixture(scope="module")
def results(spark, folder) -> list[list]:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}.parquet")
        output_df = spark.read.parquet(f"{folder}/{name}.parquet")
        assert output_df.schema == docs.schema
        docs = output_df
        doc_ids_by_stage.append(
            [row["doc_id"] for row in corpora.read_table_rows(folder, name)]
        )
    return doc_ids_by_stage


def test_each_filter_removes_exactly_its_target_documents(results):
    for doc_ids, expected in zip(
        results,
        [
            CLEAN_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS + CONTAMINATED_DOCS,
            CLEAN_DOCS,
        ],
    ):
        assert Counter(doc_ids) == Counter(record[0] for record in expected)


def test_mixing_upsamples_smaller_source(results):
    assert set(results[3]) <= set(results[2])
    assert sum(doc_id % 10 == 0 for doc_id in results[3]) / len(results[3]) > 0.15


def test_shards_contain_all_mixed_documents_in_order(spark, folder, results, tmp_path):
    result_rows = (
        corpus_pipeline.run(spark, folder, str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in result_rows] == results[3]
    assert TokenShards(spark, str(tmp_path / "tokens")).documents().count() == len(
        result_rows
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
