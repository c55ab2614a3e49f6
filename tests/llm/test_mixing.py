"""Tests for Poisson replication: the distribution of copy counts and resulting source proportions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import mixing
from tallyhouse.llm.mixing import mix_sources, compute_repetition_rates, replicate
from tallyhouse.session import overriding
from tests.helpers import sort_rows, get_executed_plan, rows, table
from tests.llm import corpora
from tests.llm.corpora import documents

RATES_SCHEMA = "source string, rate double"


@pytest.fixture(scope="module")
def docs(spark):
    """Return 16,000 web documents, 4,000 book documents and 1,000 with a null source."""
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 20000 THEN 'books' END AS source"
    )
    return spark.range(21_000).selectExpr(
        "id AS doc_id", "'same text' AS text", source_expr
    )


def test_computes_repetition_rates_from_weights(docs):
    assert sort_rows(
        compute_repetition_rates(docs, {"books": 3, None: 1, "absent": 9}, epochs=2)
    ) == [
        (None, 1000, 0.25, 10.5),
        ("books", 4000, 0.75, 7.875),
        ("web", 16000, 0.0, 0.0),
    ]
    assert [
        row[3] for row in sort_rows(compute_repetition_rates(docs))
    ] == pytest.approx([3, 1.5, 0.75])


def test_sizes_can_be_token_counts(docs):
    token_count = F.expr("CASE source WHEN 'web' THEN 1 WHEN 'books' THEN 12 END")
    rates_df = compute_repetition_rates(docs, exponent=0, size=token_count)
    assert [row[3] for row in sort_rows(rates_df)] == pytest.approx([0, 2 / 3, 2])


def test_sources_match_target_proportions(docs):
    mixed_df = mix_sources(docs, {"web": 0.2, "books": 0.5, None: 0.3})
    counts = dict(rows(mixed_df.groupBy("source").count()))
    for source, target in {"web": 4200, "books": 10_500, None: 6300}.items():
        assert abs(counts[source] - target) < 4 * math.sqrt(target)


@pytest.mark.parametrize("rate", [0.3, 4.0])
def test_copy_counts_are_poisson_distributed(spark, docs, rate):
    replicated_df = replicate(docs, table(spark, RATES_SCHEMA, [("web", rate)]))
    histogram = Counter(
        row["count"] for row in replicated_df.groupBy("doc_id").count().collect()
    )
    histogram[0] = 16_000 - histogram.total()
    for num_copies in range(12):
        expected = (
            16_000 * math.exp(-rate) * rate**num_copies / math.factorial(num_copies)
        )
        assert abs(histogram[num_copies] - expected) < 4 * math.sqrt(expected) + 1


def test_handles_poisson_pmf_underflow_at_high_rate(spark, docs):
    replicated_df = replicate(
        docs.filter("doc_id < 200"), table(spark, RATES_SCHEMA, [("web", 2000.0)])
    )
    copy_counts_df = replicated_df.groupBy("doc_id").count()
    mean, variance = copy_counts_df.agg(F.avg("count"), F.var_pop("count")).first()
    assert mean == pytest.approx(2000, abs=13) and variance == pytest.approx(
        2000, rel=0.4
    )


def test_high_rate_triggers_repartition_without_changing_output(
    spark, docs, monkeypatch
):
    subset_df = docs.filter("doc_id BETWEEN 15900 AND 16002")
    rates_df = table(spark, RATES_SCHEMA, [("web", 2.0), ("books", 5000.0)])
    repartitioned_df = replicate(subset_df, rates_df)
    assert "hashpartitioning(draw" in get_executed_plan(repartitioned_df)

    monkeypatch.setattr(mixing, "_MAX_LOCAL_RATE", math.inf)
    local_df = replicate(subset_df, rates_df)
    assert "hashpartitioning(draw" not in get_executed_plan(local_df)
    assert rows(repartitioned_df) == rows(local_df)


def test_output_order_is_shuffled_and_depends_only_on_seed(spark, docs):
    mixed_df = mix_sources(docs)
    doc_ids = [row.doc_id for row in mixed_df.collect()]
    with overriding(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert [
            row.doc_id for row in mix_sources(docs.repartition(5)).collect()
        ] == doc_ids
    assert [row.doc_id for row in mix_sources(docs, seed=1).collect()] != doc_ids
    assert sum(a == b for a, b in zip(doc_ids, doc_ids[1:])) < 10
    assert sum(a < b for a, b in zip(doc_ids, doc_ids[1:])) / len(
        doc_ids
    ) == pytest.approx(0.5, abs=0.02)
    assert "Python" not in get_executed_plan(mixed_df)


def test_preserves_edge_case_rows(spark):
    edge_case_df = corpora.with_conflicting_columns(
        documents(spark, corpora.make_edge_case_records())
    )
    mixed_df = mix_sources(edge_case_df, epochs=30)
    assert mixed_df.columns == edge_case_df.columns
    assert set(rows(mixed_df)) == set(rows(edge_case_df))


def test_handles_empty_inputs_and_rejects_negative_weights(spark, docs):
    assert mix_sources(documents(spark, [])).collect() == []
    assert mix_sources(docs, {}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs, {"web": -1})
