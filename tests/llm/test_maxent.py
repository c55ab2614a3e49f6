"""Tests for the maxent language model: token counts, normalization and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.class_softmax import NUM_LEAVES, WIDTH, ClassSoftmax
from tallyhouse.llm.maxent import score_texts, train_maxent
from tests.helpers import sort_rows
from tests.llm import corpora
from tests.llm.corpora import documents


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_expected_unigram_rows(
    records: list[tuple], train_records: list[tuple]
) -> list[tuple]:
    counts = Counter(token for record in train_records for token in tokenize(record[1]))
    smoothed_total = counts.total() + len(counts) + 1

    def score_record(doc_id, text, *_):
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        return doc_id, len(token_counts), sum(map(bool, token_counts)), score

    return sort_rows(score_record(*record) for record in records)


def assert_unigram_rows_close(scores, expected: list[tuple]) -> None:
    actual = sort_rows(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in scores
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )


def make_random_softmax() -> ClassSoftmax:
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(64, WIDTH)).astype(np.float32)
    return ClassSoftmax(rng.integers(1, 1000, NUM_LEAVES).astype(np.float64), weights)


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, medium_dir
):
    records = [
        (row["doc_id"], row["text"])
        for row in corpora.read_table_rows(medium_dir, "documents")
    ]
    train_records = [
        record for record in records if zlib.crc32(b"%d" % record[0]) % 7 != 2
    ]
    scores = queries.language_model_scores(spark, medium_dir).collect()
    assert_unigram_rows_close(
        scores, compute_expected_unigram_rows(records, train_records)
    )
    assert {row.doc_id for row in scores if not row.held_out} == set(
        dict(train_records)
    )
    assert {row.train_tokens for row in scores} == {
        sum(len(tokenize(text)) for _, text in train_records)
    }

    held_out = [row for row in scores if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.15


def test_learns_word_order_and_skip_grams(spark):
    rng = random.Random(2)

    def generate_phrases(follows_pattern: bool) -> str:
        # The third word of each phrase depends on the first; the middle word is unique noise.
        first_ids = [rng.randrange(8) for _ in range(40)]
        third_ids = (
            first_ids
            if follows_pattern
            else [(first_id + 1) % 8 for first_id in first_ids]
        )
        return " ".join(
            f"a{i} {rng.random()} b{j}" for i, j in zip(first_ids, third_ids)
        )

    model = train_maxent(
        documents(spark, [(doc_id, generate_phrases(True)) for doc_id in range(300)])
    )
    matching_text = generate_phrases(True)
    eval_texts = [
        matching_text,
        generate_phrases(False),
        " ".join(rng.sample(matching_text.split(), 120)),
    ]
    scores = (
        score_texts(documents(spark, enumerate(eval_texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert scores[0].score > scores[1].score + 40
    assert scores[0].score > scores[2].score + 40
    assert scores[0].base_score == pytest.approx(scores[2].base_score)


def test_leaf_probabilities_sum_to_one():
    sequences = np.array([[700, 5, leaf, 0] for leaf in range(NUM_LEAVES)], np.uint16)
    log_probs = (
        make_random_softmax()
        .log10_leaf_probabilities(sequences.ravel())
        .reshape(sequences.shape)
    )
    assert (10 ** log_probs[:, 2]).sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(log_probs[:, :2], axis=0) == pytest.approx([0, 0], abs=1e-6)


def test_log_likelihood_gradient_from_feature_counts_matches_finite_difference():
    softmax = make_random_softmax()
    symbols = np.random.default_rng(1).integers(1 << 16, size=300).astype(np.uint16)
    observed, expected = np.zeros((2, *softmax.weights.shape), np.float32)
    softmax.add_feature_counts(symbols, observed, expected)

    perturbation = (
        np.random.default_rng(2)
        .normal(0, 1e-3, softmax.weights.shape)
        .astype(np.float32)
    )
    log_likelihood_plus, log_likelihood_minus = (
        ClassSoftmax(softmax.leaf_counts, weights)
        .log10_leaf_probabilities(symbols)
        .sum()
        for weights in (softmax.weights + perturbation, softmax.weights - perturbation)
    )
    finite_difference = (log_likelihood_plus - log_likelihood_minus) * math.log(10) / 2
    assert finite_difference == pytest.approx(
        ((observed - expected) * perturbation).sum(), rel=0.01
    )


def test_handles_edge_case_rows_when_most_counts_come_from_join(spark):
    records = corpora.make_edge_case_records()
    docs = corpora.with_conflicting_columns(documents(spark, records))
    model = train_maxent(docs.filter("doc_id < 8"), steps=2, frequent_tokens=20)
    assert 0 < model.vocabulary.frequent.num_rows <= 20
    scores = score_texts(docs, model).collect()
    train_records = [
        record for record in records if record[0] is not None and record[0] < 8
    ]
    assert_unigram_rows_close(
        scores, compute_expected_unigram_rows(records, train_records)
    )
    assert all(-math.inf < row.score < 0 for row in scores)


def test_empty_tables(spark):
    model = train_maxent(documents(spark, []), steps=1)
    assert score_texts(documents(spark, []), model).collect() == []
    [row] = score_texts(documents(spark, [(1, "two words")]), model).collect()
    assert tuple(row)[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0
