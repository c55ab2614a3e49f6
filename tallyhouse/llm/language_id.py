"""Language identification using multinomial naive Bayes over hashed character n-grams.

Texts are lowercased and each run of non-letter characters is collapsed to one space. N-grams of
one to four characters are hashed into a fixed number of features, so the model's size depends
only on the number of languages. The model is trained on all labelled rows in one pass.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import (
    ROW_BYTES,
    Batches,
    chunk_batches,
    map_batches,
    find_run_starts,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5
# The broadcast matrix takes 1 MB per language.
MAX_LANGUAGES = 256

_MAX_NGRAM_ORDER = 4
_FEATURE_BITS = 18
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))
# A row index within a chunk and a feature index must fit into 32 bits together.
_CHUNK_BYTES = ROW_BYTES << (30 - _FEATURE_BITS)
_WINDOW_CHARS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages`, their log priors, and log probabilities by feature and language."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its probability for each text in a chunk."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        code_points, row_indices = _normalize_code_points(texts)
        log_likelihoods = np.zeros((len(texts), len(self.languages)))
        for rows, features, counts in _iter_sparse_counts(code_points, row_indices):
            starts = find_run_starts(rows)
            terms = self.log_probabilities.take(features, axis=0).T * counts.astype(
                np.float32
            )
            log_likelihoods[rows[starts]] += np.add.reduceat(
                terms, starts, axis=1, dtype=np.float64
            ).T
        # Every n-gram order covers the same characters, so average their log-likelihoods.
        logits = self.log_priors + log_likelihoods / _MAX_NGRAM_ORDER
        scores = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        predictions = np.array(self.languages, object)[logits.argmax(axis=1)]
        # Normalization reduces a text without letters to a single space.
        has_letter = np.diff(find_run_starts(row_indices), append=len(row_indices)) > 1
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the `text` of all rows with a non-null `lang`. Rows are not deduplicated.

    The model is empty if no rows are labelled. Raises `ValueError` above `MAX_LANGUAGES` languages.
    """
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), corpus.sanitize_text()
    ).dropna()
    class_sizes = (
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(class_sizes) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    languages = [row["lang"] for row in class_sizes]

    partial_counts = map_batches(
        labelled, _count_features, "lang string, feature int, n bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    language_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    )
    counts = np.zeros((_NUM_FEATURES, len(languages)), np.float32)
    counts[totals["feature"].to_numpy(), language_indices.to_numpy()] = totals[
        "n"
    ].to_numpy()

    # Features unseen in training carry no information, so they keep a weight of zero.
    seen = counts.any(axis=1)
    smoothed = counts[seen] + smoothing
    log_probabilities = np.zeros_like(counts)
    log_probabilities[seen] = np.log(smoothed / smoothed.sum(axis=0, dtype=np.float64))
    doc_counts = np.array([row["count"] for row in class_sizes], np.float64)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and its posterior probability `score`, based only on `text`.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model is
    empty. Ties between languages are broken alphabetically.
    """
    return _classify_rows(
        docs.select(corpus.doc_id(), corpus.sanitize_text()), model, ["doc_id"]
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows, unchanged, where `identify_languages` finds a language with at least `min_score`.

    Rows are classified within their partitions, without a shuffle. An empty model filters out
    only texts without letters.
    """
    if not model.languages:
        return docs.filter(corpus.sanitize_text().rlike(r"\p{L}"))
    # Pack the other columns into a struct to avoid name collisions with the prediction columns.
    packed_row = F.struct("*").withField("text", F.lit("")).alias("row")
    classified = _classify_rows(
        docs.select(packed_row, corpus.sanitize_text()), model, ["row", "text"]
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    restored_row = F.col("row").withField("text", F.col("text")).alias("row")
    return classified.filter(is_confident).select(restored_row).select("row.*")


def _classify_rows(
    df: DataFrame, model: LanguageModel, keep_columns: list[str]
) -> DataFrame:
    """Classify each row's `text` and return `keep_columns` plus `lang_pred` and `score`."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def classify_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
            languages, scores = broadcast_model.value.classify(chunk["text"])
            predictions = chunk.select(keep_columns).append_column(
                "lang_pred", pa.array(languages, pa.string())
            )
            yield predictions.append_column("score", pa.array(scores))

    schema = (
        f"{df.select(*keep_columns).schema.toDDL()}, lang_pred string, score double"
    )
    return map_batches(df, classify_batches, schema)


def _count_features(batches: Batches) -> Batches:
    """Yield one task's partial feature counts for each language."""
    totals = defaultdict(lambda: np.zeros(_NUM_FEATURES, np.int64))
    for chunk in chunk_batches(batches, "text", _CHUNK_BYTES):
        for language in pc.unique(chunk["lang"]):
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            for _, features in _iter_ngram_features(*_normalize_code_points(texts)):
                np.add.at(totals[language.as_py()], features.ravel(), 1)
    for language, counts in totals.items():
        features = np.flatnonzero(counts[1:]).astype(np.int32) + 1
        labels = pa.repeat(language, len(features))
        yield pa.record_batch(
            {"lang": labels, "feature": features, "n": counts[features]}
        )


@cache
def _get_letter_lookup() -> np.ndarray:
    """Return a code point lookup table that maps letters to themselves and the rest to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, _SPACE)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized code points of all space-padded texts and the row index of each."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    lengths = np.array([len(text) for text in padded])
    code_points = _get_letter_lookup().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    mask = code_points != _SPACE
    mask[1:] |= mask[:-1].copy()
    mask[np.cumsum(lengths) - lengths] = True
    return (
        code_points[mask],
        np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)[mask],
    )


def _iter_ngram_features(
    code_points: np.ndarray, row_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's row indices and hashed n-gram features, by order and start position.

    Feature 0 is a placeholder for n-grams that would run past the end of their text.
    """
    for start in range(0, len(code_points), _WINDOW_CHARS):
        window_slice = slice(start, start + _WINDOW_CHARS + _MAX_NGRAM_ORDER - 1)
        window = code_points[window_slice]
        rows = row_indices[window_slice]
        hashes = np.zeros(min(len(window), _WINDOW_CHARS), np.uint32)
        features = np.zeros((_MAX_NGRAM_ORDER, len(hashes)), np.uint32)
        for order in range(_MAX_NGRAM_ORDER):
            last_chars = window[order : order + len(hashes)]
            size = len(last_chars)
            hashes = (hashes[:size] ^ last_chars) * _HASH_MULTIPLIER
            same_row = rows[:size] == rows[order : order + size]
            features[order, :size] = (hashes >> (32 - _FEATURE_BITS)) * same_row
        yield rows[:_WINDOW_CHARS], features


def _iter_sparse_counts(
    code_points: np.ndarray, row_indices: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each window's sparse count matrix as (rows, features, counts), sorted by row."""
    for rows, features in _iter_ngram_features(code_points, row_indices):
        keys = np.sort(rows << _FEATURE_BITS | features, axis=None)
        starts = find_run_starts(keys)
        unique_keys = keys[starts]
        yield unique_keys >> _FEATURE_BITS, unique_keys % _NUM_FEATURES, np.diff(
            starts, append=len(keys)
        )
