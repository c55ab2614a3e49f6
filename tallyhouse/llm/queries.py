"""Queries that run each operator with its production settings on the tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.decontamination import flag_contaminated
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.html_text import extract_main_text
from tallyhouse.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.maxent import score_texts, train_maxent
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.secret_scan import BASE_KINDS, summarize_secrets
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.token_shards import write_token_shards
from tallyhouse.workspace import new_temp_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Holdout splits as (number of folds, fold excluded from training).
_LANGUAGE_HOLDOUT = (5, 0)
_SCORING_HOLDOUT = (7, 2)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different parameters."""
    docs = read_table(spark, folder, "documents")
    return flag_contaminated(docs, read_table(spark, folder, "benchmark"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of the base kinds.

    Each document is treated as a repository, with its source as the owner.
    """

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*names))

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [kind.name for kind in BASE_KINDS]
    docs = read_table(spark, folder, "documents")
    return summarize_secrets(docs, repository="doc_id", owner="source").select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("bigint").alias(f"n_{name}")
            for name in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        format_spans(F.expr("filter(secrets, s -> s.verdict = 'live')")).alias(
            "live_spans"
        ),
        format_spans(F.expr("filter(secrets, s -> s.verdict = 'copied')")).alias(
            "copied_spans"
        ),
    )


def file_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the license of each row in `files`, its own or inherited from the nearest directory."""
    return scan_licenses(read_table(spark, folder, "files"))


def token_shard_digests(
    spark: SparkSession, folder: str, shard_folder: str | None = None
) -> DataFrame:
    """Write all documents to token shards in id order and summarize each stored document."""
    return encode_and_verify(
        read_table(spark, folder, "documents"), "doc_id", shard_folder
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds."""
    docs = read_table(spark, folder, "documents")
    held_out = corpus.in_fold(*_SCORING_HOLDOUT)
    model = train_maxent(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count and group among vectors with the same label."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = corpus.in_fold(*_LANGUAGE_HOLDOUT).alias("held_out")
    predictions = identify_languages(docs, train_language_model_with_holdout(docs))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def train_language_model_with_holdout(docs: DataFrame) -> LanguageModel:
    """Train the language ID model on four of five folds, holding one out for evaluation."""
    return train_language_model(docs.filter(~corpus.in_fold(*_LANGUAGE_HOLDOUT)))


def encode_and_verify(
    docs: DataFrame,
    order_by: Column | str,
    shard_folder: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write token shards and read back each document's `start`, `n_tokens` and `ids_crc32`.

    `shard_folder` defaults to a new folder in the shared workspace, and `tokenizer_folder` to the
    TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    shard_folder = shard_folder or new_temp_path(docs.sparkSession, "tokens")
    stored_docs = write_token_shards(
        docs, shard_folder, tokenizer_path, END_ID, order_by
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
