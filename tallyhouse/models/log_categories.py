"""Predict a log's category from its message."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.messages import extract_distinct_words, pattern
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.workspace import materialize


def predict_categories(logs_df: DataFrame, cutoff: date) -> DataFrame:
    """Return `predicted_category` and `event_count` per distinct message in non-training logs.

    Categorized logs before `cutoff` form the training set. With numbers and codes masked, most
    messages match a known pattern and get its most frequent category. Unseen patterns are
    classified by their known words, falling back to the most frequent category overall.
    """
    nonempty_df = logs_df.filter("message != ''")
    is_train = F.expr(
        f"coalesce(event_time < TIMESTAMP_NTZ '{cutoff}' AND category != '', false)"
    )
    train_groups = nonempty_df.filter(is_train).groupBy(
        pattern("message").alias("pattern"), "category"
    )
    inference_df = (
        nonempty_df.filter(~is_train)
        .groupBy("message")
        .agg(F.count("*").alias("event_count"))
    )
    train_df, messages_df = run_concurrently(
        logs_df.sparkSession,
        lambda: materialize(train_groups.agg(F.count("*").alias("weight"))),
        lambda: materialize(inference_df.withColumn("pattern", pattern("message"))),
    )

    pattern_labels_df = train_df.groupBy("pattern").agg(_top_weighted_category())
    unseen_df = (
        messages_df.select("pattern")
        .distinct()
        .join(pattern_labels_df, "pattern", "left_anti")
    )
    voted_labels_df = (
        _compute_word_votes(unseen_df, train_df)
        .groupBy("pattern")
        .agg(_top_weighted_category())
    )
    fallback_df = _sum_weights(train_df, "category").agg(_top_weighted_category())
    prediction = F.coalesce("category", fallback_df.scalar()).alias(
        "predicted_category"
    )
    classified_df = lookup_join(
        messages_df, pattern_labels_df.union(voted_labels_df), "pattern", "left"
    )
    return classified_df.select("message", "event_count", prediction)


def _compute_word_votes(patterns_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Sum word votes into a `weight` per pattern and category.

    Each word votes for its most frequent category. The vote is the square of that category's share
    of the word's occurrences, which down-weights words common to many categories.
    """
    word = F.explode(extract_distinct_words("pattern")).alias("word")
    word_votes_df = (
        _sum_weights(train_df.select(word, "category", "weight"), "word", "category")
        .groupBy("word")
        .agg(
            _top_weighted_category(),
            F.expr(
                "CAST(pow(max(weight) / sum(weight), 2) AS decimal(7, 6)) AS weight"
            ),
        )
    )
    pattern_votes_df = lookup_join(
        patterns_df.select("pattern", word), word_votes_df, "word"
    )
    return _sum_weights(pattern_votes_df, "pattern", "category")


def _sum_weights(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("weight").alias("weight"))


def _top_weighted_category() -> Column:
    """Return an aggregate for the highest-weight row's category, breaking ties by smallest name."""
    return F.expr("min(struct(-weight, category)).category AS category")
