"""Unsupervised anomaly scoring for transactions.

Each signal is a *surprisal*: the negative log probability of a value at least as extreme.
This puts all signals on the same scale, so they can be summed (Fisher's method).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.messages import extract_device_ids
from tallyhouse.models.features import build_transaction_profiles, with_amount_zscore
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_rank
from tallyhouse.session import run_concurrently
from tallyhouse.workspace import materialize

# Pseudo-count of payments used to shrink a user's baseline amount towards the global mean.
_USER_PRIOR_WEIGHT = 5

_USER_BASELINE_AMOUNT = (
    f"(user_amount_sum - amount_z) / (user_amounts - 1 + {_USER_PRIOR_WEIGHT})"
)

# Log trail length and duration are heavy-tailed, so z-scores below this add little surprisal.
_DEVIATION_THRESHOLD = 3


def compute_anomaly_scores(transactions_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Rank distinct transactions by `anomaly_score`, the sum of six surprisals (1 is highest).

    The signals are an amount above the user's baseline, the user's least-used device in the log
    trail, a low-traffic hour, a rare combination of log categories, a high log count and a long
    trail duration. Missing signals contribute 0. `main_reason` names the largest contributor, so
    an analyst knows where to look.
    """
    profiles_df = build_transaction_profiles(transactions_df, logs_df).drop("label")
    features_df, devices_df, hours_df, trails_df, length_duration_signals = (
        run_concurrently(
            profiles_df.sparkSession,
            lambda: with_amount_zscore(profiles_df, profiles_df),
            lambda: _compute_device_surprisal(profiles_df, logs_df),
            lambda: _compute_frequency_surprisal(profiles_df, "hour"),
            lambda: _compute_frequency_surprisal(profiles_df, "trail"),
            lambda: _compute_length_duration_surprisal(profiles_df),
        )
    )
    user_stats_df = features_df.groupBy("user_id").agg(
        F.sum("amount_z").alias("user_amount_sum"),
        F.count("amount_z").alias("user_amounts"),
    )
    for lookup_df in (hours_df, trails_df, user_stats_df, devices_df):
        features_df = lookup_join(features_df, lookup_df, lookup_df.columns[0], "left")

    signals = {
        "amount": _upper_tail(
            F.expr(f"amount_z - coalesce({_USER_BASELINE_AMOUNT}, 0)")
        ),
        **{name: F.col(f"{name}_surprise") for name in ("device", "hour", "trail")},
        **length_duration_signals,
    }
    signal_cols = {name: f"{name}_surprise" for name in signals}
    reasons = (
        f"struct({column} AS size, '{name}' AS name)"
        for name, column in signal_cols.items()
    )
    scored_df = features_df.select(
        "transaction_id",
        "user_id",
        *(
            F.round(F.zeroifnull(signals[name]), 6).alias(signal_cols[name])
            for name in signals
        ),
    ).selectExpr(
        "*",
        f"round({' + '.join(signal_cols.values())}, 6) AS anomaly_score",
        f"if(anomaly_score > 0, greatest({', '.join(reasons)}).name, NULL) AS main_reason",
    )
    sort_keys = [F.desc("anomaly_score"), "transaction_id"]
    ranked_df = with_rank(materialize(scored_df), sort_keys, "anomaly_rank")
    return ranked_df.select(
        "transaction_id",
        "user_id",
        "anomaly_score",
        "anomaly_rank",
        "main_reason",
        *signal_cols.values(),
    )


def _upper_tail(z_score: Column) -> Column:
    """Return the normal upper-tail surprisal, using a logistic approximation with slope 1.702."""
    logit = 1.702 * z_score
    return F.greatest(logit, F.lit(0)) + F.log1p(F.exp(-F.abs(logit)))


def _compute_device_surprisal(profiles_df: DataFrame, logs_df: DataFrame) -> DataFrame:
    """Compute `device_surprise` per transaction from the device its user has used least."""
    devices_df = logs_df.select(
        "transaction_id", F.explode(extract_device_ids("message")).alias("device")
    )
    users_df = profiles_df.select("transaction_id", "user_id")
    usage_df = materialize(
        lookup_join(devices_df.distinct(), users_df, "transaction_id")
    )
    device_counts_df = usage_df.groupBy("user_id", "device").agg(
        F.count("*").alias("of_device")
    )
    user_counts_df = usage_df.groupBy("user_id").agg(F.count("*").alias("of_user"))
    counts_df = lookup_join(device_counts_df, user_counts_df, "user_id")
    return (
        lookup_join(usage_df, counts_df, ["user_id", "device"])
        .groupBy("transaction_id")
        .agg(F.expr("max(ln(of_user / of_device)) AS device_surprise"))
    )


def _compute_frequency_surprisal(profiles_df: DataFrame, signal: str) -> DataFrame:
    """Compute `<signal>_surprise` per value from the share of rows with equally or more rare ones.

    The unpartitioned windows run in a single task, but only over the distinct frequencies, of
    which n rows have fewer than sqrt(2n).
    """
    counts_df = materialize(profiles_df.dropna(subset=signal).groupBy(signal).count())
    histogram_df = counts_df.groupBy("count").agg(F.sum("count").alias("profiles"))
    global_window = Window.partitionBy()
    running_window = Window.orderBy("count")
    inverse_prob = F.sum("profiles").over(global_window) / F.sum("profiles").over(
        running_window
    )
    surprisal_df = histogram_df.select(
        "count", F.log(inverse_prob).alias(f"{signal}_surprise")
    )
    return materialize(lookup_join(counts_df, surprisal_df, "count").drop("count"))


def _compute_length_duration_surprisal(profiles_df: DataFrame) -> dict[str, Column]:
    """Return surprisal expressions for a trail's log-transformed `length` and `duration`."""
    metrics = {"length": F.log1p("events"), "duration": F.log1p("seconds")}
    stats_df = profiles_df.agg(
        *(F.array(F.avg(metric), F.stddev(metric)) for metric in metrics.values())
    )
    return {
        name: _upper_tail(
            (metric - F.lit(mean)) / max(stddev or 0, 1e-3) - _DEVIATION_THRESHOLD
        )
        for (name, metric), (mean, stddev) in zip(metrics.items(), stats_df.first())
    }
