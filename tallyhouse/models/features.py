"""Per-transaction features for the fraud models, built from transactions and their logs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import set_fingerprint
from tallyhouse.functions.money import is_finite
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize, materialize_measured

# Log categories emitted by payment processing. Each has a dedicated bit in `category_bits`,
# and any other category is hashed to one of the remaining bits.
CATEGORIES = (
    "auth",
    "challenge",
    "risk_check",
    "alert",
    "timeout",
    "retry",
    "decline",
    "payment",
    "receipt",
    "settlement",
    "review",
    "refund",
    "dispute",
    "system",
)
CATEGORY_BITS = 31

# Pseudo-count used to shrink each currency's mean and variance towards the global values.
_CURRENCY_PRIOR_WEIGHT = 2


def build_transaction_profiles(
    transactions_df: DataFrame, logs_df: DataFrame
) -> DataFrame:
    """Build a materialized feature table with one row per distinct transaction ID.

    `day` is the latest transaction date. `label` is 1 if any row is flagged as fraud, else 0 if any
    is flagged as legitimate, else null. The log features are `events` (count), `seconds` (time
    span), `hour` (of the first event), `trail` (hash of the category set) and `category_bits` (that
    set as a bitmask). Currencies and categories are trimmed and case-normalized.
    """
    amount = F.when(is_finite("amount"), F.col("amount"))
    payments_df = (
        transactions_df.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(
            F.max("transaction_date").alias("day"),
            F.expr("max(if(is_fraud IN (0, 1), is_fraud, NULL)) AS label"),
            F.min("user_id").alias("user_id"),
            F.expr("coalesce(min(upper(trim(currency))), '') AS currency"),
            F.log1p(F.max(F.abs(amount))).alias("log_amount"),
        )
    )
    log_features_df = (
        logs_df.groupBy(
            "transaction_id", F.expr("nullif(lower(trim(category)), '') AS category")
        )
        .agg(
            F.count("*").alias("events"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .groupBy("transaction_id")
        .agg(
            F.sum("events").alias("events"),
            F.expr("bigint(max(last_time) - min(first_time)) AS seconds"),
            F.expr("hour(min(first_time)) AS hour"),
            set_fingerprint("category").alias("trail"),
            F.bit_or(F.when(F.isnotnull("category"), _category_bit())).alias(
                "category_bits"
            ),
        )
    )
    profiles_df = payments_df.join(log_features_df, "transaction_id", "left")
    return materialize(profiles_df.fillna(0, ["events", "trail", "category_bits"]))


def with_amount_zscore(profiles_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add `amount_z`, the z-score of the log amount within its currency.

    This makes currencies comparable without exchange rates. Means and standard deviations come
    from `reference_df`. Rarer currencies are shrunk more strongly towards the global statistics.
    """
    stats_df = reference_df.groupBy("currency").agg(
        F.count("log_amount").alias("amounts"),
        F.sum("log_amount").alias("total"),
        F.sum(F.col("log_amount") ** 2).alias("squares"),
    )
    stats_df, global_means = materialize_measured(
        stats_df,
        **{
            name: F.try_divide(F.sum(name), F.sum("amounts"))
            for name in ("total", "squares")
        }
    )

    def smoothed_mean(name: str) -> Column:
        prior = _CURRENCY_PRIOR_WEIGHT * (global_means[name] or 0.0)
        return (F.zeroifnull(name) + prior) / (
            F.zeroifnull("amounts") + _CURRENCY_PRIOR_WEIGHT
        )

    stddev = F.sqrt(
        F.greatest(smoothed_mean("squares") - smoothed_mean("total") ** 2, F.lit(1e-6))
    )
    return (
        lookup_join(profiles_df, stats_df, "currency", "left")
        .withColumn("amount_z", (F.col("log_amount") - smoothed_mean("total")) / stddev)
        .drop("amounts", "total", "squares")
    )


def _category_bit() -> Column:
    known_bit = (
        F.nullifzero(F.array_position(F.lit(list(CATEGORIES)), F.col("category"))) - 1
    )
    hashed_bit = len(CATEGORIES) + F.pmod(
        F.hash("category"), F.lit(CATEGORY_BITS - len(CATEGORIES))
    )
    return F.call_function(
        "shiftleft", F.lit(1), F.coalesce(known_bit, hashed_bit).cast("int")
    )
