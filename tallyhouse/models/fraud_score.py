"""Predict fraud probability with a model trained on earlier labelled transactions."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.models.features import (
    CATEGORY_BITS,
    build_transaction_profiles,
    with_amount_zscore,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize

# A user's own fraud rate outweighs the overall rate once they have this many transactions.
_USER_PRIOR_WEIGHT = 30


def compute_fraud_scores(
    transactions_df: DataFrame, logs_df: DataFrame, cutoff: date
) -> DataFrame:
    """Return `label` and `fraud_score` for each transaction dated on or after `cutoff`.

    Trains a logistic regression on labelled transactions before the cutoff, using log categories,
    time of day, amount z-score and user fraud history as features. Labels of the scored
    transactions are passed through for evaluation only.
    """
    profiles_df = build_transaction_profiles(transactions_df, logs_df)
    is_train = (F.col("day") < cutoff) & F.col("label").isNotNull()
    train_df = profiles_df.filter(is_train)
    n_train, n_fraud = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    base_rate = (n_fraud + 0.5) / (n_train + 1)

    features_df = _with_user_history(
        with_amount_zscore(profiles_df, train_df), train_df, is_train
    )
    features = _build_features(base_rate)
    features_df = features_df.withColumns(features)
    if 0 < n_fraud < n_train:
        score = _fit(features_df.filter(is_train), list(features))
    else:
        score = F.lit(base_rate)
    return features_df.filter(F.col("day") >= cutoff).select(
        "transaction_id", "label", F.round(score, 6).alias("fraud_score")
    )


def _with_user_history(
    profiles_df: DataFrame, train_df: DataFrame, is_train: Column
) -> DataFrame:
    """Add each user's leave-one-out transaction and fraud counts from the training set."""
    user_stats_df = train_df.groupBy("user_id").agg(
        F.count("*").alias("user_rows"), F.sum("label").alias("user_frauds")
    )
    own_count = is_train.cast("int")
    own_fraud_count = own_count * F.coalesce("label", F.lit(0))
    return lookup_join(profiles_df, user_stats_df, "user_id", "left").withColumns(
        {
            "user_rows": F.coalesce(F.col("user_rows") - own_count, F.lit(0)),
            "user_frauds": F.coalesce(F.col("user_frauds") - own_fraud_count, F.lit(0)),
        }
    )


def _build_features(base_rate: float) -> dict[str, Column]:
    """Build low-cardinality feature expressions, so identical training rows can be aggregated."""

    def discretize(value: str, limit: int) -> Column:
        return F.expr(
            f"rint(2 * least(greatest(coalesce({value}, 0), -{limit}), {limit})) / 2"
        )

    prior = _USER_PRIOR_WEIGHT
    user_risk = f"ln((user_frauds / {base_rate}D + {prior}) / (user_rows + {prior}))"
    bits = (
        F.expr(f"int(bit_get(category_bits, {bit}))") for bit in range(CATEGORY_BITS)
    )
    return {
        **{f"category_{bit}": is_set for bit, is_set in enumerate(bits)},
        "no_logs": F.expr("int(events = 0)"),
        "at_night": F.expr("int(coalesce(hour >= 23 OR hour < 6, false))"),
        "amount_level": discretize("amount_z", limit=3),
        "user_risk": discretize(user_risk, limit=3),
    }


def _fit(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its predicted probability as a native column expression.

    Identical rows are collapsed and weighted by count, so the optimiser scans only distinct rows.
    """
    weighted_df = materialize(train_df.groupBy("label", *feature_cols).count())
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=30).fit(
        assembled_df
    )
    terms = " + ".join(
        f"{weight}D * {name}" for weight, name in zip(model.coefficients, feature_cols)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept}D + {terms})))")
