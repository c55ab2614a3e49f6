"""Deduplicate and validate raw payments into one row per transaction, quarantining invalid rows."""

import logging
from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.money import is_finite
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.marts import publish_mart
from tallyhouse.workspace import materialize

log = logging.getLogger(__name__)

CLEAN = "clean"
FIRST_ACCEPTED_DAY = date(2024, 1, 1)
LAST_ACCEPTED_DAY = date(2025, 12, 31)


def classify_records(
    transactions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return each distinct record with its validation `outcome` and occurrence count (`copies`).

    Currency codes are trimmed and uppercased first. The outcome is the first failed check among
    missing_id, conflicting_id (another record has the same id), bad_amount, bad_currency, bad_date
    and bad_flag, otherwise `clean`. Refunds, zero amounts, unknown users and null flags are valid.
    """
    currency = F.translate(F.trim("currency"), ascii_lowercase, ascii_uppercase)
    distinct_df = materialize(
        transactions.withColumn("currency", currency)
        .groupBy(*schemas.TRANSACTIONS.names)
        .agg(F.count("*").alias("copies"))
    )
    id_counts_df = distinct_df.groupBy("transaction_id").agg(
        F.count("*").alias("claims")
    )
    checks = {
        "missing_id": F.col("transaction_id") != "",
        "conflicting_id": F.isnull("claims"),
        "bad_amount": is_finite("amount"),
        "bad_currency": F.col("currency").rlike(r"\A[A-Z]{3}\z"),
        "bad_date": F.col("transaction_date").between(start_date, end_date),
        "bad_flag": F.zeroifnull("is_fraud").isin(0, 1),
    }
    failure_reasons = (
        F.when(~check.eqNullSafe(True), reason) for reason, check in checks.items()
    )
    return lookup_join(
        distinct_df, id_counts_df.filter("claims > 1"), "transaction_id", "left"
    ).select(
        *schemas.TRANSACTIONS.names,
        F.coalesce(*failure_reasons, F.lit(CLEAN)).alias("outcome"),
        "copies"
    )


def clean_transactions(
    transactions: DataFrame,
    clean_path: str,
    quarantine_path: str,
    start_date: date = FIRST_ACCEPTED_DAY,
    end_date: date = LAST_ACCEPTED_DAY,
) -> tuple[DataFrame, DataFrame]:
    """Run `classify_records`, overwrite the clean and quarantine tables, and read both back."""
    classified_df = materialize(classify_records(transactions, start_date, end_date))
    is_clean = F.col("outcome") == CLEAN
    clean_df, rejected_df, outcome_counts = run_concurrently(
        transactions.sparkSession,
        lambda: publish_mart(
            classified_df.filter(is_clean), clean_path, single_file=False
        ),
        lambda: publish_mart(
            classified_df.filter(~is_clean), quarantine_path, single_file=False
        ),
        classified_df.groupBy("outcome").count().collect,
    )
    log.info("Records by outcome: %s", dict(sorted(outcome_counts)))
    return clean_df, rejected_df
