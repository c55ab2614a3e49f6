"""Apply late-arriving and corrected transactions to the stored table and its daily aggregate.

The latest delivery for each transaction id is selected by batch, then by arrival order.
It replaces all existing rows for that id in full, including any null values.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.upsert import latest_by_key, upsert_by_key, semi_join_by_key
from tallyhouse.reports.transactions import daily_aggregate
from tallyhouse.session import run_concurrently
from tallyhouse.sinks.delivered import MergeOnReadTable
from tallyhouse.sinks.marts import publish_mart
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.workspace import materialize

_KEY_COLUMNS = ["transaction_id"]
_COLUMNS = schemas.TRANSACTIONS.names


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest transaction row for each id, dropping deliveries with a null id."""
    valid_df = deliveries.dropna(subset=_KEY_COLUMNS)
    return latest_by_key(valid_df, _KEY_COLUMNS, schemas.DELIVERY_ORDER).select(
        *_COLUMNS
    )


def classify_changes(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return `updates_df` with `action` (insert, update or unchanged) and `replaced_rows` columns.

    An id is unchanged only if it has exactly one existing row and that row equals the update.
    """
    matches_df = (
        lookup_join(
            existing_df,
            updates_df.select(*_KEY_COLUMNS, F.struct(*_COLUMNS).alias("delivered")),
            _KEY_COLUMNS,
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.count("*").alias("replaced_rows"),
            F.bool_and(F.struct(*_COLUMNS) == F.col("delivered")).alias("same"),
        )
    )
    return updates_df.join(matches_df, _KEY_COLUMNS, "left").selectExpr(
        *_COLUMNS,
        """CASE WHEN replaced_rows IS NULL THEN 'insert'
                WHEN replaced_rows = 1 AND same THEN 'unchanged'
                ELSE 'update' END AS action""",
        "coalesce(replaced_rows, 0) AS replaced_rows",
    )


def merge_corrections(
    initial_df: DataFrame,
    deliveries: DataFrame,
    target: MergeOnReadTable,
    quarantine_path: str,
) -> DataFrame:
    """Merge the deliveries into `target` and return the resulting change for each id.

    `initial_df` is written only if the table does not exist. Ids that already have a later delivery
    are skipped and omitted from the result. Deliveries with a null id overwrite `quarantine_path`.
    """
    missing_id_df = deliveries.filter("transaction_id IS NULL")
    updates_df, *_ = run_concurrently(
        target.spark,
        partial(materialize, target.winners(deliveries.dropna(subset=_KEY_COLUMNS))),
        lambda: target.create_if_absent(initial_df),
        lambda: publish_mart(missing_id_df, quarantine_path, single_file=False),
    )
    existing_df = target.read()
    target.add(updates_df)
    return classify_changes(existing_df, updates_df)


def refresh_daily_aggregate(
    existing_df: DataFrame, deliveries: DataFrame, mart: SnapshotTable
) -> DataFrame:
    """Incrementally refresh `mart`, the daily aggregate of `existing_df`, with all later deliveries.

    The mart may already reflect some deliveries, so the dates of all deliveries and of the rows
    they replace are recomputed. Dates with no remaining rows are dropped. If the mart does not
    exist, it is first built from `existing_df`. Returns the updated mart, with `refreshed` flagging
    the dates of the latest deliveries and of the replaced rows.
    """
    if not mart.exists():
        mart.replace(daily_aggregate(existing_df))
    updates_df = materialize(get_latest_deliveries(deliveries))
    affected_dates, delivered_dates = run_concurrently(
        existing_df.sparkSession,
        lambda: get_affected_dates(existing_df, updates_df),
        lambda: _collect_dates(deliveries.dropna(subset=_KEY_COLUMNS)),
    )
    stale_dates = affected_dates | delivered_dates
    unchanged_df = mart.read().filter(~date_filter(stale_dates).eqNullSafe(True))
    mart.replace(
        unchanged_df.unionByName(
            recompute_daily_aggregate(existing_df, updates_df, stale_dates)
        )
    )
    return mart.read().withColumn(
        "refreshed", date_filter(affected_dates).eqNullSafe(True)
    )


def get_affected_dates(
    existing_df: DataFrame, updates_df: DataFrame
) -> set[date | None]:
    """Collect the dates of the updates and replaced rows. One value per day keeps the set small."""
    return _collect_dates(
        union_all([semi_join_by_key(existing_df, updates_df, _KEY_COLUMNS), updates_df])
    )


def recompute_daily_aggregate(
    existing_df: DataFrame, updates_df: DataFrame, dates: set[date | None]
) -> DataFrame:
    """Apply the updates and aggregate `dates`, which must include every date in `updates_df`."""
    return daily_aggregate(
        upsert_by_key(existing_df.filter(date_filter(dates)), updates_df, _KEY_COLUMNS)
    )


def date_filter(dates: set[date | None]) -> Column:
    """Build a filter from date literals so predicate pushdown can skip files for other dates."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(dates - {None}))
    predicate = (
        F.expr(f"transaction_date IN ({date_literals})")
        if date_literals
        else F.lit(False)
    )
    return predicate | F.isnull("transaction_date") if None in dates else predicate


def _collect_dates(df: DataFrame) -> set[date | None]:
    return {day for (day,) in df.select("transaction_date").distinct().collect()}
