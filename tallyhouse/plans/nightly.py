"""Load the serving table nightly and record the aggregates restated by each run."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.plans.replication import SERVING_KEY
from tallyhouse.reports.transactions import daily_aggregate
from tallyhouse.sinks.commits import CommitLog
from tallyhouse.sinks.database import DatabaseTable
from tallyhouse.sinks.delivered import MergeOnReadTable
from tallyhouse.sinks.snapshots import SnapshotTable
from tallyhouse.workspace import materialize


@dataclass(frozen=True)
class NightlyLoad:
    """A nightly load from corrected transactions to a serving table, with restatement history."""

    source: MergeOnReadTable
    target: SnapshotTable | DatabaseTable
    nights: CommitLog

    def run(self, night_no: int, deliveries: DataFrame | None = None) -> None:
        """Merge `deliveries` into the source and upsert its daily aggregate into the target.

        A target that allows duplicate dates is rejected before any write. History is committed
        before the target is updated, so a run that fails at any point can be retried.
        Rerunning a completed night, even an earlier one, changes no rows.
        """
        if night_no < max(self.nights.folders(), default=night_no):
            return
        self.target.create_keyed(schemas.TX_DAILY_AGG, SERVING_KEY)
        is_new = night_no not in self.nights.folders()
        if is_new and deliveries is not None:
            self.source.add(
                self.source.winners(deliveries.dropna(subset="transaction_id"))
            )
        daily_df = materialize(daily_aggregate(self.source.read()))
        if is_new:
            changes_df = find_restatements(self.target.read(), daily_df)
            self.nights.publish(
                night_no, changes_df.select(F.lit(night_no).alias("night_no"), "*")
            )
        self.target.upsert(daily_df, SERVING_KEY)

    def history(self) -> DataFrame:
        """Return the `find_restatements` output of every committed run, with its `night_no`."""
        return self.source.spark.read.parquet(*self.nights.folders().values())


def find_restatements(serving_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return changed rows with `change` (`new` or `restated`) and the post-load `served_rows` count.

    Both inputs have one row per date, so the single-partition window stays small.
    """
    key, *value_cols = schemas.TX_DAILY_AGG.names
    value_struct = F.struct(*value_cols)
    combined_df = serving_df.select(key, value_struct.alias("old")).unionByName(
        daily_df.select(key, value_struct.alias("new")), allowMissingColumns=True
    )
    return (
        combined_df.groupBy(key)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .withColumn("served_rows", F.count("*").over(Window.partitionBy()))
        .filter("new IS NOT NULL AND new IS DISTINCT FROM old")
        .selectExpr(
            key, "if(old IS NULL, 'new', 'restated') AS change", "new.*", "served_rows"
        )
    )
