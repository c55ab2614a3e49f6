"""Access to a directory of Parquet tables, as DataFrames or as named SQL views."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas, storage
from tallyhouse.sinks.commits import CommitLog
from tallyhouse.sinks.delivered import MergeOnReadTable

TRANSACTIONS_TABLE = "transactions_v2"
LOGS_TABLE = "logs_v2"
ORDERS_TABLE = "shop_orders"
ITEMS_TABLE = "order_items"
DELIVERIES_TABLE = "tx_deliveries"
ORDER_UPDATES_TABLE = "order_updates"
RATES_TABLE = "exchange_rates"

MAIN_TABLES = (TRANSACTIONS_TABLE, LOGS_TABLE, ORDERS_TABLE, ITEMS_TABLE)

# Maps each feed to the table that archives its raw uploaded lines.
UPLOAD_TABLES = {
    "transactions": "tx_file_lines",
    "logs": "log_file_lines",
    "orders": "order_file_lines",
    "items": "item_file_lines",
}

TABLE_SCHEMAS = {
    TRANSACTIONS_TABLE: schemas.TRANSACTIONS,
    LOGS_TABLE: schemas.LOGS,
    ORDERS_TABLE: schemas.ORDERS,
    ITEMS_TABLE: schemas.ORDER_ITEMS,
    DELIVERIES_TABLE: schemas.TX_DELIVERIES,
    ORDER_UPDATES_TABLE: schemas.ORDER_UPDATES,
    RATES_TABLE: schemas.EXCHANGE_RATES,
    **dict.fromkeys(UPLOAD_TABLES.values(), schemas.FILE_LINES),
}


@dataclass(frozen=True)
class Dataset:
    """A collection of tables stored as `<folder>/<table>.parquet` and read on demand.

    A table is a Parquet file, a directory of Parquet files, or a versioned table from `sinks`.
    """

    spark: SparkSession
    folder: str

    @property
    def transactions(self) -> DataFrame:
        """One row per transaction record."""
        return self.table(TRANSACTIONS_TABLE)

    @property
    def logs(self) -> DataFrame:
        """One row per transaction log event."""
        return self.table(LOGS_TABLE)

    @property
    def orders(self) -> DataFrame:
        """One row per shop order record."""
        return self.table(ORDERS_TABLE)

    @property
    def items(self) -> DataFrame:
        """One row per order line item."""
        return self.table(ITEMS_TABLE)

    @property
    def deliveries(self) -> DataFrame:
        """Late-arriving and corrected records received after the initial `transactions` load."""
        return self.table(DELIVERIES_TABLE)

    @property
    def order_updates(self) -> DataFrame:
        """New and updated orders received after the initial `orders` load."""
        return self.table(ORDER_UPDATES_TABLE)

    @property
    def rates(self) -> DataFrame:
        """One row per published daily exchange rate, in US dollars per unit of currency."""
        return self.table(RATES_TABLE)

    def uploaded_lines(self, feed_name: str) -> DataFrame:
        """Return the numbered lines of the text files uploaded for a feed."""
        return self.table(UPLOAD_TABLES[feed_name])

    def uploads(self) -> dict[str, DataFrame]:
        """Return `uploaded_lines` for every feed, keyed by feed name."""
        return {name: self.uploaded_lines(name) for name in UPLOAD_TABLES}

    def main_tables(self) -> dict[str, DataFrame]:
        """Return transactions, logs, orders and items, keyed by table name."""
        return {name: self.table(name) for name in MAIN_TABLES}

    def stored_tables(self) -> dict[str, DataFrame]:
        """Return the known tables that exist in the directory, keyed by table name."""
        entries = storage.list_names(self.spark, self.folder)
        return {
            name: self.table(name)
            for name in TABLE_SCHEMAS
            if f"{name}.parquet" in entries
        }

    def table(self, name: str, declared: bool = True) -> DataFrame:
        """Read a table's current rows, using its `declared` schema or else the inferred one."""
        path = self.path(name)
        schema = TABLE_SCHEMAS[name]
        if storage.is_folder(self.spark, path):
            if (
                merge_on_read_table := MergeOnReadTable(self.spark, path, schema)
            ).exists():
                return merge_on_read_table.read()
            path = CommitLog(self.spark, path).newest() or path
        return self.spark.read.load(path, "parquet", schema if declared else None)

    def path(self, table_name: str) -> str:
        """Return the storage path of a table."""
        return storage.join(self.folder, f"{table_name}.parquet")


def register_views(**views: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
