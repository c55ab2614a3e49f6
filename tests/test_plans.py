"""Physical query plans retain the optimizations needed to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.cli.queries import QUERIES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.upsert import upsert_by_key
from tallyhouse.reports import queries as reports
from tallyhouse.reports.logs import log_categories_by_fraud, logs_per_tx
from tallyhouse.reports.orders import items_by_status, top_products
from tallyhouse.reports.warehouse import run_sql_reports
from tallyhouse.session import overriding
from tallyhouse.sources.dataset import Dataset, register_views
from tests.helpers import get_executed_plan, rows

REPORT_NAMES = [
    name for name, query in QUERIES.items() if query.__module__ == reports.__name__
]

# Lower the AQE partition size thresholds so the small test data triggers skew handling.
SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_avoid_python_udfs_and_cross_joins(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["logs_per_tx", "top_log_categories", "top_users", "top_products"]
)
def test_top_n_avoids_global_sort(spark, small_dir, name):
    assert "TakeOrderedAndProject" in get_executed_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["top_products_by_month", "dash_top_users_all_selections"]
)
def test_top_n_per_group_applies_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_executed_plan(reports.tx_by_currency(spark, small_dir))
    assert "PushedFilters: [In(currency" in plan
    assert "ReadSchema: struct<amount:double,currency:string>" in plan


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", ["items_by_status", "log_categories_by_fraud"])
def test_joined_reports_avoid_redundant_shuffles(spark, small_dir, name):
    final_plan = get_executed_plan(QUERIES[name](spark, small_dir)).split(
        "== Initial Plan =="
    )[0]
    assert final_plan.count("Exchange hashpartitioning") == 4


def test_sql_transaction_reports_share_one_scan(spark, small_dir):
    register_views(**Dataset(spark, small_dir).main_tables())
    results = run_sql_reports(spark, "transactions_v2", "logs_v2")
    direct_scans = [
        name for name in results if "transactions_v2" in str(results[name].inputFiles())
    ]
    assert direct_scans == ["logs_per_tx", "fraud_categories"]


@pytest.mark.parametrize(
    "combine",
    [
        lambda facts, lookup: lookup_join(facts, lookup, "key")
        .groupBy("key")
        .sum("value"),
        lambda facts, lookup: lookup_join(facts, lookup, "key", "left"),
        lambda facts, lookup: upsert_by_key(
            facts, lookup.toDF("key", "value"), ["key"]
        ),
    ],
    ids=["join_then_group", "left_join", "upsert"],
)
def test_hot_key_triggers_aqe_skew_join(spark, combine):
    with overriding(spark, SMALL_PARTITIONS_CONF):
        facts = spark.range(0, 90_000, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) DIV 1000000 AS value"
        )
        lookup = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()
        assert "skew=true" in get_executed_plan(combine(facts, lookup))


def test_mismatched_join_key_types_raise(spark):
    with pytest.raises(TypeError, match="different types"):
        lookup_join(spark.range(3), spark.range(3).selectExpr("int(id) AS id"), "id")


def test_hot_key_on_both_sides_avoids_join_explosion(spark):
    n = 1_000_000
    transactions = spark.range(n).selectExpr(
        "'t' AS transaction_id", "1D AS amount", "'USD' AS currency", "1 AS is_fraud"
    )
    logs = spark.range(n).selectExpr(
        "'t' AS transaction_id", "string(id) AS log_id", "'c' AS category"
    )
    assert rows(logs_per_tx(transactions, logs)) == [("t", 1.0, "USD", n * n)]
    assert rows(log_categories_by_fraud(transactions, logs)) == [("c", 1, n * n)]

    orders = spark.range(n).selectExpr("'o' AS order_id", "'paid' AS payment_status")
    items = spark.range(n).selectExpr(
        "'o' AS order_id", "'p' AS product_id", "2L AS quantity", "0.5D AS unit_price"
    )
    assert rows(top_products(orders, items)) == [("p", 2 * n * n, n * n)]
    assert rows(items_by_status(orders, items)) == [("paid", 1, 2 * n * n, n * n, 0.5)]
