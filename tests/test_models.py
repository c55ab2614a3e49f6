"""Models are accurate on held-out data, avoid data leakage and handle edge cases."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.models import queries
from tallyhouse.models.anomalies import compute_anomaly_scores
from tallyhouse.models.forecast import forecast_orders
from tallyhouse.models.fraud_score import compute_fraud_scores
from tallyhouse.models.log_categories import predict_categories
from tallyhouse.models.queries import CUTOFF
from tallyhouse.models.recommendations import LARGE_BASKET_USERS, recommend
from tallyhouse.models.segments import segment_users
from tallyhouse.session import overriding
from tallyhouse.sources.dataset import Dataset
from tests.helpers import sort_rows, connect_duckdb, rows, table

LABELS_SQL = """
    SELECT transaction_id, max(is_fraud) FILTER (is_fraud IN (0, 1)) AS label,
           max(transaction_date) AS day
    FROM transactions_v2 WHERE transaction_id IS NOT NULL GROUP BY ALL"""

PURCHASES_SQL = f"""
    SELECT DISTINCT user_id, product_id, order_date < '{CUTOFF}' AS earlier
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE payment_status = 'paid' AND user_id <> '' AND product_id <> ''"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores[labels.notna()].rank()
    n_pos = (labels == 1).sum()
    n_neg = (labels == 0).sum()
    return (ranks[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize(
    "query",
    [
        queries.fraud_score_model,
        queries.tx_anomaly_scores,
        queries.log_category_model,
        queries.user_segments,
        queries.product_recommendations,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


class TestFraudScores:
    @pytest.mark.parametrize("dataset", ["medium_dir", "large_dir"])
    def test_holdout_roc_auc_meets_threshold(self, spark, request, dataset):
        scored = queries.fraud_score_model(
            spark, request.getfixturevalue(dataset)
        ).toPandas()
        assert compute_roc_auc(scored.label, scored.fraud_score) >= 0.78

    def test_scores_all_holdout_transactions_without_label_leakage(
        self, spark, awkward_dir
    ):
        data = Dataset(spark, awkward_dir)
        scored = sort_rows(compute_fraud_scores(data.transactions, data.logs, CUTOFF))
        holdout_sql = (
            f"SELECT transaction_id, label FROM ({LABELS_SQL}) WHERE day >= '{CUTOFF}'"
        )
        assert [row[:2] for row in scored] == sort_rows(
            connect_duckdb(awkward_dir).sql(holdout_sql).fetchall()
        )
        assert all(0 <= score <= 1 for *_, score in scored)

        is_scored = F.col("transaction_id").isin([row[0] for row in scored])
        altered_label = F.when(is_scored, 1).otherwise(F.col("is_fraud"))
        rescored = compute_fraud_scores(
            data.transactions.withColumn("is_fraud", altered_label), data.logs, CUTOFF
        )
        assert sort_rows(rescored.drop("label")) == [
            (tx_id, score) for tx_id, _, score in scored
        ]


class TestAnomalies:
    def test_ranks_fraud_high_without_labels(self, spark, large_dir):
        data = Dataset(spark, large_dir)
        unlabelled = data.transactions.withColumn("is_fraud", F.lit(None).cast("int"))
        scored = compute_anomaly_scores(unlabelled, data.logs).toPandas()
        scored = scored.merge(
            connect_duckdb(large_dir).sql(LABELS_SQL).df().astype({"label": float})
        )
        assert compute_roc_auc(scored.label, scored.anomaly_score) >= 0.72
        assert (
            scored[scored.anomaly_rank <= 1000].label.mean() >= 8 * scored.label.mean()
        )

    @pytest.mark.usefixtures("like_a_cluster")
    def test_every_transaction_has_unique_rank_and_finite_score(
        self, spark, awkward_dir
    ):
        scored = (
            queries.tx_anomaly_scores(spark, awkward_dir)
            .orderBy("anomaly_rank")
            .toPandas()
        )
        expected = connect_duckdb(awkward_dir).sql(LABELS_SQL).df()
        assert sorted(scored.transaction_id) == sorted(expected.transaction_id)
        assert list(scored.anomaly_rank) == list(range(1, len(expected) + 1))
        assert scored.anomaly_score.is_monotonic_decreasing
        components = scored.filter(like="_surprise")
        assert np.allclose(components.sum(axis=1), scored.anomaly_score) and (
            components >= 0
        ).all(axis=None)

    def test_amount_outlier_ranks_first_with_amount_as_reason(self, spark):
        amounts = {f"t{n}": 10.0 + n % 3 for n in range(50)} | {"odd": 9000.0}
        transactions = [
            (tx_id, "u", amount, "USD", CUTOFF, 0) for tx_id, amount in amounts.items()
        ]
        scored = compute_anomaly_scores(
            table(spark, schemas.TRANSACTIONS, transactions),
            table(spark, schemas.LOGS, []),
        )
        top_anomaly = scored.where("anomaly_rank = 1").first()
        assert (top_anomaly.transaction_id, top_anomaly.main_reason) == (
            "odd",
            "amount",
        )

    def test_each_log_feature_contributes_to_score(self, spark):
        noon = datetime(2025, 1, 1, 12)
        default_device = "device=5555555555"
        anomalies = {
            "storm": ("length", [(noon, "auth", None)] * 5000),
            "slow": ("duration", [(noon + timedelta(days=9), "auth", None)]),
            "unseen": ("trail", [(noon, "chargeback", None)]),
            "high_device": ("device", [(noon, "auth", "device=ffffffffff")]),
            "low_device": (
                "device",
                [(noon, "auth", f"{default_device} device=0000000001")],
            ),
        }
        tx_events = {f"t{n}": [(noon, "auth", None)] * (n % 3) for n in range(50)}
        tx_events |= {tx_id: events for tx_id, (_, events) in anomalies.items()}
        transactions = [(tx_id, "u", 10.0, "USD", CUTOFF, 0) for tx_id in tx_events]
        first_log = (noon, "auth", default_device)
        logs = [
            ("l", tx_id, *log)
            for tx_id in tx_events
            for log in [first_log, *tx_events[tx_id]]
        ]
        scored = compute_anomaly_scores(
            table(spark, schemas.TRANSACTIONS, transactions),
            table(spark, schemas.LOGS, logs),
        )
        top = scored.where("anomaly_rank <= 5").select("transaction_id", "main_reason")
        assert dict(rows(top)) == {
            tx_id: reason for tx_id, (reason, _) in anomalies.items()
        }

    def test_detects_amount_outlier_in_rare_currency(self, spark):
        transactions = [
            (f"t{n}", f"u{n}", 10.0 + n, "USD", CUTOFF, 0) for n in range(30)
        ]
        transactions += [
            (f"k{n}", f"v{n}", [9, 8, 1e5][n], "KWD", CUTOFF, 0) for n in range(3)
        ]
        scored = compute_anomaly_scores(
            table(spark, schemas.TRANSACTIONS, transactions),
            table(spark, schemas.LOGS, []),
        )
        assert scored.where("anomaly_rank = 1").first().transaction_id == "k2"


class TestLogCategories:
    def test_holdout_accuracy_meets_threshold(self, spark, large_dir):
        predicted = queries.log_category_model(spark, large_dir)
        logs = Dataset(spark, large_dir).logs.where(
            f"event_time >= '{CUTOFF}' AND category != ''"
        )
        is_correct = F.expr("int(category = predicted_category)")
        assert logs.join(predicted, "message").agg(F.avg(is_correct)).first()[0] >= 0.9

    def test_returns_one_row_per_non_training_message(self, spark, awkward_dir):
        sql = f"""
            SELECT message, count(*) FROM logs_v2 WHERE message <> ''
            AND (event_time < '{CUTOFF}' AND category <> '') IS NOT TRUE GROUP BY ALL"""
        predicted = sort_rows(queries.log_category_model(spark, awkward_dir))
        assert [row[:2] for row in predicted] == sort_rows(
            connect_duckdb(awkward_dir).sql(sql).fetchall()
        )
        assert all(category for *_, category in predicted)

    def test_falls_back_from_patterns_to_tokens_to_majority_class(self, spark):
        train_time = datetime(2025, 6, 30, 23, 59)
        holdout_time = datetime(2025, 7, 1)
        training = [("auth", "session 1 opened")] * 3 + [
            ("retry", "queued in lane 2")
        ] * 2
        expected = {"queued in lane 77": "retry", "QUEUED late": "retry", "???": "auth"}
        records = [("l", "t", train_time, *example) for example in training]
        records += [
            ("l", "t", holdout_time, "misleading", message) for message in expected
        ]
        logs = table(spark, schemas.LOGS, records)
        assert (
            dict(rows(predict_categories(logs, CUTOFF).drop("event_count"))) == expected
        )
        untrained = predict_categories(logs, date(2000, 1, 1))
        assert {row.predicted_category for row in untrained.collect()} == {None}


class TestSegments:
    @pytest.mark.parametrize("dataset", ["awkward_dir", "large_dir"])
    def test_assigns_users_to_nearest_centroid_with_low_inertia(
        self, spark, request, dataset
    ):
        data_dir = request.getfixturevalue(dataset)
        users = queries.user_segments(spark, data_dir).orderBy("user_id").toPandas()
        sql = """
            SELECT ln(count(*)), ln(avg(total_amount)) FROM shop_orders
            WHERE payment_status = 'paid' AND user_id <> '' AND isfinite(total_amount)
              AND total_amount > 0 GROUP BY user_id ORDER BY user_id"""
        points = users[["log_orders", "log_mean_value"]]
        assert np.allclose(
            points, connect_duckdb(data_dir).sql(sql).fetchall(), rtol=1e-12
        )

        centroids = points.groupby(users.segment).mean()
        assert list(centroids.index) == [0, 1, 2, 3]
        distances = ((points.values[:, None] - centroids.values) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == users.segment).mean() >= 0.99
        assert (
            distances.min(axis=1).sum()
            <= 0.31 * ((points - points.mean()) ** 2).values.sum()
        )

    @pytest.mark.parametrize(
        "values",
        [
            [5.0],
            [5.0, 5.01, 900.0],
            [1.0, 1.01, 1.02, 1e6],
            [1.0, 1.01, 1.02, 1.03, 1.04, 1e6],
        ],
    )
    def test_near_duplicate_points_populate_as_many_segments_as_possible(
        self, spark, values
    ):
        records = [
            ("o", f"{prefix}{v}", CUTOFF, "paid", v) for v in values for prefix in "ab"
        ]
        segments = segment_users(table(spark, schemas.ORDERS, records))
        assignments = set(rows(segments.select("log_mean_value", "segment")))
        assert len(assignments) == len(values)
        assert {segment for _, segment in assignments} == set(
            range(min(len(values), 4))
        )


class TestRecommendations:
    def test_outperforms_popularity_baseline(self, spark, large_dir):
        conn = connect_duckdb(large_dir)
        conn.register(
            "advice", queries.product_recommendations(spark, large_dir).toArrow()
        )
        model_hits, baseline_hits = conn.sql(
            f"""
            WITH purchases AS ({PURCHASES_SQL}), past AS (FROM purchases WHERE earlier),
            future AS (FROM purchases WHERE NOT earlier), popular AS (
                SELECT user_id, product_id
                FROM (SELECT DISTINCT user_id FROM past)
                CROSS JOIN (SELECT product_id, count(*) AS buyers FROM past GROUP BY ALL)
                ANTI JOIN past USING (user_id, product_id)
                QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY -buyers, product_id) <= 10
            )
            SELECT (SELECT count(*) FROM advice JOIN future USING (user_id, product_id)),
                   (SELECT count(*) FROM popular JOIN future USING (user_id, product_id))"""
        ).fetchall()[0]
        assert model_hits >= 1.15 * baseline_hits

    @pytest.mark.usefixtures("like_a_cluster")
    @pytest.mark.parametrize("crowd_users", [1, LARGE_BASKET_USERS])
    def test_recommends_up_to_ten_unpurchased_products_per_buyer(
        self, spark, awkward_dir, crowd_users
    ):
        data = Dataset(spark, awkward_dir)
        recs = recommend(
            data.orders, data.items, CUTOFF, crowd_users=crowd_users
        ).toPandas()
        history = (
            connect_duckdb(awkward_dir)
            .sql(f"FROM ({PURCHASES_SQL}) WHERE earlier")
            .df()
        )
        assert set(recs.user_id) <= set(history.user_id)
        for user, user_history in history.groupby("user_id"):
            unpurchased = set(history.product_id) - set(user_history.product_id)
            user_recs = recs[recs.user_id == user].sort_values("product_rank")
            assert list(user_recs.product_rank) == list(
                range(1, min(10, len(unpurchased)) + 1)
            )
            assert (
                user_recs.product_id.is_unique
                and set(user_recs.product_id) <= unpurchased
            )
            assert (
                user_recs.score.is_monotonic_decreasing
                and np.isfinite(user_recs.score).all()
            )

    def test_hot_order_key_avoids_join_explosion(self, spark):
        size = 100_000
        # Only user 0 buys product 0. Every other user shares either one order containing all
        # other products or one order with no items.
        orders = spark.range(2 * size).selectExpr(
            f"CASE WHEN id = 0 THEN 'own' WHEN id < {size} THEN 'crowd' ELSE 'void' END order_id",
            "string(id) AS user_id",
            "DATE '2025-01-01' AS order_date",
            "'paid' AS payment_status",
        )
        items = orders.where("order_id != 'void'").selectExpr(
            "order_id", "user_id AS product_id"
        )
        recs = recommend(orders, items, CUTOFF)
        assert recs.where("user_id = '0'").count() == 10
        other_user_counts = recs.where("user_id != '0'").groupBy("product_id").count()
        assert rows(other_user_counts) == [("0", size - 1)]

    def test_multiple_hot_order_keys_avoid_join_explosion(self, spark):
        orders = spark.range(200_000).selectExpr(
            "string(id % 10) AS order_id",
            "string(id) AS user_id",
            "DATE '2025-01-01' AS order_date",
            "'paid' AS payment_status",
        )
        recs = recommend(
            orders, orders.selectExpr("order_id", "user_id product_id"), CUTOFF, 1
        )
        assert sort_rows(recs.groupBy("product_id").count()) == [
            ("0", 180_000),
            ("1", 20_000),
        ]

    def test_skew_handling_does_not_change_recommendations(self, spark):
        # Products 0 and 1 are co-purchased. The first five of ten hot orders contain product 0.
        baskets = {f"pair{n}": [0, 1] for n in range(5)}
        baskets |= {f"single{n}": [2 + n % 12] for n in range(96)}
        buyers = [(order, f"buyer{order}") for order in baskets]
        for i in range(10):
            baskets[f"crowd{i}"] = [0] if i < 5 else [i, i + 1]
            buyers += [(f"crowd{i}", f"u{60 * i + n}") for n in range(99 + i % 2)]
        buyers += [("single0", "u70"), ("pair0", "u71"), ("single5", "u400")]
        orders = [(*buyer, date(2025, 1, 1), "paid", 1.0) for buyer in buyers]
        items = [
            ("i", order, f"p{item}", 1, 1.0)
            for order in baskets
            for item in baskets[order]
        ]
        tables = table(spark, schemas.ORDERS, orders), table(
            spark, schemas.ORDER_ITEMS, items
        )

        recs = sort_rows(recommend(*tables, CUTOFF))
        assert recs == sort_rows(recommend(*tables, CUTOFF, crowd_users=10**6))
        top_product = {user: product for user, rank, product, _ in recs if rank == 1}
        assert top_product["u0"] == top_product["u110"] == top_product["u290"] == "p1"

    def test_avoids_broadcasting_buyers_and_exploding_bestseller_rules(self, spark):
        # A third of the users buy the bestseller and one of 10,000 extras, the rest one staple.
        orders = spark.range(90_000).selectExpr(
            "string(id) AS order_id",
            "string(id) AS user_id",
            "DATE '2025-01-01' AS order_date",
            "'paid' AS payment_status",
            "if(id < 30000, array('hit', 'extra' || id DIV 3), array('staple' || id % 10)) basket",
        )
        items = orders.selectExpr("order_id", "explode(basket) AS product_id")
        with overriding(spark, {"spark.sql.maxBroadcastTableSize": "100m"}):
            counts = sort_rows(
                recommend(orders, items, CUTOFF).groupBy("product_id").count()
            )
        assert counts == [("hit", 60_000)] + [(f"staple{n}", 84_000) for n in range(10)]

    @pytest.mark.parametrize("crowd_users", [2, LARGE_BASKET_USERS])
    def test_low_confidence_rule_affects_ranking_of_close_scores(
        self, spark, crowd_users
    ):
        # Of 1,000 baskets, 300 contain "hit", 70 the top staple, four "pot" and three "lid".
        baskets = [["pot"]] + [["hit"]] * 297 + [["hit", "pot", "lid"]] * 3
        baskets += [[f"staple{n % 10}"] for n in range(699)]
        buyers = [(f"o{n}", f"u{n}") for n in range(1_000)] + [
            ("o0", "cook"),
            ("o1", "cook"),
        ]
        orders = [(*buyer, date(2025, 1, 1), "paid", 1.0) for buyer in buyers]
        items = [
            ("i", f"o{n}", item, 1, 1.0)
            for n, basket in enumerate(baskets)
            for item in basket
        ]
        tables = table(spark, schemas.ORDERS, orders), table(
            spark, schemas.ORDER_ITEMS, items
        )

        recs = recommend(*tables, CUTOFF, 2, crowd_users).where("user_id = 'cook'")
        lid_score = pytest.approx(3 / 1_000 + (3 / 24 + 3 / 320) / 2, abs=1e-12)
        assert sort_rows(recs) == [
            ("cook", 1, "lid", lid_score),
            ("cook", 2, "staple0", 0.07),
        ]

    def test_top_ten_matches_exhaustive_scoring(self, spark, small_dir):
        data = Dataset(spark, small_dir)
        train_orders = data.orders.where(F.col("order_date") < CUTOFF)
        full_ranking = recommend(train_orders, data.items, CUTOFF, per_user=2_500)
        top_ten = recommend(data.orders, data.items, CUTOFF)
        assert sort_rows(top_ten) == sort_rows(full_ranking.where("product_rank <= 10"))


class TestForecast:
    def test_outperforms_recent_mean_baseline(self, spark, large_dir):
        forecast = queries.daily_orders_forecast(spark, large_dir).toPandas()
        sql = """
            SELECT count(*) AS orders, sum(total_amount) AS total FROM shop_orders
            WHERE order_date BETWEEN '2025-11-06' AND '2025-12-31'
            GROUP BY order_date ORDER BY order_date"""
        daily_totals = connect_duckdb(large_dir).sql(sql).df()
        recent = daily_totals[:28]
        actual = daily_totals[28:]
        mae = np.abs(forecast.forecast_orders.values - actual.orders).mean()
        assert mae <= 0.5 * np.abs(recent.orders.mean() - actual.orders).mean()
        assert forecast.forecast_total.sum() == pytest.approx(
            actual.total.sum(), rel=0.1
        )

    def test_captures_weekly_seasonality_and_ignores_out_of_range_dates(self, spark):
        start, end = date(2024, 1, 1), date(2024, 2, 25)
        days = [start + timedelta(days=offset) for offset in range(56)]
        records = [
            ("o", "u", day, "any", 2.5) for day in days for _ in range(day.weekday())
        ]
        records += [
            ("o", "u", day, "paid", 1e6)
            for day in (date(1970, 1, 1), date(2024, 2, 26))
        ]
        forecast = rows(
            forecast_orders(table(spark, schemas.ORDERS, records), start, end, days=7)
        )
        assert [row[0] for row in forecast] == [
            end + timedelta(days=n) for n in range(1, 8)
        ]
        assert np.allclose(
            [row[1:] for row in forecast], [(n, 2.5 * n) for n in range(7)]
        )

    @pytest.mark.parametrize("dataset", ["awkward_dir", "empty_dir"])
    def test_edge_case_history_yields_finite_non_negative_forecast(
        self, spark, request, dataset
    ):
        forecast = rows(
            queries.daily_orders_forecast(spark, request.getfixturevalue(dataset))
        )
        assert [row[0] for row in forecast] == [
            date(2025, 12, day) for day in range(4, 32)
        ]
        assert all(
            math.isfinite(value) and value >= 0 for row in forecast for value in row[1:]
        )
