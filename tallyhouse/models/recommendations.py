"""Product recommendations based on co-purchase association rules.

A product's score for a user is its support (share of all baskets) plus the mean strength of the
rules from the user's purchases to that product. The top N is exact but avoids a user-product cross
join: a product with no matching rule can only be recommended if it is among the most popular
products the user has not purchased.

An order id can be associated with many users. These *high-fanout* orders count like any other, but
are not expanded per user. Users with the same high-fanout orders and purchase count form a
*cohort*. Those orders produce one ranking per cohort, which each user's other orders then adjust.

A bestseller has many buyers and many rules, so that join is pruned too. A user's top unpurchased
products set a lower bound (`floor`) on the scores worth recommending. A rule is *weak* for the user
if its consequent would stay well below that bound even with the rule's full strength. Weak rules
alone cannot get a product recommended, so they are only looked up for candidates generated by
other rules, where they count in full.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.analytics.customers import get_registered_paid_orders
from tallyhouse.analytics.products import build_baskets
from tallyhouse.functions.fingerprints import set_fingerprint
from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import with_rank, with_running_totals
from tallyhouse.operators.top import top_n_per_group
from tallyhouse.session import run_concurrently
from tallyhouse.workspace import materialize

# Minimum co-occurrence count and lift for a product pair to form a rule.
_MIN_SHARED_BASKETS = 3
_MIN_LIFT = 3
# Smoothing term added to the denominator to down-weight rules for rarely sold products.
_PRIOR_BASKETS = 20

# Only selects the query plan for an order. The recommendations are the same either way.
LARGE_BASKET_USERS = 100

_RANKS_PER_ROW = 1_000
_SCORE = "round(share + affinity / purchases, 12) AS score"
_SUGGESTION_COLUMNS = ["partner AS item", "strength * times AS affinity"]
# Exceeds the maximum rounding error of a score.
_ROUNDING_TOLERANCE = 1e-11


def recommend(
    orders: DataFrame,
    items: DataFrame,
    cutoff_date: date,
    per_user: int = 10,
    crowd_users: int = LARGE_BASKET_USERS,
) -> DataFrame:
    """Return the top unpurchased products for each user with a paid order before `cutoff_date`."""
    training_orders = get_registered_paid_orders(orders).filter(
        F.col("order_date") < cutoff_date
    )
    buyers = materialize(
        training_orders.selectExpr("order_id AS basket", "user_id").distinct()
    )
    basket_items = build_baskets(
        buyers.selectExpr("basket AS order_id").distinct(), items
    )
    baskets = Baskets(basket_items)

    fanout_baskets = (
        buyers.groupBy("basket").count().filter(F.col("count") >= crowd_users)
    )
    fanout_sizes = lookup_join(basket_items, fanout_baskets, "basket").groupBy("basket")
    fanout_sizes = materialize(fanout_sizes.agg(F.count("*").alias("times")))
    fanout_buyers = lookup_join(buyers, fanout_sizes, "basket")
    regular_buyers = lookup_join(buyers, fanout_sizes, "basket", "left_anti")
    item_support = baskets.items.select(
        "item", (F.col("baskets") / baskets.count).alias("share")
    )
    user_items, rules, popularity_ranks = run_concurrently(
        orders.sparkSession,
        lambda: materialize(_count_purchases(basket_items, regular_buyers, "user_id")),
        lambda: materialize(_mine_association_rules(baskets)),
        lambda: with_rank(item_support, [F.desc("share"), "item"], "rank"),
    )

    users = materialize(_build_user_profiles(user_items, fanout_buyers, per_user))
    cohort_items = materialize(
        _score_cohort_items(users, fanout_buyers, basket_items, rules, popularity_ranks)
    )
    unpurchased = lookup_join(cohort_items.filter("NOT bought"), item_support, "item")
    cohort_ranks = with_running_totals(
        unpurchased.selectExpr("cohort", "item", "share", _SCORE),
        ["cohort"],
        [F.desc("score"), "item"],
        {"items": F.lit(1)},
    ).selectExpr("cohort", "item", "share", "score", "running_items AS rank")

    top_items = materialize(
        _select_top_cohort_items(users, user_items, cohort_ranks, per_user)
    )
    thresholds = materialize(
        _compute_pruning_thresholds(users, top_items, cohort_items)
    )
    purchases = materialize(
        lookup_join(user_items, _with_shuffle_hint(thresholds), "user_id")
    )
    strong_rules, weak_rules = _split_rules(rules, thresholds)
    candidates = materialize(
        _generate_candidates(purchases, strong_rules, top_items, cohort_items)
    )
    scored = _add_weak_rule_affinity(candidates, purchases, weak_rules).selectExpr(
        "user_id", "item", _SCORE
    )
    ranked = top_n_per_group(
        scored, "user_id", [F.desc("score"), "item"], per_user, "product_rank"
    )
    return ranked.selectExpr("user_id", "product_rank", "item AS product_id", "score")


def _mine_association_rules(baskets: Baskets) -> DataFrame:
    """Return `item` -> `partner` rules with their `strength` and the partner's support (`share`)."""
    pairs = baskets.frequent_pairs(_MIN_SHARED_BASKETS).filter(
        f"double(shared) * {baskets.count} >= {_MIN_LIFT} * double(baskets_a) * baskets_b"
    )
    directed_pairs = materialize(
        pairs.selectExpr(
            """stack(2, item_a, item_b, baskets_a, baskets_b, item_b, item_a, baskets_b, baskets_a)
               AS (item, partner, baskets, partner_baskets)""",
            "shared",
        )
    )
    totals = directed_pairs.groupBy("item").agg(F.sum("shared").alias("all_shared"))
    strength_expr = (
        f"shared / (greatest(baskets, all_shared) + {_PRIOR_BASKETS}) AS strength"
    )
    support_expr = f"partner_baskets / {baskets.count} AS share"
    pairs_with_totals = lookup_join(_with_shuffle_hint(directed_pairs), totals, "item")
    return pairs_with_totals.selectExpr("item", "partner", strength_expr, support_expr)


def _count_purchases(
    basket_items: DataFrame, buyers: DataFrame, group_key: str
) -> DataFrame:
    """Count baskets per `group_key` and `item` as `times`."""
    purchases = lookup_join(basket_items, buyers, "basket")
    return purchases.groupBy(group_key, "item").agg(F.count("*").alias("times"))


def _build_user_profiles(
    user_items: DataFrame, fanout_buyers: DataFrame, per_user: int
) -> DataFrame:
    """Return each user's `purchases`, `cohort` and maximum cohort rank to scan (`depth`)."""
    fanout_totals = fanout_buyers.groupBy("user_id").agg(
        F.sum("times").alias("times"), set_fingerprint("basket").alias("crowds")
    )
    return (
        union_all([user_items, fanout_totals])
        .groupBy("user_id")
        .agg(
            F.sum("times").alias("purchases"),
            F.xxhash64(F.sum("times"), F.max("crowds")).alias("cohort"),
            (F.count("item") + per_user).alias("depth"),
        )
    )


def _score_cohort_items(
    users: DataFrame,
    fanout_buyers: DataFrame,
    basket_items: DataFrame,
    rules: DataFrame,
    popularity_ranks: DataFrame,
) -> DataFrame:
    """Return each cohort's item affinities from high-fanout orders only, with its `purchases`."""
    cohorts = users.groupBy("cohort", "purchases").agg(
        F.min("user_id").alias("user_id"), F.max("depth").alias("depth")
    )
    purchases = _count_purchases(
        basket_items, lookup_join(fanout_buyers, cohorts, "user_id"), "cohort"
    )
    partial_depths = union_all([cohorts, purchases.withColumn("depth", F.lit(1))])
    depths = partial_depths.groupBy("cohort").agg(F.sum("depth").alias("depth"))
    top_items = lookup_join(
        _explode_ranks(depths, "cohort"), popularity_ranks, "rank"
    ).select("cohort", "item")
    matched_rules = lookup_join(purchases, _with_shuffle_hint(rules), "item")
    affinities = _aggregate_item_affinity("cohort", purchases, matched_rules, top_items)
    return lookup_join(affinities, cohorts.select("cohort", "purchases"), "cohort")


def _select_top_cohort_items(
    users: DataFrame, user_items: DataFrame, cohort_ranks: DataFrame, per_user: int
) -> DataFrame:
    """Return each user's top `per_user` unpurchased items from the cohort ranking.

    If the list is full, its last item's score, minus the rounding tolerance, is the `floor`.
    """
    ranked = lookup_join(
        _explode_ranks(users, "user_id"), cohort_ranks, ["cohort", "rank"]
    )
    unpurchased = lookup_join(
        ranked, _with_shuffle_hint(user_items), ["user_id", "item"], "left_anti"
    )
    top_items = top_n_per_group(unpurchased, "user_id", ["rank"], per_user, "place")
    floor_expr = f"if(place = {per_user}, score - {_ROUNDING_TOLERANCE}, NULL) AS floor"
    return top_items.selectExpr(
        "user_id", "cohort", "purchases", "item", "share", floor_expr
    )


def _compute_pruning_thresholds(
    users: DataFrame, top_items: DataFrame, cohort_items: DataFrame
) -> DataFrame:
    """Return each user's score lower bound (`floor`) and weak-rule threshold (`bar`).

    The threshold is at most (floor - boost) / 2, where `boost` is the most that high-fanout orders
    add to a score. It is zero or a power of two, so there are only a few dozen distinct values.
    """
    floors = top_items.filter("floor IS NOT NULL").select("user_id", "floor")
    boosts = cohort_items.filter("NOT bought").groupBy("cohort")
    boosts = boosts.agg(F.expr("max(affinity / purchases) AS boost"))
    user_bounds = lookup_join(_with_shuffle_hint(users), boosts, "cohort", "left")
    user_bounds = lookup_join(
        user_bounds, _with_shuffle_hint(floors), "user_id", "left"
    )
    threshold_expr = "coalesce(pow(2, floor(log2(floor - boost)) - 1), 0) AS bar"
    return user_bounds.selectExpr(
        "user_id", "cohort", "purchases", "floor", threshold_expr
    )


def _split_rules(
    rules: DataFrame, thresholds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rules into strong and weak for each threshold (`bar`).

    A strong rule's `slack` is the most that weak rules can add to its consequent's score, or null
    if no weak rule has that consequent.
    """
    rules_by_threshold = rules.crossJoin(
        F.broadcast(thresholds.select("bar").distinct())
    )
    is_weak = F.expr("share + strength < bar")
    weak_rules = materialize(rules_by_threshold.filter(is_weak).drop("share"))
    slacks = weak_rules.groupBy("partner", "bar").agg(F.max("strength").alias("slack"))
    strong_rules = rules_by_threshold.filter(~is_weak)
    return (
        lookup_join(
            strong_rules, _with_shuffle_hint(slacks), ["partner", "bar"], "left"
        ),
        weak_rules,
    )


def _generate_candidates(
    purchases: DataFrame,
    strong_rules: DataFrame,
    top_items: DataFrame,
    cohort_items: DataFrame,
) -> DataFrame:
    """Return unpurchased items that can reach the user's `floor`, scored without weak rules."""
    matched_rules = lookup_join(
        purchases, _with_shuffle_hint(strong_rules), ["item", "bar"]
    )
    user_items = purchases.select("user_id", "item", "times")
    passthrough_cols = ["cohort", "purchases", "floor", "share", "slack"]
    user_affinities = _aggregate_item_affinity(
        "user_id", user_items, matched_rules, top_items, *passthrough_cols
    ).filter("NOT bought")
    cohort_affinities = cohort_items.filter("bought OR affinity > 0").selectExpr(
        "cohort", "item", "struct(affinity, bought) AS crowd"
    )
    return (
        lookup_join(user_affinities, cohort_affinities, ["cohort", "item"], "left")
        .filter("crowd.bought IS NOT TRUE")
        .withColumn("affinity", F.expr("affinity + coalesce(crowd.affinity, 0)"))
        .filter(
            "share + affinity / purchases + coalesce(slack, 0) >= coalesce(floor, 0)"
        )
        .select("user_id", "item", "share", "purchases", "affinity", "slack")
    )


def _add_weak_rule_affinity(
    candidates: DataFrame, purchases: DataFrame, weak_rules: DataFrame
) -> DataFrame:
    """Add the contribution of matching weak rules to each candidate's `affinity`."""
    partially_scored = candidates.filter("slack IS NOT NULL")
    join_keys = ["item", "bar"]
    antecedents = lookup_join(
        purchases, weak_rules.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    consequents = partially_scored.selectExpr("user_id", "item AS partner")
    candidate_pairs = lookup_join(
        consequents, _with_shuffle_hint(antecedents), "user_id"
    )
    matched_rules = lookup_join(
        candidate_pairs, _with_shuffle_hint(weak_rules), [*join_keys, "partner"]
    )
    fully_scored = (
        union_all(
            [
                partially_scored,
                matched_rules.selectExpr("user_id", *_SUGGESTION_COLUMNS),
            ]
        )
        .groupBy("user_id", "item")
        .agg(
            F.sum("affinity").alias("affinity"),
            *_passthrough_aggregates("share", "purchases"),
        )
    )
    return union_all([candidates.filter("slack IS NULL"), fully_scored])


def _aggregate_item_affinity(
    group_key: str,
    purchases: DataFrame,
    matched_rules: DataFrame,
    top_items: DataFrame,
    *passthrough_cols: str,
) -> DataFrame:
    """Compute `affinity` and a `bought` flag per `group_key` and item across all three inputs.

    `matched_rules` holds the purchases joined to their rules.
    """
    return (
        union_all(
            [
                matched_rules.selectExpr(
                    group_key, *_SUGGESTION_COLUMNS, *passthrough_cols
                ),
                purchases,
                top_items,
            ]
        )
        .groupBy(group_key, "item")
        .agg(
            F.expr("coalesce(sum(affinity), 0) AS affinity"),
            F.expr("count(times) > 0 AS bought"),
            *_passthrough_aggregates(*passthrough_cols),
        )
    )


def _passthrough_aggregates(*col_names: str) -> list[Column]:
    """Build aggregates for columns with at most one distinct non-null value per group."""
    return [F.max(name).alias(name) for name in col_names]


def _explode_ranks(df: DataFrame, group_key: str) -> DataFrame:
    """Explode each row into one row per `rank` from 1 to its `depth`.

    Ranks are generated in chunks, so a user who has bought most of the catalogue is spread
    over many tasks.
    """
    chunk_starts = F.expr(f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L))")
    ranks = F.expr(
        f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, depth)))"
    )
    chunks = df.withColumn("start", chunk_starts).repartition(group_key, "start")
    return _with_shuffle_hint(chunks.withColumn("rank", ranks))


def _with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Spark estimates a table's size from its compressed source files, even after an `explode`. A few
    megabytes of users or rules can expand to millions of rows, too many to hold in one process.
    """
    return df.hint("merge")
