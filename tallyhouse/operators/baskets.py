"""Exact item co-occurrence counts for baskets of any size.

The number of pairs is quadratic in basket size, so pair generation is avoided wherever possible,
regardless of how many baskets are *large* (more than `tile_side` items). The remaining pairs are
generated in tiles of bounded size that are distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import set_fingerprint
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.top import top_n_per_group
from tallyhouse.session import run_concurrently
from tallyhouse.workspace import materialize, materialize_measured

TILE_SIZE = 512

_PAIR_COLUMNS = ["no_a", "no_b"]


class Baskets:
    """Materialized distinct (`basket`, `item`) rows with precomputed counts and surrogate keys.

    `count` is the number of baskets. `items` maps each `item` to an `item_no` and its number of
    `baskets`. `entries` has `basket_no`, `size`, `item_no` and `baskets` for each item in a basket
    of two or more items; numeric keys are much cheaper to join and group on than strings.
    """

    def __init__(self, basket_items: DataFrame, tile_side: int = TILE_SIZE) -> None:
        self._tile_side = tile_side
        self._is_large = F.col("size") > tile_side
        (basket_sizes, metrics), self.items = run_concurrently(
            basket_items.sparkSession,
            lambda: materialize_measured(
                _count_and_index(basket_items, "basket", "size"),
                count=F.count("*"),
                large=F.count_if(self._is_large),
            ),
            lambda: materialize(_count_and_index(basket_items, "item", "baskets")),
        )
        self.count = metrics["count"]
        self._any_large = metrics["large"] > 0
        multi_item_entries = lookup_join(
            basket_items, basket_sizes.filter("size > 1"), "basket"
        )
        self.entries = materialize(
            lookup_join(multi_item_entries, self.items, "item").drop("basket", "item")
        )

    def frequent_pairs(self, min_shared: int) -> DataFrame:
        """Return the pairs `item_a` < `item_b` that co-occur in at least `min_shared` baskets.

        `shared` counts those baskets; `baskets_a` and `baskets_b` count all baskets of each item.
        """
        candidates = self.entries.filter(F.col("baskets") >= min_shared)
        if self._any_large:
            pairs = self._pairs_outside_largest(candidates, min_shared - 1)
        else:
            pairs = (
                self._meetings(candidates)
                .groupBy(*_PAIR_COLUMNS)
                .agg(F.count("*").alias("shared"))
            )
        pairs = pairs.filter(F.col("shared") >= min_shared)
        for side in "ab":
            item_lookup = self.items.select(
                F.col("item_no").alias(f"no_{side}"),
                F.struct("item", "baskets").alias(side),
            )
            pairs = lookup_join(pairs, item_lookup, f"no_{side}")
        first = F.least("a", "b")
        second = F.greatest("a", "b")
        return pairs.select(
            first["item"].alias("item_a"),
            second["item"].alias("item_b"),
            "shared",
            first["baskets"].alias("baskets_a"),
            second["baskets"].alias("baskets_b"),
        )

    def neighbor_counts(self) -> DataFrame:
        """Return the exact number of distinct co-occurring items (`neighbors`) for each `item`."""
        if self._any_large:
            partial_counts = self._neighbors_by_class()
        else:
            partial_counts = _explode_pair_endpoints(
                self._meetings(self.entries).distinct()
            )
        counts = partial_counts.groupBy("item_no").agg(
            F.sum("neighbors").alias("neighbors")
        )
        return self.items.join(counts, "item_no", "left").selectExpr(
            "item", "coalesce(neighbors, 0) AS neighbors"
        )

    def _pairs_outside_largest(self, entries: DataFrame, num_skipped: int) -> DataFrame:
        """Return exact `shared` counts for a superset of the pairs in over `num_skipped` baskets.

        Uses prefix filtering: each item skips up to `num_skipped` of its largest baskets. A
        qualifying pair is still generated from its smallest shared basket, and is then looked up
        in the baskets that either item skipped.
        """
        large_entries = entries.filter(self._is_large)
        largest_baskets = top_n_per_group(
            large_entries,
            "item_no",
            [F.desc("size"), "basket_no"],
            num_skipped,
            "place",
        )
        skipped_baskets = largest_baskets.groupBy("item_no").agg(
            F.collect_list("basket_no").alias("skips")
        )
        prefix_entries = (
            lookup_join(entries, materialize(skipped_baskets), "item_no", "left")
            .withColumn("skips", F.coalesce("skips", F.array()))
            .filter("NOT array_contains(skips, basket_no)")
        )
        candidate_pairs = materialize(
            self._meetings(prefix_entries, "skips")
            .groupBy(*_PAIR_COLUMNS, "skips_a", "skips_b")
            .agg(
                (F.count("*") + F.size(F.array_intersect("skips_a", "skips_b"))).alias(
                    "shared"
                )
            )
        )
        probes = union_all(
            candidate_pairs.selectExpr(
                *_PAIR_COLUMNS,
                f"no_{other_side} AS item_no",
                f"explode(array_except(skips_{side}, skips_{other_side})) AS basket_no",
            )
            for side, other_side in ("ab", "ba")
        )
        matches = lookup_join(
            probes, large_entries, ["basket_no", "item_no"], "left_semi"
        )
        partial_counts = union_all(
            [candidate_pairs, matches.withColumn("shared", F.lit(1))]
        )
        return partial_counts.groupBy(*_PAIR_COLUMNS).agg(
            F.sum("shared").alias("shared")
        )

    def _neighbors_by_class(self) -> DataFrame:
        """Return partial `neighbors` counts that sum to the total for each `item_no`.

        Items with the same set of large baskets form an equivalence class. Large baskets generate
        pairs of classes rather than items. A pair from a small basket is counted only if its
        classes do not already co-occur in a large basket.
        """
        large_entries = self.entries.filter(self._is_large)
        item_class = set_fingerprint("basket_no").alias("class")
        classes = materialize(large_entries.groupBy("item_no").agg(item_class))
        class_sizes = materialize(
            classes.groupBy("class").agg(F.count("*").alias("neighbors"))
        )

        basket_classes = lookup_join(large_entries, classes, "item_no").selectExpr(
            "basket_no", "class AS item_no"
        )
        basket_classes = materialize(basket_classes.distinct())
        basket_sizes = basket_classes.groupBy("basket_no").agg(
            F.count("*").alias("size")
        )
        class_pairs = self._meetings(
            lookup_join(basket_classes, basket_sizes, "basket_no")
        ).distinct()
        class_pairs = materialize(class_pairs.toDF("low", "high"))
        directed_pairs = class_pairs.selectExpr(
            "stack(2, low, high, high, low) AS (own, class)"
        )
        partial_counts = [
            lookup_join(directed_pairs, class_sizes, "class").selectExpr(
                "own AS class", "neighbors"
            ),
            class_sizes.selectExpr("class", "neighbors - 1 AS neighbors"),
        ]
        class_neighbors = (
            union_all(partial_counts)
            .groupBy("class")
            .agg(F.sum("neighbors").alias("neighbors"))
        )

        small_entries = lookup_join(
            self.entries.filter(~self._is_large), classes, "item_no", "left"
        )
        pairs = (
            self._meetings(small_entries, "class")
            .filter("(class_a = class_b) IS NOT TRUE")
            .distinct()
            .selectExpr(
                *_PAIR_COLUMNS,
                "least(class_a, class_b) low",
                "greatest(class_a, class_b) high",
            )
        )
        small_only_pairs = lookup_join(pairs, class_pairs, ["low", "high"], "left_anti")
        return union_all(
            [
                lookup_join(classes, class_neighbors, "class"),
                _explode_pair_endpoints(small_only_pairs),
            ]
        )

    def _meetings(self, entries: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return pairs `no_a` < `no_b` once per shared basket, with `passthrough_cols` for both.

        A basket's items are hashed into blocks of about `tile_side` items, and each pair of blocks
        forms a tile. The self-join runs within tiles, so no join key holds more than two blocks.
        """
        tiles = (
            entries.withColumn(
                "blocks", F.ceil(F.col("size") / self._tile_side).cast("int")
            )
            .withColumn("block", F.pmod(F.hash("item_no"), "blocks"))
            .withColumn("mate", F.expr("explode(sequence(0, blocks - 1))"))
            .selectExpr(
                "basket_no",
                "bigint(least(block, mate)) * blocks + greatest(block, mate) AS tile",
                "item_no AS no",
                "nullif(block, mate) AS side",
                *passthrough_cols,
            )
            # Prevent a broadcast join, since Spark cannot estimate the number of tiles.
            .hint("merge")
        )
        select_exprs = (
            f"{side}.{name} AS {name}_{side}"
            for name in ("no", *passthrough_cols)
            for side in "ab"
        )
        return (
            tiles.alias("a")
            .join(tiles.alias("b"), ["basket_no", "tile"])
            .filter("a.no < b.no AND (a.side IS NULL OR a.side != b.side)")
            .selectExpr(*select_exprs)
        )


def _count_and_index(basket_items: DataFrame, key: str, count_col: str) -> DataFrame:
    """Count rows per `key` and assign a surrogate key, which is stable only once materialized."""
    counts = basket_items.groupBy(key).agg(F.count("*").alias(count_col))
    return counts.withColumn(f"{key}_no", F.monotonically_increasing_id())


def _explode_pair_endpoints(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("explode(array(no_a, no_b)) AS item_no", "1L AS neighbors")
