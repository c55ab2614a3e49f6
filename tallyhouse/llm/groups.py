"""Group near-duplicates into connected components, first per task and then across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import materialize


class UnionFind:
    """Union-find over row indices, so a task can emit one link per row instead of every pair."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing `left[i]` and `right[i]` for every i."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Add `component`, the smallest node reachable from `node` via `links` (`origin`, `node`)."""
    edges = materialize(
        links.filter("origin != node").select("origin", "node").distinct()
    )
    labelled = lookup_join(members, connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def with_component_id(
    members: DataFrame, links: DataFrame, id_column: str
) -> DataFrame:
    """Add `component_id`, the smallest non-null `id_column` value in each connected component."""
    labelled = materialize(with_component(members, links))
    component_ids = labelled.groupBy("component").agg(
        F.min(id_column).alias("component_id")
    )
    return lookup_join(labelled, component_ids, "component").drop("component")
