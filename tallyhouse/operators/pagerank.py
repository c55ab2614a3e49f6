"""PageRank on the item co-occurrence graph, without materializing its edges.

The edge weight between two items is their number of shared baskets. An item's inflow from one
basket is the basket total minus its own contribution, so each iteration costs two joins over the
basket entries regardless of basket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import IterationCheckpointer, materialize_measured


def pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the `score` of each `item` that shares a basket, within a relative `tolerance`.

    The graph is undirected, so the linear system is symmetric once scaled by each item's total
    `weight`. The conjugate gradient method solves it in about half the steps of power iteration.
    """
    nodes, totals = materialize_measured(
        baskets.entries.groupBy("item_no").agg(
            F.count("*").alias("shared_baskets"),
            F.expr("double(sum(size - 1))").alias("weight"),
        ),
        count=F.count("*"),
        weight=F.sum("weight"),
    )
    # Start from the undamped stationary distribution (scores proportional to weight), leaving
    # only the teleportation term to correct for.
    state = nodes.withColumn("score", F.col("weight") / F.lit(totals["weight"]))
    if totals["count"]:
        state = _solve(
            state, baskets.entries, damping, (1 - damping) / totals["count"], tolerance
        )
    return state.join(baskets.items, "item_no").select("item", "score")


def _solve(
    state: DataFrame,
    entries: DataFrame,
    damping: float,
    teleport: float,
    tolerance: float,
) -> DataFrame:
    """Solve for `score` by conjugate gradient. `teleport` is the per-item teleport probability."""
    # A residual of a * teleport + b * weight changes a score by
    # a * score + b * weight / (1 - damping). Allowing each term half the tolerance bounds the
    # error of every individual score.
    convergence_check = F.max(
        (F.abs("residual") - tolerance / 2 * teleport) / F.col("weight")
    ) <= (
        tolerance / 2 * (1 - tolerance) * (1 - damping) * F.expr("min(score / weight)")
    )
    state = state.withColumns(
        {"residual": teleport - (1 - damping) * F.col("score"), "direction": F.lit(0.0)}
    )
    checkpointer = IterationCheckpointer()
    previous_norm = float("inf")
    while True:
        norm, converged = state.agg(
            F.expr("sum(residual * residual / weight)"), convergence_check
        ).first()
        if converged:
            return state
        direction = F.col("residual") + norm / previous_norm * F.col("direction")
        state, metrics = checkpointer.advance(
            _apply_system_matrix(
                state.withColumn("direction", direction), entries, damping
            ),
            curvature=F.expr("sum(direction * response / weight)"),
        )
        step_size = norm / metrics["curvature"]
        previous_norm = norm
        updates = {
            "score": F.col("score") + step_size * F.col("direction"),
            "residual": F.col("residual") - step_size * F.col("response"),
        }
        state = state.withColumns(updates).drop("response")


def _apply_system_matrix(
    state: DataFrame, entries: DataFrame, damping: float
) -> DataFrame:
    """Add the matrix-vector product `response`: `direction` minus its damped inflow."""

    def propagate_flow(flows: DataFrame, source_key: str, target_key: str) -> DataFrame:
        grouped = lookup_join(entries, flows, source_key).groupBy(target_key)
        # The totals have nearly as many rows as the table they join, so a broadcast gains nothing.
        return grouped.agg(F.sum("flow").alias("flow")).hint("merge")

    outflows = state.selectExpr("item_no", "direction / weight AS flow")
    item_flows = propagate_flow(
        propagate_flow(outflows, "item_no", "basket_no"), "basket_no", "item_no"
    )
    inflow = F.expr("flow - shared_baskets * direction / weight")
    response = F.col("direction") - damping * inflow
    return (
        state.join(item_flows, "item_no").withColumn("response", response).drop("flow")
    )
