"""Connected components and shortest distances on a graph given as a directed edge list.

Each edge has an `origin`, a `node` and, for distances, a non-negative `length`. Neighbours are
only aggregated with `min`, so a node of any degree costs one row per task. Each iteration is
checkpointed to shared storage, and the loops run until convergence.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.workspace import IterationCheckpointer, materialize

# Most searches converge within this many iterations; only longer ones pay for path doubling.
PASSES_BEFORE_DOUBLING = 8
# No path has 2**40 edges, and shortcuts around a cycle would otherwise grow without bound.
_MAX_DOUBLINGS = 40


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest node in that component.

    Direction is ignored. This is the alternating star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014), which needs about log n iterations on a chain of
    n nodes.
    """
    parent_edges = edges.filter("origin != node").selectExpr(
        "greatest(origin, node) AS node", "least(origin, node) AS parent"
    )
    checkpointer = IterationCheckpointer()
    while True:
        updated_edges = _small_star(_large_star(parent_edges))
        parent_edges, metrics = checkpointer.advance(
            updated_edges, moved=F.bool_or("moved")
        )
        if not metrics["moved"]:
            break
    roots = (
        parent_edges.select("parent").distinct().selectExpr("parent AS node", "parent")
    )
    return (
        parent_edges.select("node", "parent")
        .union(roots)
        .withColumnRenamed("parent", "component")
    )


def find_nearest_sources(
    edges: DataFrame,
    sources: DataFrame,
    passes_before_doubling: int = PASSES_BEFORE_DOUBLING,
) -> DataFrame:
    """Return `node`, `distance` and nearest `source` for the sources and all reachable nodes.

    `sources` has one row per `node`. Ties are broken by the smallest source. Each iteration
    propagates updated labels by one edge. After `passes_before_doubling` iterations, labels also
    propagate along shortcuts whose reach doubles each time, so a long chain takes logarithmic time.
    """
    edges = materialize(
        lookup_join(edges, sources, "node", "left_anti")
        .groupBy("origin", "node")
        .agg(F.min("length").cast("bigint").alias("length"))
    )
    source_labels = sources.selectExpr(
        "node", "struct(0L AS distance, node AS source) AS label"
    )
    connected_sources = source_labels.join(
        edges.selectExpr("origin AS node").distinct(), "node", "left_semi"
    )
    labels = connected_sources.withColumn("improved", F.lit(True))

    shortcuts = edges.selectExpr("*", "node AS first_step", "origin AS last_step")
    label_checkpointer = IterationCheckpointer()
    shortcut_checkpointer = IterationCheckpointer()
    for iteration in count():
        candidates = _propagate_labels(labels.filter("improved"), edges)
        if (
            passes_before_doubling
            <= iteration
            < passes_before_doubling + _MAX_DOUBLINGS
        ):
            shortcuts, _ = shortcut_checkpointer.advance(_double_jumps(shortcuts))
        if passes_before_doubling <= iteration:
            candidates = candidates.union(_propagate_labels(labels, shortcuts))
        labels, metrics = label_checkpointer.advance(
            _select_best_labels(labels, candidates), moved=F.bool_or("improved")
        )
        if not metrics["moved"]:
            break
    reached = labels.filter("node != label.source").select("node", "label")
    return reached.union(source_labels).select("node", "label.*")


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: point each edge at its parent's minimum parent."""
    grandparents = _find_min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: link each node and its other parents to its minimum parent."""
    updated_edges = lookup_join(edges, _find_min_parents(edges), "node").selectExpr(
        "if(parent = lowest, node, parent) AS node",
        "lowest AS parent",
        "moved OR parent != lowest AS moved",
    )
    return updated_edges.groupBy("node", "parent").agg(
        F.bool_or("moved").alias("moved")
    )


def _propagate_labels(labels: DataFrame, paths: DataFrame) -> DataFrame:
    """Propagate each label along its node's outgoing paths, adding their length to the distance."""
    return lookup_join(
        paths, labels.selectExpr("node AS origin", "label"), "origin"
    ).selectExpr(
        "node", "struct(label.distance + length AS distance, label.source) AS label"
    )


def _select_best_labels(labels: DataFrame, candidates: DataFrame) -> DataFrame:
    """Select each node's minimum label and flag whether it `improved` on the current one."""
    current_labels = labels.selectExpr("node", "label", "label AS held")
    return (
        current_labels.unionByName(candidates, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.min("held").alias("held"))
        .selectExpr("node", "label", "label IS DISTINCT FROM held AS improved")
    )


def _double_jumps(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut that starts inside a chain by prepending its predecessor.

    Every shortcut is a real path, so shortcuts only speed up convergence and never change the
    result. They stop at branch nodes and sources, where labels enter a chain.
    """
    incoming_path = F.struct("last_step", "first_step", "origin", "length")
    chain_nodes = (
        shortcuts.groupBy("node")
        .agg(
            F.count("*").alias("ways"),
            F.min(incoming_path).alias("one"),
            F.max(incoming_path).alias("other"),
        )
        .filter("ways <= 2")
        .withColumnRenamed("node", "origin")
    )
    predecessor_expr = """
        CASE WHEN one.last_step != first_step THEN one
             WHEN other.last_step != first_step THEN other END"""
    return (
        lookup_join(shortcuts, chain_nodes, "origin", "left")
        .withColumn("back", F.expr(predecessor_expr))
        .selectExpr(
            "coalesce(back.origin, origin) AS origin",
            "node",
            "length + coalesce(back.length, 0) AS length",
            "coalesce(back.first_step, first_step) AS first_step",
            "last_step",
        )
    )
