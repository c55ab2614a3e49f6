"""Graph analysis of users connected by shared devices in their transaction logs.

All users of a device are linked, but the pairwise edges are never materialized because a public
terminal would produce billions. The device is modeled as a hub node instead. The same applies to a
transaction id shared by multiple users, since each of them is linked to every device of that id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.messages import extract_device_id
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.graph import connected_components, find_nearest_sources
from tallyhouse.operators.joins import lookup_join
from tallyhouse.reports.transactions import IS_FRAUD
from tallyhouse.workspace import materialize

# A node id is a type prefix plus an entity id. Users sort first, so component labels are users.
# A shared transaction id has two nodes, so any path between devices must pass through a user.
_USER, _DEVICE, _SHARED_ID_OUT, _SHARED_ID_IN = "0123"


def linked_user_rings(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Return one row per user in a ring: a connected component of two or more device-linked users.

    `ring_id` is the ring's smallest user id; `fraud_users` counts its members with known fraud.
    """
    members = (
        connected_components(build_device_graph(transactions, logs))
        .filter(F.col("node").startswith(_USER))
        .join(
            _get_fraud_user_nodes(transactions).withColumn("fraudster", F.lit(True)),
            "node",
            "left",
        )
    )
    ring_stats = members.groupBy("component").agg(
        F.count("*").alias("ring_size"), F.count("fraudster").alias("fraud_users")
    )
    return lookup_join(members, ring_stats, "component").select(
        _extract_entity_id("node").alias("user_id"),
        _extract_entity_id("component").alias("ring_id"),
        "ring_size",
        "fraud_users",
    )


def fraud_exposure(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Find each user's nearest user with known fraud and the distance in device links (`hops`).

    Users with known fraud have 0 hops. Users with no path to one are excluded.
    """
    distances = find_nearest_sources(
        build_device_graph(transactions, logs), _get_fraud_user_nodes(transactions)
    )
    return distances.filter(F.col("node").startswith(_USER)).select(
        _extract_entity_id("node").alias("user_id"),
        F.col("distance").cast("int").alias("hops"),
        _extract_entity_id("source").alias("nearest_fraud_user"),
    )


def build_device_graph(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Materialize directed edges, weighted so that the distance between users is in device hops."""
    tx_users = transactions.select("transaction_id", "user_id").dropna()
    tx_devices = logs.select(
        "transaction_id", extract_device_id("message").alias("device")
    ).dropna()

    # A party represents a transaction's single user, or all users of a shared transaction id.
    single_user_node = _make_node_id(_USER, F.min("user_id"))
    party = F.when(
        F.min("user_id") == F.max("user_id"),
        _make_endpoints(single_user_node, single_user_node),
    ).otherwise(
        _make_endpoints(
            _make_node_id(_SHARED_ID_OUT, "transaction_id"),
            _make_node_id(_SHARED_ID_IN, "transaction_id"),
        )
    )
    parties = tx_users.groupBy("transaction_id").agg(party.alias("party"))
    device_parties = materialize(
        lookup_join(tx_devices, parties, "transaction_id")
        .select("device", "party.*")
        .distinct()
    )

    device_stats = device_parties.groupBy("device").agg(
        F.count("*").alias("parties"),
        F.min(F.struct("exit", "entry")).alias("one"),
        F.max(F.struct("exit", "entry")).alias("other"),
    )
    # A device shared by exactly two parties, by far the most common link, needs no hub node.
    direct_edges = _build_edges(
        device_stats.filter("parties = 2"),
        ("one.exit", "other.entry", 1),
        ("other.exit", "one.entry", 1),
    )
    hub_devices = device_stats.filter("parties > 2").select("device")
    hub_node = _make_node_id(_DEVICE, "device")
    hub_edges = _build_edges(
        lookup_join(device_parties, hub_devices, "device"),
        ("exit", hub_node, 0),
        (hub_node, "entry", 1),
    )

    shared_ids = (
        device_parties.filter("exit != entry")
        .select(_extract_entity_id("exit").alias("transaction_id"), "exit", "entry")
        .distinct()
    )
    user_node = _make_node_id(_USER, "user_id")
    shared_id_edges = _build_edges(
        lookup_join(tx_users, shared_ids, "transaction_id"),
        (user_node, "exit", 0),
        ("exit", "entry", 1),
        ("entry", user_node, 0),
    )
    return materialize(union_all([direct_edges, hub_edges, shared_id_edges]).distinct())


def _get_fraud_user_nodes(transactions: DataFrame) -> DataFrame:
    fraud_transactions = transactions.filter(IS_FRAUD).dropna(subset="user_id")
    return fraud_transactions.select(
        _make_node_id(_USER, "user_id").alias("node")
    ).distinct()


def _make_node_id(node_type: str, entity_id: Column | str) -> Column:
    return F.concat(F.lit(node_type), entity_id)


def _extract_entity_id(node_col: str) -> Column:
    return F.expr(f"substring({node_col}, 2)")


def _make_endpoints(exit_node: Column, entry_node: Column) -> Column:
    return F.struct(exit_node.alias("exit"), entry_node.alias("entry"))


def _build_edges(
    df: DataFrame, *edge_specs: tuple[Column | str, Column | str, int]
) -> DataFrame:
    """Emit one directed edge per input row for each (source, destination, weight) tuple."""
    stack_args = [
        arg for src, dst, weight in edge_specs for arg in (src, dst, F.lit(weight))
    ]
    return df.select(
        F.stack(F.lit(len(edge_specs)), *stack_args).alias("origin", "node", "length")
    )
