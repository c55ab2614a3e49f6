"""Components and distances match a Dijkstra reference; long chains converge in few iterations."""

import heapq
import random
from collections import defaultdict
from datetime import date

import pytest

from tallyhouse import schemas
from tallyhouse.analytics.rings import (
    build_device_graph,
    fraud_exposure,
    linked_user_rings,
)
from tallyhouse.operators.graph import connected_components, find_nearest_sources
from tallyhouse.workspace import IterationCheckpointer
from tests.helpers import sort_rows, table

EDGES_SCHEMA = "origin int, node int, length int"


@pytest.fixture
def stored_steps(monkeypatch) -> list:
    calls = []
    original_advance = IterationCheckpointer.advance

    def spy_advance(self, df, **metrics):
        calls.append(self)
        return original_advance(self, df, **metrics)

    monkeypatch.setattr(IterationCheckpointer, "advance", spy_advance)
    return calls


def search(edges: list[tuple], sources: list[int]) -> list[tuple]:
    adjacency = defaultdict(list)
    for origin, node, length in edges:
        adjacency[origin].append((node, length))
    visited = {}
    queue = [(0, source, source) for source in sorted(sources)]
    while queue:
        distance, source, node = heapq.heappop(queue)
        if node not in visited:
            visited[node] = (node, distance, source)
            for neighbor, length in adjacency[node]:
                heapq.heappush(queue, (distance + length, source, neighbor))
    return sorted(visited.values())


def to_bidirectional_edges(edges: list[tuple]) -> list[tuple]:
    return [edge for a, b in edges for edge in ((a, b, 1), (b, a, 1))]


def make_shuffled_node_ids(num_nodes: int) -> list[int]:
    return random.Random(2).sample(range(num_nodes), num_nodes)


def test_components_with_hub_self_loops_and_duplicate_edges(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)]
    edges += [(299, node) for node in range(200, 260)] + edges[:9] + [(500, 500)]
    nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    expected = [
        (node, search(to_bidirectional_edges(edges), [node])[0][0])
        for node in sorted(nodes)
    ]
    assert (
        sort_rows(connected_components(table(spark, "origin int, node int", edges)))
        == expected
    )


def test_components_on_long_chain_converge_within_12_iterations(spark, stored_steps):
    chain = make_shuffled_node_ids(1000)
    components = connected_components(
        table(spark, "origin int, node int", zip(chain, chain[1:]))
    )
    assert sort_rows(components) == [(node, 0) for node in range(1000)]
    assert len(stored_steps) <= 12


@pytest.mark.parametrize("plain_passes", [1, 100])
def test_distances_on_directed_graph_with_ties_and_unreachable_cycle(
    spark, plain_passes
):
    rng = random.Random(4)
    edges = [
        (rng.randrange(90), rng.randrange(90), rng.randint(1, 2)) for _ in range(170)
    ]
    edges += to_bidirectional_edges([(100, 101), (101, 102), (102, 100)])
    sources = [5, 17, 40, 41, 999]
    distances = find_nearest_sources(
        table(spark, EDGES_SCHEMA, edges),
        table(spark, "node int", zip(sources)),
        plain_passes,
    )
    assert sort_rows(distances) == search(edges, sources)


def test_distances_on_long_chain_converge_in_logarithmic_iterations(
    spark, stored_steps
):
    chain = make_shuffled_node_ids(1000)
    edges = to_bidirectional_edges(list(zip(chain, chain[1:])))
    sources = [chain[0], chain[100]]
    distances = find_nearest_sources(
        table(spark, EDGES_SCHEMA, edges), table(spark, "node int", zip(sources))
    )
    assert sort_rows(distances) == search(edges, sources)
    assert len(stored_steps) <= 32


def make_payment_tables(
    spark, tx_users: list[tuple], tx_devices: list[tuple], fraudster: str
):
    transactions = [
        (t, u, 1.0, "USD", date(2024, 1, 1), int(u == fraudster)) for t, u in tx_users
    ]
    logs = [("l", t, None, "auth", f"device={device:010x}") for t, device in tx_devices]
    return table(spark, schemas.TRANSACTIONS, transactions), table(
        spark, schemas.LOGS, logs
    )


def test_devices_sharing_a_transaction_are_linked_only_through_its_users(spark):
    tx_users = [
        ("t1", "a"),
        ("t2", "b"),
        ("t2", "c"),
        ("t3", "d"),
        ("t4", None),
        ("t5", "e"),
    ]
    tx_users += [("t6", "f"), ("t6", "g")]
    tx_devices = [
        ("t1", 1),
        ("t2", 1),
        ("t2", 2),
        ("t3", 2),
        ("t4", 2),
        ("t4", 3),
        ("t5", 3),
    ]
    tables = make_payment_tables(spark, tx_users, tx_devices, fraudster="a")
    expected_hops = [("a", 0, "a"), ("b", 1, "a"), ("c", 1, "a"), ("d", 2, "a")]
    assert sort_rows(fraud_exposure(*tables)) == expected_hops
    assert sort_rows(linked_user_rings(*tables)) == [
        (user, "a", 4, 1) for user in "abcd"
    ]


def test_edge_count_stays_linear_with_hot_device_and_transaction_keys(spark):
    ids = range(300)
    tx_users = [("shared", f"a{n}") for n in ids] + [(f"t{n}", f"b{n}") for n in ids]
    tx_devices = [("shared", n) for n in ids] + [(f"t{n}", 0) for n in ids]
    edges = build_device_graph(
        *make_payment_tables(spark, tx_users, tx_devices, fraudster="")
    )
    assert edges.count() < 5 * len(ids)
