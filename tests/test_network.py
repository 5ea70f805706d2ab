"""Test the network jobs against pure-Python graph traversals."""

from collections import defaultdict

import pytest

from riskframe.plans import network
from tests.support import (
    assert_same_rows,
    read_rows,
    get_sample_data_path,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "shapes"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_data_path("sf0.001")
    chain = [(f"c{n}", f"c{n + step}") for n in range(9) for step in (0, 1)]
    clique = [(f"k{i}", f"k{j}") for i in range(4) for j in range(4)]
    # Each node drops below degree 4 once the previous one is removed, so k-core pruning cascades.
    periphery = [
        ("f0", "leaf"),
        ("f0", "f0"),
        ("f0", "k0"),
        ("f0", "k1"),
        ("k0", "f0"),
        ("k1", "f0"),
        ("f1", "f0"),
    ]
    periphery += [("f1", "k0"), ("f1", "k1"), ("f1", "k2")]
    edges = [
        *chain,
        *clique,
        *periphery,
        ("alone", "apart"),
        (None, "unlinked"),
        ("k0", None),
    ] * 2
    transfers = [
        {"transaction_id": str(n), "user_id": u, "recipient_id": r}
        for n, (u, r) in enumerate(edges)
    ]
    fraud_rows = [
        row
        for row in transfers
        if row["recipient_id"] in ("c0", "k2", "k3", "unlinked", None)
    ]
    # A chain of 101 users with shuffled IDs, a hub device, and logins that must not connect any users.
    logins = [
        (f"u{(n + step) * 37 % 101}", f"d{n}", 1) for n in range(100) for step in (0, 1)
    ]
    logins += [
        *[(f"h{n}", "hub", 1) for n in range(100)],
        ("u1", "hub", 0),
        ("u1", None, 1),
        ("h1", None, 1),
        ("s", "own", 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("shapes"),
        transfers=transfers,
        fraud_labels=[
            {"transaction_id": row["transaction_id"], "is_fraud": row in fraud_rows}
            for row in transfers
        ],
        login_events=[
            {"user_id": user, "device_id": device, "login_success": ok}
            for user, device, ok in logins
        ],
    )


def build_adjacency_list(rows, target_col, target_type):
    adjacency = defaultdict(set)
    for row in rows:
        if row["user_id"] is not None and row[target_col] is not None:
            user_node = ("user", row["user_id"])
            target_node = (target_type, row[target_col])
            adjacency[user_node].add(target_node)
            adjacency[target_node].add(user_node)
    return dict(adjacency)


def compute_shortest_distances(source, adjacency):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_shared_device_rings_match_connected_components(spark, data_dir):
    logins = [
        row for row in read_rows(data_dir, "login_events") if row["login_success"] == 1
    ]
    adjacency = build_adjacency_list(
        read_rows(data_dir, "transfers") + logins, "device_id", "device"
    )
    expected = []
    for node_type, node_id in adjacency:
        component = compute_shortest_distances((node_type, node_id), adjacency)
        users = [
            member_id for member_type, member_id in component if member_type == "user"
        ]
        if node_type == "user" and len(users) > 1:
            expected.append(
                (node_id, min(users), len(users), len(component) - len(users))
            )
    assert expected
    assert_same_rows(network.shared_device_rings(spark, data_dir).collect(), expected)
