"""Tests comparing the graph queries with pure Python reference implementations on the same edges."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from cdcmart.crosscheck import expand_shared_sql
from cdcmart.operators import graph
from cdcmart.risk import networks
from tests.compare import (
    assert_same_rows,
    connect_duckdb,
    get_test_data_dir,
    collect_sorted_rows,
)

START = datetime(2026, 1, 1)
SCHEMA = (
    "account_id bigint, related_account_id bigint, amount double, transaction_time timestamp_ntz, "
    "status string, txn_type string"
)


@pytest.fixture(autouse=True)
def small_shards(configure):
    configure({graph.SHARD_EDGES: 10})


@pytest.fixture(scope="module", params=["odd", "ordinary"])
def payments(request) -> list[tuple]:
    if request.param == "odd":
        return make_edge_case_payments()
    query = "WITH $landed SELECT account_id, related_account_id, amount, created, status, txn_type FROM transactions"
    return (
        connect_duckdb(get_test_data_dir("sf0.01"))
        .sql(expand_shared_sql(query))
        .fetchall()
    )


def make_edge_case_payments() -> list[tuple]:
    """Build payments that form a hub, several cycles and a disconnected chain, plus invalid transfer rows."""
    rng = random.Random(5)
    edges = [(7, rng.randrange(30)) for _ in range(25)]
    edges += [
        (base + rng.randrange(5), base + rng.randrange(5))
        for base in (0, 10, 20, 40)
        for _ in range(20)
    ]
    amounts = [1.5, 20.0, 300.0, 0.0, None]
    rows = [
        (
            src,
            dst,
            rng.choice(amounts),
            START + timedelta(hours=rng.randrange(8)),
            status,
            "TRANSFER",
        )
        for src, dst in edges
        for status in [rng.choice(["COMPLETED"] * 12 + ["REVERSED", "FAILED"])]
    ]
    rows += [
        (100 + n, 101 + n, 1.0, START + timedelta(hours=n), "COMPLETED", "TRANSFER")
        for n in range(6)
    ]
    return [
        *rows,
        (99, 101, 1.0, START, "REVERSED", "TRANSFER"),
        (98, 97, 1.0, START, "REVERSED", "TRANSFER"),
        (96, 100, 1.0, None, "REVERSED", "TRANSFER"),
        (2**62, -5, 1.0, None, "COMPLETED", "TRANSFER"),
        (4, 41, -8.0, START, "COMPLETED", "TRANSFER"),
        (None, 3, 1.0, START, "COMPLETED", "TRANSFER"),
        (3, 40, 1.0, START, "COMPLETED", "Transfer"),
    ]


def transfers(payments, status="COMPLETED"):
    return [
        (src, dst, amount, time)
        for src, dst, amount, time, txn_status, txn_type in payments
        if (txn_status, txn_type) == (status, "TRANSFER")
        and None not in (src, dst)
        and src != dst
    ]


def compute_connected_components(edges) -> dict:
    components = {node: node for edge in edges for node in edge}
    while any(components[src] != components[dst] for src, dst in edges):
        for src, dst in edges:
            components[src] = components[dst] = min(components[src], components[dst])
    return components


def compute_edge_weights(payments) -> dict[int, Counter]:
    weights = defaultdict(Counter)
    for src, dst, *_ in transfers(payments):
        weights[src][dst] += 1
        weights[dst][src] += 1
    return weights


def test_connected_components_match_reference(spark, payments):
    components = compute_connected_components([row[:2] for row in transfers(payments)])
    sizes = Counter(components.values())
    weights = compute_edge_weights(payments)
    expected = [
        (node, root, sizes[root], len(weights[node]))
        for node, root in components.items()
    ]
    assert_same_rows(
        collect_sorted_rows(
            networks.find_account_components(spark.createDataFrame(payments, SCHEMA))
        ),
        expected,
    )


def test_connected_components_handles_long_chains_in_any_node_order(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1200), 200)
    edges = [*zip(range(200), range(1, 200)), *zip(shuffled_nodes, shuffled_nodes[1:])]
    components_df = graph.connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    )
    assert collect_sorted_rows(components_df) == [(n, 0) for n in range(200)] + [
        (n, 1000) for n in range(1000, 1200)
    ]


def test_account_page_rank_matches_reference(spark, payments):
    flows = defaultdict(Counter)
    for src, dst, amount, _ in transfers(payments):
        if amount is not None and amount > 0:
            flows[src][dst] += amount
    nodes = set(flows).union(*flows.values())
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = Counter()
        for node in nodes:
            targets = flows.get(node) or Counter(nodes)
            for target, weight in targets.items():
                contributions[target] += scores[node] * weight / targets.total()
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    expected = [
        (
            n,
            scores[n],
            sum(n in out_edges for out_edges in flows.values()),
            len(flows.get(n, ())),
        )
        for n in nodes
    ]
    assert_same_rows(
        collect_sorted_rows(
            networks.compute_account_page_rank(spark.createDataFrame(payments, SCHEMA))
        ),
        expected,
    )


def test_communities_match_reference_label_propagation(spark, payments):
    weights = compute_edge_weights(payments)
    labels = {node: node for node in weights}

    def select_label(node):
        votes = Counter({labels[node]: max(weights[node].values())})
        for neighbour, weight in weights[node].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    for _ in range(10):
        labels = {node: select_label(node) for node in weights}
    sizes = Counter(labels.values())
    internal_weights = {
        n: sum(
            w for neighbour, w in weights[n].items() if labels[neighbour] == labels[n]
        )
        for n in labels
    }
    expected = [
        (n, label, sizes[label], internal_weights[n] / weights[n].total())
        for n, label in labels.items()
    ]
    assert len(sizes) > 3
    assert_same_rows(
        collect_sorted_rows(
            networks.detect_communities(spark.createDataFrame(payments, SCHEMA))
        ),
        expected,
    )


def test_reversed_transfer_tracing_matches_reference(spark, payments):
    edges = [row for row in transfers(payments) if row[3]]
    frontier = visits = {
        (dst, time, 1) for _, dst, _, time in transfers(payments, "REVERSED") if time
    }
    while frontier:
        frontier = {
            (dst, time, hops + 1)
            for account, reached_at, hops in frontier
            for src, dst, _, time in edges
            if src == account and time > reached_at
        }
        visits = visits | frontier
    expected = [
        (
            node,
            min(time for account, time, _ in visits if account == node),
            min(hops for account, _, hops in visits if account == node),
        )
        for node in {visit[0] for visit in visits}
    ]
    assert_same_rows(
        collect_sorted_rows(
            networks.trace_reversed_transfers(spark.createDataFrame(payments, SCHEMA))
        ),
        expected,
    )


def test_identity_resolution_links_customers_by_any_historical_email(spark):
    # Synthetic email addresses.
    versions = [
        (5, "a@mail.example"),
        (5, "b@mail.example"),
        (9, " B@Mail.Example "),
        (9, "c@mail.example"),
        (2, "C@mail.example"),
        (2, "C@mail.example"),
        (3, "É@mail.example"),
        (4, "é@mail.example"),
        (6, "\ta@mail.example"),
        (7, " "),
        (8, ""),
        (8, None),
        (None, "a@mail.example"),
    ]
    identities_df = networks.resolve_customer_identities(
        spark.createDataFrame(versions, "id bigint, email string")
    )
    assert collect_sorted_rows(identities_df) == [
        (2, 2, 3, 3),
        (3, 3, 1, 1),
        (4, 4, 1, 1),
        (5, 2, 3, 3),
        (6, 6, 1, 1),
        (7, 7, 1, 0),
        (8, 8, 1, 0),
        (9, 2, 3, 3),
    ]
