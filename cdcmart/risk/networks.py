"""Graph analysis of accounts linked by transfers and customers linked by shared emails."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    nullif,
    translate,
    trim,
)

from cdcmart.operators import graph
from cdcmart.operators.joins import lookup_join
from cdcmart.risk.payments import transfers
from cdcmart.schema import REVERSED
from cdcmart.storage.scratch import eager_checkpoint


def _edges(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.selectExpr("account_id AS src", "related_account_id AS dst", *extra_cols)


def _with_group_size(df: DataFrame, group_col: str, size_col: str) -> DataFrame:
    return lookup_join(
        df, df.groupBy(group_col).agg(count("*").alias(size_col)), group_col
    )


def find_account_components(transactions: DataFrame) -> DataFrame:
    """Return each account's connected component, component size and degree in the transfer graph.

    A component is identified by its minimum account id.
    """
    edges = eager_checkpoint(
        graph.symmetrize_edges(_edges(transfers(transactions))).distinct()
    )
    components = _with_group_size(
        graph.connected_components(edges.where("src > dst")),
        "component",
        "component_size",
    )
    degrees = edges.groupBy(col("src").alias("node")).agg(
        count("*").alias("neighbours")
    )
    return components.join(degrees, "node").selectExpr(
        "node AS account_id",
        "component AS component_id",
        "component_size",
        "neighbours",
    )


def compute_account_page_rank(
    transactions: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each account's PageRank in the transfer graph, with edges weighted by amount."""
    edges = _edges(transfers(transactions).where("amount > 0"), "amount")
    weighted_edges = edges.groupBy("src", "dst").agg(F.sum("amount").alias("weight"))
    return graph.page_rank(weighted_edges, iterations).selectExpr(
        "node AS account_id", "score", "in_degree AS senders", "out_degree AS receivers"
    )


def detect_communities(transactions: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by label propagation and compute each account's share of intra-community transfers."""
    edges = (
        graph.symmetrize_edges(_edges(transfers(transactions)))
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )
    edges = eager_checkpoint(edges)
    labels = graph.propagate_labels(edges, iterations)
    weights_by_label = (
        lookup_join(
            edges, labels.selectExpr("node AS dst", "label AS other_label"), "dst"
        )
        .groupBy(col("src").alias("node"), "other_label")
        .agg(F.sum("weight").alias("weight"))
    )
    return (
        lookup_join(
            weights_by_label,
            _with_group_size(labels, "label", "community_size"),
            "node",
        )
        .groupBy(
            col("node").alias("account_id"),
            col("label").alias("community_id"),
            "community_size",
        )
        .agg(
            expr(
                "sum(IF(other_label = label, weight, 0)) / sum(weight) AS inside_share"
            )
        )
    )


def trace_reversed_transfers(transactions: DataFrame) -> DataFrame:
    """Find accounts reachable by funds from reversed transfers, with earliest arrival time and minimum hops."""
    timestamped = transactions.withColumnRenamed("transaction_time", "time").where(
        col("time").isNotNull()
    )
    source_nodes = transfers(timestamped, REVERSED).selectExpr(
        "related_account_id AS node", "time"
    )
    return graph.compute_earliest_arrivals(
        source_nodes, _edges(transfers(timestamped), "time")
    ).selectExpr("node AS account_id", "reached_at", "hops + 1 AS min_hops")


def resolve_customer_identities(landed_customers: DataFrame) -> DataFrame:
    """Group customer ids that have ever shared an email, ignoring ASCII case and leading or trailing spaces.

    Each customer is linked only to the email's anchor (the minimum id that used it), so the number
    of edges is linear rather than quadratic in the number of customers sharing the email.
    """
    normalized_email = nullif(
        translate(trim("email"), string.ascii_uppercase, string.ascii_lowercase),
        lit(""),
    )
    customer_emails = eager_checkpoint(
        landed_customers.where(col("id").isNotNull())
        .select("id", normalized_email.alias("email"))
        .distinct()
    )
    anchor_ids = (
        customer_emails.dropna().groupBy("email").agg(F.min("id").alias("anchor"))
    )
    edges = eager_checkpoint(
        lookup_join(customer_emails, anchor_ids, "email").select("id", "anchor")
    )
    components = graph.connected_components(edges.toDF("src", "dst")).toDF(
        "id", "component"
    )
    # Count each email only on its anchor's row so that it is counted once per group.
    customers = (
        edges.groupBy("id")
        .agg(count_if(col("id") == col("anchor")).alias("emails"))
        .join(components, "id", "left")
        .selectExpr(
            "id AS customer_id", "coalesce(component, id) AS person_id", "emails"
        )
    )
    group_stats = customers.groupBy("person_id").agg(
        count("*").alias("group_size"), F.sum("emails").alias("email_count")
    )
    return lookup_join(customers, group_stats, "person_id").select(
        "customer_id", "person_id", "group_size", "email_count"
    )
