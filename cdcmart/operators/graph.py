"""Iterative graph algorithms on edge tables with the columns `src` and `dst`.

Neighbour lists are never collected: messages are aggregated before the shuffle, and the edges of
high-degree nodes are sharded across tasks. Loops checkpoint to shared storage to truncate lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    struct,
    when,
)

from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import union_by_name
from cdcmart.storage.scratch import (
    cached,
    eager_checkpoint,
    checkpoint_with_metric,
    materialize_with_metric,
)

# Session config key: the maximum number of one node's edges per task.
SHARD_EDGES = "spark.cdcmart.shardEdges"
_DEFAULT_SHARD_EDGES = 100_000
_STEPS_PER_CHECKPOINT = 3


@dataclass(frozen=True)
class _Adjacency:
    """Edges partitioned once by source node and shard, so each iteration shuffles only node state.

    `nodes` has one row per `node` with its `out_degree`, `in_degree` and number of `shards`.
    """

    nodes: DataFrame
    node_count: int
    edges: DataFrame

    def send(self, state: DataFrame) -> DataFrame:
        """Join the state of each `node` to its outgoing edges. `state` must include `shards`."""
        src_state = state.withColumnRenamed("node", "src").selectExpr(
            "*", "explode(sequence(0, shards - 1)) AS shard"
        )
        return self.edges.join(src_state.hint("shuffle_hash"), ["src", "shard"])


@contextmanager
def _build_adjacency(edges: DataFrame) -> Iterator[_Adjacency]:
    conf = edges.sparkSession.conf
    edges_per_shard = int(conf.get(SHARD_EDGES, str(_DEFAULT_SHARD_EDGES)))
    edges, edge_count = checkpoint_with_metric(edges, count("*"))
    nodes, node_count = checkpoint_with_metric(
        edges.select(posexplode(array("src", "dst")).alias("end", "node"))
        .groupBy("node")
        .agg(
            count_if(col("end") == 0).alias("out_degree"),
            count_if(col("end") == 1).alias("in_degree"),
        )
        .withColumn(
            "shards", (floor(col("out_degree") / edges_per_shard) + 1).cast("int")
        ),
        count("*"),
    )
    hubs = nodes.where("shards > 1").select(col("node").alias("src"), "shards")
    shard = pmod(F.hash(*edges.columns), coalesce("shards", lit(1)))
    # Use at least two partitions, because Spark would reshuffle a single one in every iteration.
    num_partitions = min(
        int(conf.get("spark.sql.shuffle.partitions")), edge_count // edges_per_shard + 2
    )
    sharded_edges = lookup_join(edges, hubs, "src").select(
        *edges.columns, shard.alias("shard")
    )
    with cached(
        sharded_edges.repartition(num_partitions, "src", "shard")
    ) as partitioned_edges:
        partitioned_edges.count()
        yield _Adjacency(nodes, node_count, partitioned_edges)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_columns = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.select(
        inline(array(struct("src", "dst"), reversed_edge)), *other_columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` linked to another, with the smallest reachable node as its `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so long chains take a logarithmic number of iterations.
    """
    links = edges.where("src != dst").select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    links, changed_count = materialize_with_metric(links.distinct(), count("*"))
    while changed_count:
        links, changed_count = materialize_with_metric(
            _small_star(_large_star(links)), count_if("moved")
        )
    members = links.select(col("high").alias("node"), col("low").alias("component"))
    return members.unionByName(
        members.select(col("component").alias("node"), "component").distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace the low endpoint of each link with its smallest lower neighbour, if it has one."""
    min_neighbours = (
        links.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(links.select("high", "low"), min_neighbours, "low").select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other lower neighbours to the node's smallest neighbour."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    is_relinked = col("low") != col("least")
    return (
        lookup_join(links, min_neighbours, "high", "inner")
        .select(
            when(is_relinked, col("low")).otherwise(col("high")).alias("high"),
            col("least").alias("low"),
            (col("moved") | is_relinked).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run a fixed number of PageRank iterations; return `score`, `in_degree` and `out_degree` per `node`.

    Edges must be distinct and have a positive `weight`. A node distributes its score over its
    outgoing edges in proportion to weight; a dangling node distributes it evenly over all nodes.
    Scores sum to 1.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outflow"))
    transitions = lookup_join(edges, out_weights, "src").select(
        "src", "dst", expr("weight / outflow AS share")
    )
    dangling_sum = coalesce(F.sum(when(col("out_degree") == 0, col("score"))), lit(0.0))
    node_attrs = [
        F.max(name).alias(name) for name in ("in_degree", "out_degree", "shards")
    ]
    with _build_adjacency(transitions) as graph:
        base_score = 1 / max(graph.node_count, 1)
        scores, dangling_mass = checkpoint_with_metric(
            graph.nodes.withColumn("score", lit(base_score)), dangling_sum
        )
        all_nodes = graph.nodes.withColumn("received", lit(0.0))
        for _ in range(iterations):
            messages = graph.send(scores).selectExpr(
                "dst AS node", "score * share AS received"
            )
            score = (
                1 - damping + damping * dangling_mass
            ) * base_score + damping * F.sum("received")
            new_scores = (
                union_by_name([all_nodes, messages])
                .groupBy("node")
                .agg(score.alias("score"), *node_attrs)
            )
            scores, dangling_mass = checkpoint_with_metric(new_scores, dangling_sum)
    return scores.drop("shards")


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Run a fixed number of synchronous, weighted label propagation iterations; return `label` per `node`.

    Edges must be distinct and symmetric, and have a `weight`. Each node's initial label is its id.
    Neighbours vote with their edge weight, and a node votes for its own label with its maximum edge
    weight, which keeps two nodes from swapping labels forever. Ties go to the smallest label.
    """
    self_loops = (
        edges.groupBy("src")
        .agg(F.max("weight").alias("weight"))
        .withColumn("dst", col("src"))
    )
    with _build_adjacency(edges.unionByName(self_loops)) as graph:
        labels = graph.nodes.select("node", "shards", col("node").alias("label"))
        for iteration in range(1, iterations + 1):
            # The self-loop carries each node's shard count into the next iteration.
            labels = (
                graph.send(labels)
                .groupBy(col("dst").alias("node"), "label")
                .agg(
                    F.sum("weight").alias("votes"),
                    expr("max(IF(src = dst, shards, 0)) AS shards"),
                )
                .groupBy("node")
                .agg(
                    expr("min_by(label, struct(-votes, label)) AS label"),
                    F.max("shards").alias("shards"),
                )
            )
            if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
                labels = eager_checkpoint(labels)
    return labels.select("node", "label")


def compute_earliest_arrivals(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the earliest `reached_at` and the fewest `hops` over all paths to each reachable `node`.

    Paths start at a `node` and `time` in `sources`, with 0 hops, and follow edges whose `time`
    strictly increases. Each iteration expands only the nodes whose arrival time just improved, and
    the search ends when there are none.
    """
    start_times = sources.groupBy("node").agg(F.min("time").alias("reached_at"))
    with _build_adjacency(edges) as graph:
        is_reached = col("reached_at").isNotNull()
        state, improved_count = checkpoint_with_metric(
            graph.nodes.join(start_times, "node", "full").select(
                "node",
                coalesce("shards", lit(1)).alias("shards"),
                "reached_at",
                when(is_reached, 0).alias("hops"),
                is_reached.alias("improved"),
            ),
            count_if("improved"),
        )
        hops = 0
        while improved_count:
            hops += 1
            arrivals = (
                graph.send(state.where("improved"))
                .where("time > reached_at")
                .select(
                    col("dst").alias("node"),
                    col("time").alias("arrival"),
                    lit(hops).alias("hops"),
                )
            )
            earliest_arrival = least(F.min("reached_at"), F.min("arrival"))
            state, improved_count = checkpoint_with_metric(
                union_by_name([state, arrivals])
                .groupBy("node")
                .agg(
                    F.max("shards").alias("shards"),
                    earliest_arrival.alias("reached_at"),
                    F.min("hops").alias("hops"),
                    (~earliest_arrival.eqNullSafe(F.min("reached_at"))).alias(
                        "improved"
                    ),
                ),
                count_if("improved"),
            )
    return state.where(is_reached).select("node", "reached_at", "hops")
