"""Group near-duplicate documents by tensored MinHash banding, verifying each edge on the full shingle sets.

1. Documents with identical shingle sets are represented by the one with the lowest id.
2. Half keys unique to one document are dropped, and the rest are paired into table keys.
3. Each document is compared with the leaders of its buckets. This is linear in bucket size, and
   connects a cluster of near duplicates of any size.
4. If a bucket still contains several groups, the documents outside its largest group are compared
   with its other members, so no edge between candidates is missed. Comparisons run in tiles of bounded
   size, prefiltered by sketches with no false negatives, and each tile emits only the edges that merge
   groups. The full list of pairs is never materialized.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from cdcmart.llm.frames import (
    Columns,
    map_batches,
    stored,
    materialize_keys,
    select_texts,
    select_versioned_texts,
)
from cdcmart.llm.minhash import SimilarityConfig, half_keys, parity_sketch, shingle_sets
from cdcmart.llm.sieve import join_by_id
from cdcmart.llm.tiles import find_spanning_edges, has_candidate_edge
from cdcmart.operators.graph import connected_components
from cdcmart.operators.joins import lookup_join
from cdcmart.operators.latest import deduplicate_by_key

TILE_SHINGLES = 1_000_000
_TILE_DOCUMENTS = 500
# Step 3 compares a document with the leaders it shares the most buckets with. Step 4 covers the rest.
_MAX_LEADERS_PER_NODE = 3
_TILE_KEY = ["pool", "row", "column"]


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each input row.

    Each connected component is labelled with its lowest id, and that document is kept. Words are
    split on ASCII whitespace, with A-Z lowercased. Null or blank text has no shingles and no
    edges. A row with a null id also has no edges, so it is kept with a null component. Rows with
    the same id share their edges. Each side of a tile holds up to about `tile_shingles` shingles.
    """
    texts = select_texts(docs)
    signatures = stored(_compute_signatures(texts, config))
    representatives = stored(
        signatures.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), first("halves").alias("halves"))
    )
    members = stored(_get_bucket_members(representatives, config))
    candidates = materialize_keys(
        members.groupBy("node").agg(F.min("leader").alias("hub"))
    )
    node_shingles = stored(_build_shingle_sets(texts, candidates, config))

    groups = connected_components(
        _find_leader_edges(members, node_shingles, config.min_percent)
    )
    nodes = _relabel(candidates.withColumn("group", col("node")), "group", groups)
    tiles = _split_into_tiles(
        _build_candidate_pools(lookup_join(members, nodes, "node", "inner")),
        node_shingles,
        tile_shingles,
    )
    merged_groups = connected_components(
        _find_tile_edges(tiles, node_shingles, config.min_percent)
    )

    result = lookup_join(
        signatures.drop("halves"), representatives.drop("halves"), "digest"
    ).select("doc_id", "n_shingles", coalesce("node", "doc_id").alias("component_id"))
    result = _relabel(
        _relabel(result, "component_id", groups), "component_id", merged_groups
    )
    return result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows `find_near_duplicate_groups` keeps, one per non-null id and text (the first in JSON sort order)."""
    duplicate_ids = materialize_keys(
        find_near_duplicate_groups(docs, config)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
    )
    join_condition = docs["doc_id"] == duplicate_ids["doc_id"]
    repeated_id_docs = join_by_id(
        docs, duplicate_ids.where("kept"), join_condition, "left_semi"
    )
    deduplicated = repeated_id_docs.groupBy("doc_id", "text").agg(
        min_by(struct("*"), to_json(struct("*"))).alias("row")
    )
    return join_by_id(docs, duplicate_ids, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's half keys and, if it has an id and shingles, a 128-bit `digest` of its shingle set."""

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], config.shingle_words)
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "halves": list(half_keys(sets, config)),
        }

    signatures = map_batches(
        texts,
        compute_batch_signatures,
        "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>",
    )
    return signatures.withColumn(
        "digest", expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    )


def _get_bucket_members(
    representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per `node` of each multi-document `bucket`, with the bucket's lowest node id as `leader`."""
    node_half_keys = representatives.select(
        "node", posexplode("halves").alias("place", "half")
    )
    shared_half_keys = materialize_keys(
        node_half_keys.groupBy("half").count().where("count > 1").select("half")
    )
    in_first_collection = col("place") < config.collection_size
    keys = (
        node_half_keys.join(shared_half_keys, "half", "left_semi")
        .groupBy("node")
        .agg(
            collect_set(when(in_first_collection, col("half"))).alias("firsts"),
            collect_set(when(~in_first_collection, col("half"))).alias("seconds"),
        )
        .withColumn("first", explode("firsts"))
        .withColumn("second", explode("seconds"))
        .select("node", xxhash64("first", "second").alias("bucket"))
    )
    buckets = keys.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    return lookup_join(keys, buckets.where("size > 1").drop("size"), "bucket", "inner")


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return `shingles`, their count (`size`) and their `parity` sketch for each distinct text of a candidate `node`."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], config.shingle_words)
        return {
            "node": batch["doc_id"],
            "shingles": [shingles.view(np.int64) for shingles in sets],
            "size": [len(shingles) for shingles in sets],
            "parity": [parity_sketch(shingles) for shingles in sets],
        }

    ids = candidates.select(col("node").alias("doc_id"))
    candidate_texts = select_versioned_texts(
        join_by_id(texts, ids, texts["doc_id"] == ids["doc_id"], "left_semi")
    )
    schema = "node bigint, shingles array<bigint>, size bigint, parity array<bigint>"
    return map_batches(
        deduplicate_by_key(candidate_texts, ["version", "doc_id"]),
        shingle_batch,
        schema,
    ).where("size > 0")


def _find_leader_edges(
    members: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Return the verified edges from each node to the leaders it shares the most buckets with."""
    ranked_leaders = sort_array(collect_list(struct(-col("count"), "leader")))["leader"]
    pairs = (
        members.where("node != leader")
        .groupBy("node", "leader")
        .count()
        .groupBy(col("node").alias("src"))
        .agg(explode(F.slice(ranked_leaders, 1, _MAX_LEADERS_PER_NODE)).alias("dst"))
    )
    for endpoint in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            node_shingles.select("node", "shingles").toDF(
                endpoint, f"{endpoint}_shingles"
            ),
            endpoint,
            "inner",
        )
    intersection_size = size(array_intersect("src_shingles", "dst_shingles")).cast(
        "bigint"
    )
    total_size = size("src_shingles").cast("bigint") + size("dst_shingles")
    return pairs.where(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select("src", "dst")


def _build_candidate_pools(members: DataFrame) -> DataFrame:
    """Return the nodes of buckets with several groups, flagging those outside the largest group as `stray`.

    A large cluster fills hundreds of buckets with mostly the same nodes, so they share a `hub`: the lowest
    leader of any of their nodes. A hub's buckets are merged into a single `pool` when that takes fewer
    comparisons than one pool per bucket.
    """
    multi_group_buckets = (
        members.groupBy("bucket", "group")
        .agg(count("*").alias("count"), F.min("hub").alias("hub"))
        .groupBy("bucket")
        .agg(
            min_by("group", struct(-col("count"), "group")).alias("main"),
            F.min("hub").alias("hub"),
            F.sum("count").alias("size"),
            count("*").alias("groups"),
        )
        .where("groups > 1")
    )
    comparisons = when(col("group") != col("main"), col("size").cast("double"))
    nodes = stored(
        lookup_join(members.drop("hub"), multi_group_buckets, "bucket", "inner")
        .groupBy("hub", "node", "group")
        .agg(
            F.sum(comparisons).alias("comparisons"),
            expr(
                "collect_list(struct(bucket AS pool, group != main AS stray)) AS apart"
            ),
        )
    )
    merge_flags = nodes.groupBy("hub").agg(
        expr("double(count(comparisons)) * count(*) < sum(comparisons) AS pooled")
    )
    merged_pool = expr(
        "array(struct(xxhash64(hub) AS pool, comparisons IS NOT NULL AS stray))"
    )
    pool_assignments = when(col("pooled"), merged_pool).otherwise(col("apart"))
    return lookup_join(nodes, merge_flags, "hub", "inner").select(
        "node", "group", inline(pool_assignments)
    )


def _split_into_tiles(
    pools: DataFrame, node_shingles: DataFrame, tile_shingles: int
) -> DataFrame:
    """Partition each pool into a grid, hashing its `stray` nodes to rows as probes and all its nodes to columns."""
    nodes = stored(lookup_join(pools, node_shingles.drop("shingles"), "node", "inner"))
    tile_fraction = greatest(col("size") / tile_shingles, lit(1 / _TILE_DOCUMENTS))
    n_rows = ceil(F.sum(when(col("stray"), tile_fraction)))
    n_columns = ceil(F.sum(tile_fraction))
    grids = nodes.groupBy("pool").agg(n_rows.alias("rows"), n_columns.alias("columns"))

    def assign_tiles(
        is_probe: bool, partition_axis: str, replication_axis: str
    ) -> DataFrame:
        partition_index = pmod(xxhash64("node"), col(f"{partition_axis}s"))
        side = lookup_join(
            nodes.where("stray") if is_probe else nodes, grids, "pool", "inner"
        )
        side = side.withColumns(
            {"probe": lit(is_probe), partition_axis: partition_index}
        )
        return side.withColumn(
            replication_axis, explode(sequence(lit(0), col(f"{replication_axis}s") - 1))
        )

    return (
        assign_tiles(True, "row", "column")
        .unionByName(assign_tiles(False, "column", "row"))
        .drop("stray", "rows", "columns")
    )


def _find_tile_edges(
    tiles: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Find edges between groups. A full shingle set is shuffled only to tiles where its sketch has a candidate match."""
    tile_assignments = tiles.drop("size", "parity")
    columns = tile_assignments.columns

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.select(columns).filter(has_candidate_edge(tile, min_percent))

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(find_spanning_edges(tile, min_percent)), np.int64
        ).reshape(-1, 2)
        return pa.table({"src": edges[:, 0], "dst": edges[:, 1]})

    candidates = tiles.groupBy(*_TILE_KEY).applyInArrow(
        filter_candidates, tile_assignments.schema
    )
    return (
        lookup_join(candidates, node_shingles, "node", "inner")
        .groupBy(*_TILE_KEY)
        .applyInArrow(find_edges, "src bigint, dst bigint")
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component ids. A node without edges keeps its own id."""
    joined = lookup_join(df, components.withColumnRenamed("node", column), column)
    return joined.withColumn(column, coalesce("component", column)).select(*df.columns)
