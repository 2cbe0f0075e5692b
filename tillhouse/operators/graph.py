"""Reachability and connected components on edge tables with the columns `src` and `dst`.

Each algorithm runs until convergence, with no depth limit, and needs O(log n) iterations for a simple chain of
length n. Every iteration is materialized in shared scratch storage, which truncates the query plan and limits
the work lost with an executor to part of one iteration.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import KeySample, lookup_join, skew_join
from tillhouse.operators.sizing import fits_broadcast
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize, release_scratch_tables


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst"))


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        _drop_self_loops(paths).groupBy("src", "dst").agg(F.min("hops").alias("hops"))
    )


def find_reachable_pairs(edges: DataFrame) -> DataFrame:
    """Compute the transitive closure: each `src`, every other node `dst` it can reach, and the minimum `hops`.

    Once all distances up to n are known, any longer shortest path of up to 2n hops is a path of exactly n hops
    followed by a known path. Each iteration therefore doubles the depth, and materializes only the new pairs.
    """
    layers = [
        materialize(
            _keep_shortest_paths(edges.select("src", "dst", F.lit(1).alias("hops")))
        )
    ]
    depth = 1
    while not (frontier := layers[-1].where(F.col("hops") == depth)).isEmpty():
        known_paths = union_all(layers)
        prefixes = frontier.select("src", F.col("dst").alias("via"))
        suffixes = known_paths.select(
            F.col("src").alias("via"), "dst", (F.col("hops") + depth).alias("hops")
        )
        extended_paths = _keep_shortest_paths(
            skew_join(prefixes, suffixes, "via", "inner")
        )
        layers.append(
            materialize(extended_paths.join(known_paths, ["src", "dst"], "left_anti"))
        )
        depth *= 2
    return union_all(layers)


def _relax_edges(distances: DataFrame, active_edges: DataFrame) -> DataFrame:
    """Propagate each node's best path to its successors, and flag nodes that get a better path as `improved`."""
    src_distances = distances.select(
        F.col("node").alias("src"), F.col("hops").alias("hops_so_far"), "origin"
    )
    messages = lookup_join(active_edges, src_distances, "src").where(
        F.isnotnull("origin")
    )
    messages = messages.select(
        F.col("dst").alias("node"),
        (F.col("hops_so_far") + F.col("hops")).alias("hops"),
        "origin",
    )
    candidates = distances.withColumn("improved", F.lit(False)).unionByName(
        messages.withColumn("improved", F.lit(True))
    )
    best = F.min(F.struct("hops", "origin", "improved")).alias("best")
    return candidates.groupBy("node").agg(best).select("node", "best.*")


def _compress_paths(active_edges: DataFrame, max_hops: int) -> DataFrame:
    """Apply path compression to the edges that were just relaxed, without increasing the edge count.

    Edges from a node with in-degree 0 are dropped, since it has no more updates to propagate. A node with
    in-degree 1 is bypassed.
    """
    incoming = active_edges.groupBy("dst").agg(
        (F.count("*") == 1).alias("is_bypassed"),
        F.min("src").alias("parent"),
        F.min("hops").alias("lead"),
    )
    joined = lookup_join(
        active_edges, incoming.withColumnRenamed("dst", "src"), "src"
    ).where(F.isnotnull("parent"))
    is_bypassed = F.col("is_bypassed")
    compressed = joined.select(
        F.when(is_bypassed, F.col("parent")).otherwise(F.col("src")).alias("src"),
        "dst",
        (F.col("hops") + F.when(is_bypassed, F.col("lead")).otherwise(0)).alias("hops"),
    )
    return _keep_shortest_paths(compressed.where(F.col("hops") <= max_hops))


def find_nearest_origins(
    edges: DataFrame, is_origin: Callable[[Column], Column]
) -> DataFrame:
    """Return each `node` reachable from an origin, with its nearest `origin` and the distance in `hops`.

    `is_origin` takes a column of node names and returns a condition. Origins themselves are excluded
    from the result, and ties are broken by the smallest origin.
    """
    spark = edges.sparkSession
    direct_edges = edges.where(~is_origin(F.col("dst"))).select(
        "src", "dst", F.lit(1).cast("bigint").alias("hops")
    )
    direct_edges = materialize(_keep_shortest_paths(direct_edges))
    max_hops = direct_edges.count()
    src_is_origin = is_origin(F.col("src"))
    active_edges = direct_edges.where(~src_is_origin)
    distances = (
        direct_edges.where(src_is_origin)
        .groupBy(F.col("dst").alias("node"))
        .agg(F.min("hops").alias("hops"), F.min("src").alias("origin"))
    )
    while True:
        previous_tables = distances, active_edges
        distances, active_edges = run_concurrently(
            spark,
            partial(materialize, _relax_edges(distances, active_edges)),
            partial(materialize, _compress_paths(active_edges, max_hops)),
        )
        release_scratch_tables(*previous_tables)
        if active_edges.isEmpty() or distances.where("improved").isEmpty():
            return distances.drop("improved")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, and drop the resulting self-loops and duplicate edges."""
    joined = edges
    sample = KeySample(edges, "src", "dst")
    for endpoint in ("src", "dst"):
        endpoint_leaders = leaders.select(
            F.col("node").alias(endpoint), F.col("leader").alias(f"{endpoint}_leader")
        )
        joined = lookup_join(joined, endpoint_leaders, endpoint, sample)
    leader_columns = ("src_leader", "dst_leader")
    return _drop_self_loops(
        joined.select(
            F.least(*leader_columns).alias("src"),
            F.greatest(*leader_columns).alias("dst"),
        )
    ).distinct()


def _propagate_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Replace each node's leader with the leader it was merged into in the next iteration, if any."""
    joined = lookup_join(leaders, next_leaders.toDF("leader", "next_leader"), "leader")
    return joined.select("node", F.coalesce("next_leader", "leader").alias("leader"))


def _resolve_final_leaders(leader_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings to find the final leader of each original node.

    The mappings are composed in reverse order, so each large one is shuffled once. The small ones from the
    last iterations are chained as broadcast lookups.
    """
    chain = []
    for leaders in reversed(leader_mappings):
        chain = [leaders, *chain]
        if len(chain) > 1 and (
            leaders is leader_mappings[0] or not fits_broadcast(leaders)
        ):
            chain = [materialize(reduce(_propagate_leaders, chain))]
    return chain[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` connected to another, its `component` (the smallest node in it), and the component's `size`.

    Edges are undirected. Each iteration merges every node into the neighbour with the lowest hash, itself
    included, until no edges remain. See Bögeholz, Brand and Todor, "In-database connected component
    analysis" (2020): the graph shrinks by a constant factor per iteration, regardless of its topology.
    """
    edges = materialize(_drop_self_loops(edges.select("src", "dst")).distinct())
    leader_mappings = []
    for iteration in count():
        endpoints = F.array("src", "dst")
        min_hash_endpoint = F.least(
            *(
                F.struct(
                    F.xxhash64(F.lit(iteration), endpoint),
                    F.col(endpoint).alias("name"),
                )
                for endpoint in ("src", "dst")
            )
        )
        candidates = edges.select(
            F.explode(endpoints).alias("node"), min_hash_endpoint.alias("offer")
        )
        leader_mappings.append(
            materialize(
                candidates.groupBy("node").agg(F.min("offer")["name"].alias("leader"))
            )
        )
        previous_edges = edges
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))
        release_scratch_tables(previous_edges)
        if edges.isEmpty():
            break

    labels = _resolve_final_leaders(leader_mappings)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "leader").select("node", "component", "size")
