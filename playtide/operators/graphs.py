"""Graph algorithms implemented as iterative joins. Lineage is truncated by writing to the shared folder."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtide.operators.joins import lookup_join, skew_join
from playtide.runtime import (
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
)

# A node's outgoing edges are salted once they exceed this fraction of the average edge count per task.
HOT_KEY_TASK_FRACTION = 0.125

# Number of initial passes that rank nodes by ID. Two collapse a star of any size; a hash-ranked pass only halves it.
ID_ORDERED_PASSES = 3


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with the lowest node ID (`component`) and the `size` of its connected component.

    Edges (`source`, `target`) are undirected. Each pass merges every node into its lowest-ranked neighbour,
    ranking by ID at first and then by hash, which shrinks even a long chain by a constant fraction. This is
    randomised contraction (Bögeholz, Brand and Todor, 2020); it runs until no edges remain.
    """
    label_mappings = []
    for seed in count():
        endpoints = F.least("source", "target").alias("source"), F.greatest(
            "source", "target"
        ).alias("target")
        canonical_edges = (
            edges.select(*endpoints)
            .filter(F.col("source") != F.col("target"))
            .distinct()
        )
        edges, edge_count = materialize_with_metric(canonical_edges, F.count("*"))
        if not edge_count:
            break
        min_endpoint = F.least(_node_rank("source", seed), _node_rank("target", seed))
        candidates = edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            min_endpoint.alias("offer"),
        )
        label_mappings.append(
            materialize(
                candidates.groupBy("node").agg(F.min("offer")["id"].alias("label"))
            )
        )
        # Deduplicate between joins: many edges of a hub become identical, and salting can't spread identical rows.
        edges = _relabel_edges(
            _relabel_edges(edges, "source", label_mappings[-1]).distinct(),
            "target",
            label_mappings[-1],
        )

    # Compose the label mappings in reverse order, since later passes have fewer nodes.
    labelled = reduce(
        _compose_label_mappings,
        reversed(
            [materialize(nodes.withColumn("label", F.col("node"))), *label_mappings]
        ),
    )
    components = labelled.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labelled, components, "label").select(
        "node", "component", "size"
    )


def _node_rank(endpoint: str, seed: int) -> Column:
    rank = F.lit(0) if seed < ID_ORDERED_PASSES else F.xxhash64(endpoint, F.lit(seed))
    return F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))


def _relabel_edges(
    edges: DataFrame, endpoint: str, label_mapping: DataFrame
) -> DataFrame:
    return (
        skew_join(edges, label_mapping.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("label", endpoint)
    )


def _compose_label_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = lookup_join(earlier, later.toDF("label", "later_label"), "label")
    return materialize(
        joined.select("node", F.coalesce("later_label", "label").alias("label"))
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over a fixed number of iterations.

    Edges have columns `source`, `target` and `share`, and each source's shares sum to 1. Dangling nodes
    distribute their score uniformly over all nodes, so it is carried between iterations as a scalar.
    The edges of high-degree nodes are salted, and the node's score is replicated for each salt.
    """
    edges, edge_count = materialize_with_metric(edges, F.count("*"))
    endpoints = edges.select(
        F.posexplode(F.array("target", "source")).alias("is_source", "node")
    )
    edges_per_salt = max(
        HOT_KEY_TASK_FRACTION * edge_count / get_shuffle_partitions(edges.sparkSession),
        1.0,
    )
    nodes = endpoints.groupBy("node").agg(
        F.ceil(F.sum("is_source") / edges_per_salt).alias("lanes")
    )
    is_dangling = F.col("lanes") == 0
    nodes, (node_count, dangling_count) = materialize_with_metric(
        nodes, F.array(F.count("*"), F.count_if(is_dangling))
    )
    scores = nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    if not node_count:
        return scores.drop("lanes")

    salt = F.pmod(F.xxhash64("target"), F.col("lanes")).alias("lane")
    salted_edges = materialize(
        lookup_join(edges, nodes.toDF("source", "lanes"), "source").select(
            *edges.columns, salt
        )
    )
    dangling_mass = dangling_count / node_count
    for _ in range(iterations):
        all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
        salted_scores = scores.filter(~is_dangling).select(
            F.col("node").alias("source"), "score", all_salts
        )
        contributions = salted_edges.join(salted_scores, ["source", "lane"]).select(
            "target", F.lit(0), F.col("share") * F.col("score")
        )
        score = (1 - damping + damping * dangling_mass) / node_count + damping * F.sum(
            "inflow"
        )
        contributions_by_node = (
            nodes.withColumn("inflow", F.lit(0.0)).union(contributions).groupBy("node")
        )
        scores, dangling_mass = materialize_with_metric(
            contributions_by_node.agg(
                F.max("lanes").alias("lanes"), score.alias("score")
            ),
            F.sum(F.when(is_dangling, F.col("score")).otherwise(0.0)),
        )
    return scores.drop("lanes")
