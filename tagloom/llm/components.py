"""Connected components of an edge list, computed by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.sources.storage import materialize


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the node of lowest seeded hash among itself and its neighbours."""

    def hash_node(node):
        return F.xxhash64(F.lit(seed), node)

    label = F.when(hash_node("left") < hash_node("right"), F.col("left")).otherwise(
        F.col("right")
    )
    endpoints = edges.select(
        F.explode(F.array("left", "right")).alias("node"), label.alias("name")
    )
    return endpoints.groupBy("node").agg(
        F.min_by("name", hash_node("name")).alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    joined = edges.join(labels.toDF("left", "a"), "left").join(
        labels.toDF("right", "b"), "right"
    )
    endpoints = F.least("a", "b").alias("left"), F.greatest("a", "b").alias("right")
    return joined.filter("a != b").select(*endpoints).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint of the edges (``left``, ``right``).

    A component is labelled with one of its nodes. Each iteration merges neighbours and keeps only
    the edges between the merged nodes, so even a path graph takes a logarithmic number of
    progressively smaller iterations. Only min aggregations and joins of materialized tables are
    used: no task collects a node's adjacency list, and Spark can split skewed joins on hub nodes.
    """
    edges = materialize(edges, "links")
    label_maps = []
    while not edges.isEmpty():
        # Use each seed for two iterations, which a star graph needs to contract to a single node.
        label_maps.append(
            materialize(_merge_neighbours(edges, len(label_maps) // 2), "merged")
        )
        edges = materialize(_contract_edges(edges, label_maps[-1]), "links")
    components = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for labels in reversed(label_maps):
        final_labels = components.toDF("component", "final")
        components = labels.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components
