"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns new random ranks to the nodes, follows the minimum-rank neighbour for a few hops
from every node, and merges the node into the minimum-rank node on that walk. This removes a constant
fraction of the nodes for any graph topology, so even a long chain takes a logarithmic number of
iterations, each on a smaller table. The result is deterministic.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from reelgate.storage import Folder, materialize

_HOPS = 3


def connected_components(input_edges: DataFrame, scratch: Folder) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its component's ``root`` (minimum node) and ``size``.

    Join inputs are materialised in ``scratch`` first. This truncates the lineage and lets Spark
    broadcast a small table or split the skewed partition of a high-degree node.
    """
    edges = materialize(_normalise_edges(input_edges), scratch / "edges")
    merges = []
    for step in count():
        neighbours = materialize(
            _min_rank_neighbours(edges, seed=step), scratch / f"nearest-{step}"
        )
        merges.append(
            materialize(
                _find_walk_roots(neighbours, seed=step), scratch / f"merges-{step}"
            )
        )
        for endpoint in ("a", "b"):
            edges = (
                edges.join(merges[-1].toDF(endpoint, "target"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("target", endpoint)
            )
        edges = materialize(_normalise_edges(edges), scratch / f"edges-{step}")
        if edges.isEmpty():
            break

    labels = merges[0]
    for mapping in merges[1:]:
        joined = labels.join(mapping.toDF("target", "further"), "target", "left")
        labels = joined.select("node", coalesce("further", "target").alias("target"))
    labels = materialize(labels, scratch / "labels")
    components = labels.groupBy("target").agg(
        F.min("node").alias("root"), F.count("*").alias("size")
    )
    return labels.join(materialize(components, scratch / "components"), "target").drop(
        "target"
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) as a", "greatest(a, b) as b")
        .distinct()
    )


def _node_rank(node_col: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("node")
    )


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) as (node, neighbour)")
    return symmetric_edges.groupBy("node").agg(
        F.min(_node_rank("neighbour", seed))["node"].alias("neighbour")
    )


def _find_walk_roots(neighbours: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-rank node on its walk.

    Rank never increases over two hops, so the minimum is one of the last two nodes.
    """
    walks = neighbours.toDF("node", "last")
    for _ in range(_HOPS - 1):
        walks = walks.selectExpr("node", "last as previous").join(
            neighbours.toDF("previous", "last"), "previous"
        )
    return walks.select(
        "node",
        least(_node_rank("previous", seed), _node_rank("last", seed))["node"].alias(
            "target"
        ),
    )
