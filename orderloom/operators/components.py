"""Find connected components in graphs of any diameter.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a component's
size rather than with its diameter, and no step increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import HotKeys, join_skewed
from orderloom.storage.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` must have two non-null columns of the same type. Edges are undirected.
    """
    endpoints = [F.col(name) for name in edges_df.columns]
    edges = edges_df.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges):
        hot_keys = HotKeys.of(_edge_endpoints(edges), ["end"])
        edges = materialize(
            _small_star(_large_star(edges, hot_keys), hot_keys), "links"
        )
    return edges


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_skewed(edges, min_neighbours, ["root"], "left", hot_keys)
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    return (
        join_skewed(edges, _find_min_neighbours(edges), ["node"], hot=hot_keys)
        .select(
            F.explode(F.array("node", "root")).alias("node"),
            F.col("smallest").alias("root"),
        )
        .filter("node != root")
        .distinct()
    )


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint, with ``points`` 1 for the source and 0 for the target."""
    return edges.select(F.posexplode(F.array("root", "node")).alias("points", "end"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    is_inner = (F.max("points") == 1) & (F.count("*") > 1)
    return (
        _edge_endpoints(edges)
        .groupBy("end")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
