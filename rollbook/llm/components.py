"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n nodes converges in about log2(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.joins import with_group_aggregates
from rollbook.runtime import materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has a neighbour, with the ``root`` of its component.

    ``edges`` has two columns of numeric node ids. The root is the smallest id in the component.
    """
    directed_edges = edges.select(
        F.greatest(*edges.columns), F.least(*edges.columns)
    ).toDF("node", "root")
    current_edges = materialize_as_parquet(
        directed_edges.filter("node != root").distinct(), "links"
    )
    while not _is_forest_of_stars(current_edges):
        current_edges = materialize_as_parquet(
            _small_star(materialize_as_parquet(_large_star(current_edges), "links")),
            "links",
        )
    return current_edges.union(current_edges.select("root", "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF(
        "centre", "neighbour"
    )
    return (
        with_group_aggregates(
            symmetric_edges,
            ["centre"],
            "neighbour",
            F.min("neighbour").alias("smallest"),
        )
        .filter("neighbour > centre")
        .select(
            F.col("neighbour").alias("node"),
            F.least("centre", "smallest").alias("root"),
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return (
        with_group_aggregates(edges, ["node"], "root", F.min("root").alias("smallest"))
        .selectExpr("if(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    by_endpoint = edges.unpivot([], ["node", "root"], "role", "end").groupBy("end")
    degrees = by_endpoint.agg(
        F.count("*").alias("links"), F.expr("any(role = 'node')").alias("points")
    )
    return degrees.filter("points AND links > 1").count() == 0
