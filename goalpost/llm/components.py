"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalpost.operators.joins import balanced_join
from goalpost.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to its ``component_id``.

    A component is identified by its smallest node id, and that node gets no row of its own. Each
    iteration is materialized, so losing an executor costs only one iteration. Adjacency lists are
    never collected in one place.
    """
    pairs = pairs.toDF("one", "other").filter("one != other")
    edges = pairs.selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    while True:
        edges = materialize(edges.distinct())
        endpoints = F.expr("inline(array((high AS id, 1 AS up), (low AS id, 0 AS up)))")
        degrees = (
            edges.select(endpoints)
            .groupBy("id")
            .agg(F.max("up").alias("up"), F.count("*"))
        )
        # The graph has converged to stars once every node with a smaller neighbor has degree 1.
        if degrees.toDF("id", "up", "degree").filter("up = 1 AND degree > 1").isEmpty():
            return edges.toDF("doc_id", "component_id")
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    joined = balanced_join(
        edges, min_neighbors, ["low"], "left", null_safe=False, right_is_unique=True
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = balanced_join(
        edges, min_neighbors, ["high"], null_safe=False, right_is_unique=True
    )
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
