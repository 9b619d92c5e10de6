"""Compute connected components by alternating large-star and small-star operations.

No single task has to collect all of a node's edges.

See Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rowtide.llm.joins import skew_join
from rowtide.runtime.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``input_edges`` (a, b) with its minimum reachable node as ``component``.

    Each iteration reconnects some of a node's neighbours to the minimum node in its neighbourhood.
    Iterations preserve the components, never increase the edge count, and converge when every
    component is a star.
    """
    edges = input_edges.where("a != b").selectExpr(
        "least(a, b) AS low", "greatest(a, b) AS high"
    )
    for star_operation in cycle((_large_star, _small_star)):
        edges = materialize(edges.distinct())
        observation = Observation()
        nodes = materialize(
            edges.selectExpr(
                "inline(array(struct(low AS node, low), struct(high AS node, low)))"
            )
            .groupBy("node")
            .agg(F.min("low").alias("least"), count("*").alias("degree"))
            .observe(
                observation, expr("count_if(least < node AND degree > 1) AS unsettled")
            )
        )
        if not observation.get["unsettled"]:
            return nodes.selectExpr("node", "least AS component")
        edges = star_operation(edges, nodes)


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    joined = skew_join(edges.withColumnRenamed("low", "node"), nodes, "node", "degree")
    return joined.selectExpr("least AS low", "high")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join(edges.withColumnRenamed("high", "node"), nodes, "node", "degree")
    return joined.selectExpr("least AS low", "if(low = least, node, low) AS high")
