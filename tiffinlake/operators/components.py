"""Connected components by alternating large-star and small-star contraction.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
needs a polylogarithmic number of iterations even for long chains, and the edge count never grows.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tiffinlake.operators.joins import lookup
from tiffinlake.storage.scratch import materialize


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per `node` in either column, with `component`, its smallest connected node.

    A pair with one null endpoint adds the other node without adding an edge.
    """
    endpoints = [
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    ]
    pairs = materialize(pairs.select(*endpoints).distinct()).dropna()
    edges = pairs.where(F.col("high") != F.col("low"))
    while True:
        observation = Observation()
        contracted = _small_star(_large_star(edges))
        edges = materialize(
            contracted.observe(observation, F.count_if("moved").alias("moved"))
        )
        if not observation.get["moved"]:
            break

    nodes = pairs.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    roots = edges.select(F.col("high").alias("node"), "low")
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("low", "node").alias("component")
    )


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup(edges, _min_neighbours(edges, "low"), ["low"]).select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    needs_relink = F.col("low") != F.col("lowest")
    return (
        lookup(edges, _min_neighbours(edges, "high"), ["high"])
        .select(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | needs_relink).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
