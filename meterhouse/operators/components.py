"""Connected components using alternating large-star and small-star contractions.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains
converge in a logarithmic number of iterations, and no iteration collects a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    when,
)

from meterhouse.operators.joins import join_lookup
from meterhouse.sources.scratch import RollingCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, its component's minimum node.

    Roots and isolated nodes are omitted from the result.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    checkpoint = RollingCheckpoint(links.filter("node > root"))
    checkpoint.advance(lambda df: df.distinct())
    while not _has_converged(checkpoint.rows):
        checkpoint.advance(_large_star)
        checkpoint.advance(_small_star)
    return checkpoint.rows


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = join_lookup(links, min_neighbours, "root", "left", spread_by="node")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = join_lookup(links, min_neighbours, "node", spread_by="root")
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(
        source_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    node_roles = links.select(
        expr("stack(2, node, true, root, false) AS (node, has_root)")
    )
    is_unresolved = bool_or("has_root") & (count("*") > 1)
    return (
        node_roles.groupBy("node")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
