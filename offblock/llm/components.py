"""Connected components using alternating large-star/small-star steps (Kiveris et al., 2014)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from offblock.workspace import JoinSide, Store

# A core subgraph with up to this many edges is solved in one task, which saves dozens of stages.
MAX_LINKS_PER_TASK = 1_000_000


def _contract_edges(links: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller ones, to its minimum neighbour."""

    def compute_min_labels(edges: DataFrame) -> DataFrame:
        return store(edges.groupBy("node").agg(F.min("label").alias("least")))

    large_star_edges = links.join(
        compute_min_labels(links).toDF("label", "least"), "label", "left"
    ).select("node", coalesce("least", "label").alias("label"))
    source_node = when(col("label") == col("least"), col("node")).otherwise(
        col("label")
    )
    joined = large_star_edges.join(compute_min_labels(large_star_edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("label")
    ).distinct()


def _find_internal_nodes(links: DataFrame) -> DataFrame:
    """Find nodes with a label and another edge. If there are none, every component is a star."""
    endpoints = links.select(posexplode(array("label", "node")).alias("is_node", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("links")
    )
    return node_stats.filter("is_node = 1 AND links > 1").select(
        col("id").alias("node")
    )


def _find_components_locally(links: pa.Table) -> pa.Table:
    """Run union-find in memory, merging each edge's larger root into its smaller until stable."""
    nodes, endpoints = np.unique(
        np.stack([links["node"], links["label"]]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return pa.table({"node": nodes, "label": nodes[parent]}).filter(
        nodes != nodes[parent]
    )


def connected_components(pairs: DataFrame, store: Store) -> DataFrame:
    """Return each ``node`` with its component's minimum ID as ``label``, omitting the minimum node.

    ``pairs`` has two ID columns. Most nodes are leaves with a single edge to a smaller node, and
    inherit its label at the end. The remaining edges form the core subgraph, whose size determines
    whether it is solved in one task. Iterations over a large core use only aggregations and joins,
    so no adjacency list is ever collected in one place, and their number is logarithmic in the
    component size. Aggregates are materialized before joining, since only then can Spark split a
    skewed join key.
    """
    id_cols = pairs.columns
    ordered_pairs = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("label")
    )
    links = store(ordered_pairs.filter("node != label").distinct())
    internal_nodes = JoinSide.of_stored(store(_find_internal_nodes(links)))
    if internal_nodes.is_empty:
        return links
    core_edges = store(links.join(internal_nodes.for_join(), "node", "semi"))
    if core_edges.count() <= MAX_LINKS_PER_TASK:
        core_edges = store(
            core_edges.groupBy().applyInArrow(
                _find_components_locally, core_edges.schema
            )
        )
    else:
        while _find_internal_nodes(core_edges).count():
            core_edges = store(_contract_edges(core_edges, store))
    leaf_edges = links.join(internal_nodes.for_join(), "node", "anti")
    return store(relabel(leaf_edges, "label", core_edges).union(core_edges))


def relabel(df: DataFrame, name: str, components: DataFrame) -> DataFrame:
    """Replace the IDs in column ``name`` with their component labels."""
    labelled = df.join(components.toDF(name, "least"), name, "left")
    return labelled.withColumn(name, coalesce("least", name)).select(df.columns)
