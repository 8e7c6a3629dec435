"""Connected components: in-memory union-find and a distributed DataFrame implementation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from tickloom.llm.staging import materialize


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. On entry and exit, ``roots`` maps each node to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewrite ``edges`` until every node points directly to the smallest node in its component.

    Each iteration links a node to its smallest neighbour, shortcuts to that neighbour's parent, and moves its
    other edges to the parents of their endpoints (Liu and Tarjan, 2019). Path lengths halve in each iteration.
    """
    node, other = col("node"), col("other")
    edges = edges.select(
        greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    edges = edges.where(node != other)
    while True:
        # Materializing this side of the join lets Spark split the skewed partition of a high-degree node.
        parents = materialize(edges.groupBy("node").agg(F.min("other").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("other", "beyond"), "other", "left"
        )
        new_src = when(other == col("parent"), node).otherwise(col("parent"))
        new_dst = coalesce("beyond", other)
        updated_edges = materialize(
            joined.where(new_src != new_dst)
            .groupBy(
                greatest(new_src, new_dst).alias("node"),
                least(new_src, new_dst).alias("other"),
            )
            .agg(bool_or((new_src != node) | (new_dst != other)).alias("moved"))
        )
        edges = updated_edges.drop("moved")
        if updated_edges.where("moved").isEmpty():
            return edges


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes`` (node, first_id, ...): the smallest ``first_id`` in the node's component.

    ``edges`` (node, other) is read several times, so it should be materialized. The added ``root`` column
    holds the smallest node in the component.
    """
    roots = _contract_to_stars(edges).withColumnRenamed("other", "root")
    with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    return with_roots.join(
        materialize(
            with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
        ),
        "root",
    )
