"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Before each iteration, every task contracts its bounded partition of the edges into stars (Park et
al., 2016), which eliminates most of the iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tablewright.llm.frames import Store

EDGES_PER_TASK = 1_000_000


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.vstack(
        [np.zeros((0, 2), np.int64), *(np.column_stack(b.columns) for b in batches)]
    )
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = roots != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf with one root or has only incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, points)")
    node_flags = endpoints.groupBy("id").agg(
        expr("max(points) = 1 AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0


def connected_components(links: DataFrame, store: Store) -> DataFrame:
    """Return ``node, root`` for every non-root node in the materialized ``left, right`` links.

    A component's root is its smallest node. The edge count never grows, and the number of
    iterations is logarithmic in the node count. Neighbour lists are never collected: the minimum
    neighbour is partially aggregated before the shuffle.
    """

    def contract_partitions(edges: DataFrame) -> DataFrame:
        partitioned = edges.repartition(edges.count() // EDGES_PER_TASK + 1)
        return store(
            partitioned.mapInArrow(_find_local_components, "node BIGINT, root BIGINT")
        )

    def find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
        return store(
            edges.groupBy(col("node").alias(key_col)).agg(F.min("root").alias("least"))
        )

    edges = links.select("left", "right")
    while not _is_forest_of_stars(edges := contract_partitions(edges)):
        large_star = edges.join(find_min_neighbours(edges, "root"), "root", "left")
        large_star = store(
            large_star.selectExpr("node", "coalesce(least, root) AS root")
        )
        small_star = large_star.join(find_min_neighbours(large_star, "node"), "node")
        edges = store(
            small_star.selectExpr(
                "if(root = least, node, root) AS node", "least"
            ).distinct()
        )
    return edges
