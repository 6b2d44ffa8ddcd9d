"""Graph operators over edge tables. Each step is materialized to truncate lineage and avoid recomputation."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, size, when

from reelmart.operators.baskets import co_occurrence
from reelmart.operators.joins import spread_join
from reelmart.runtime.frames import union_all
from reelmart.runtime.scratch import materialize
from reelmart.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

# Number of edges a task buffers in memory before contracting them.
EDGES_PER_BLOCK = 1_000_000


def resolve_pointer_chains(
    pointers: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Resolve each unique source to its terminal target, i.e. one that is not itself a source.

    Returns ``source_col``, ``target_col`` and ``hops``; the last two are null if the path leads into a cycle.
    Pointer jumping doubles the distance per iteration, so n hops take about log2(n) iterations. While acyclic
    chains remain, each iteration resolves at least one, so an iteration that resolves none leaves only cycles.
    """
    paths = pointers.selectExpr(
        f"{source_col} AS origin",
        f"{target_col} AS reached",
        "1L AS hops",
        "false AS ended",
    )
    resolved: list[DataFrame] = []
    unresolved = paths
    while True:
        next_hops = union_all([unresolved, *resolved]).toDF(
            "reached", "next", "more_hops", "next_ended"
        )
        extended_paths = materialize(
            spread_join(unresolved, next_hops, "reached", "left").selectExpr(
                "origin",
                "coalesce(next, reached) AS reached",
                "hops + coalesce(more_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        resolved.append(extended_paths.filter("ended"))
        unresolved = extended_paths.filter("NOT ended")
        if not extended_paths.selectExpr(
            "bool_or(ended) AND bool_or(NOT ended)"
        ).first()[0]:
            break
    return union_all([*resolved, unresolved]).selectExpr(
        f"origin AS {source_col}",
        f"if(ended, reached, NULL) AS {target_col}",
        "CAST(if(ended, hops, NULL) AS INT) AS hops",
    )


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Replace a block of edges with one edge from each non-root node to the smallest node in its component."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    src, dst = (
        pc.index_in(edges[endpoint], nodes).to_numpy() for endpoint in ("node", "root")
    )
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        # Union-find: link each edge's larger root to its smaller root, then apply path compression.
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    leaves = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(root[leaves])], ["node", "root"]
    )


def spanning_stars(
    edges: Iterable[pa.RecordBatch], block_size: int = EDGES_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Contract a stream of (``node``, ``root``) edges into stars, block by block, preserving connectivity."""
    buffer: list[pa.RecordBatch] = []
    num_edges = 0
    for batch in edges:
        for start in range(0, len(batch), block_size):
            buffer.append(batch.slice(start, block_size))
            num_edges += len(buffer[-1])
            if num_edges >= block_size:
                yield _contract_to_stars(pa.Table.from_batches(buffer))
                buffer, num_edges = [], 0
    if buffer:
        yield _contract_to_stars(pa.Table.from_batches(buffer))


def _merge_within_partitions(edges: DataFrame, block_size: int) -> DataFrame:
    """Contract edges locally within each partition."""
    return materialize(
        edges.mapInArrow(
            lambda batches: spanning_stars(batches, block_size), edges.schema
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return spread_join(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        spread_join(edges, min_neighbours, "node")
        .select("root", "smallest")
        .union(min_neighbours)
        .toDF("node", "root")
    )


def connected_components(
    edges: DataFrame, block_size: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Label each ``node`` with ``root``, the smallest node in its component. Nodes with only self-loops are omitted.

    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which takes a logarithmic number of iterations in practice and never increases the edge count. Once fewer
    than ``block_size`` edges remain, a final merge runs in a single partition.
    """
    edges = _merge_within_partitions(
        edges.toDF("node", "root").filter("node != root"), block_size
    )
    while edges.count() >= block_size:
        endpoints = edges.selectExpr(
            "inline(array(struct(node AS id, 1 AS parents), struct(root AS id, 0 AS parents)))"
        )
        unconverged = (
            endpoints.groupBy("id")
            .agg(expr("sum(parents) > 0 AND count(*) > 1 AS unsettled"))
            .filter("unsettled")
        )
        if unconverged.isEmpty():
            break
        edges = _merge_within_partitions(
            _small_star(materialize(_large_star(edges))).distinct(), block_size
        )
    else:
        edges = _merge_within_partitions(edges.coalesce(1), block_size)
    return edges.union(
        edges.select("root").distinct().selectExpr("root AS node", "root")
    )


def personalized_pagerank(
    df: DataFrame,
    id_col: str,
    basket_col: str,
    seed_item: str,
    iterations: int,
    damping: float,
) -> tuple[DataFrame, DataFrame]:
    """Run personalized PageRank from ``seed_item`` on the bipartite basket-item graph.

    Returns the ``score`` of each basket and each ``item`` after exactly ``iterations`` synchronous updates. A random
    walk alternates between items and baskets, so two steps equal one step on the small item-to-item graph. The
    baskets are therefore scanned only twice: once to build that graph and once to score them.
    """
    pairs = materialize(co_occurrence(df, basket_col, 1 / size(basket_col)))
    reversed_pairs = pairs.filter("item_a != item_b").select(
        "item_b", "item_a", "together"
    )
    edges = pairs.union(reversed_pairs).toDF("item", "to", "weight")
    degrees = edges.groupBy("item").agg(expr("round(sum(weight)) AS degree"))
    transitions = materialize(
        edges.join(degrees, "item").selectExpr(
            "item", "to", "weight / degree AS chance"
        )
    )

    def restart_weight(item_col: str):
        return when(col(item_col) == seed_item, 1.0).otherwise(0.0)

    # Track item scores for the current and previous step; basket scores are derived from the previous step.
    current, previous = (1 - damping, 1.0) if iterations % 2 else (1.0, 0.0)
    scores = degrees.withColumns(
        {
            "score": current * restart_weight("item"),
            "earlier": previous * restart_weight("item"),
        }
    ).drop("degree")
    two_step_updates = [
        (
            damping**2 * F.sum(col(score_col) * col("chance"))
            + (1 - damping) * restart_weight("to")
        ).alias(score_col)
        for score_col in ("score", "earlier")
    ]
    for _ in range(iterations // 2):
        scores = (
            scores.join(transitions, "item")
            .groupBy("to")
            .agg(*two_step_updates)
            .withColumnRenamed("to", "item")
        )
    scores = materialize(
        scores.join(degrees, "item").selectExpr(
            "item", "score", "earlier / degree AS offered"
        )
    )
    contributions = spread_join(
        df.select(id_col, explode(basket_col).alias("item")), scores, "item"
    )
    return contributions.groupBy(id_col).agg(
        (damping * F.sum("offered")).alias("score")
    ), scores.select("item", "score")
