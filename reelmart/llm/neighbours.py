"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is hashed to one cell per table. A query probes several cells per table, and the resulting candidates are
reranked by exact inner product. Vectors and probes are shuffled by cell, and skewed cells are split into a grid of
bounded-size blocks. The probe count is tuned automatically: recall is measured against brute-force search on a
sample of the queries, and the count is increased until it reaches the target recall.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from reelmart.llm.arrays import concat_ranges, find_runs
from reelmart.llm.cross_polytope import LSHTables
from reelmart.operators.joins import spread_join
from reelmart.runtime.frames import create_empty_df, union_all
from reelmart.runtime.scratch import materialize

log = logging.getLogger(__name__)

# Target number of vectors per cell. The number of cells per table grows with the index size.
CELL_ROWS = 256
# Approximate maximum number of vectors, and of queries, scored in one block.
BLOCK_ROWS = 1024

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one finite, non-zero ``vector`` per ``id``, keeping the minimum vector for duplicate ids."""
    vectors_df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = vectors_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    matrix = np.zeros((len(rows), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return matrix


def _score_top_k_pairs(
    queries: pa.Table, points: pa.Table | pa.RecordBatch, dimensions: int, k: int
) -> pa.RecordBatch:
    query_ids = queries["id"].to_numpy()
    point_ids = points["id"].to_numpy()
    # Unlike a matrix product, einsum gives a pair exactly the same score regardless of which block it is in.
    scores = np.einsum(
        "qd,pd->qp", _to_matrix(queries, dimensions), _to_matrix(points, dimensions)
    )
    is_candidate = query_ids[:, None] != point_ids
    if len(points) > k:
        is_candidate &= scores >= np.partition(scores, -k - 1, axis=1)[:, [-k - 1]]
    query_idx, point_idx = np.nonzero(is_candidate)
    order = np.lexsort(
        [point_ids[point_idx], -scores[query_idx, point_idx], query_idx]
    )[concat_ranges(0, find_runs(query_idx)[1]) < k]
    query_idx = query_idx[order]
    point_idx = point_idx[order]
    return pa.record_batch(
        {
            "query_id": query_ids[query_idx],
            "vec_id": point_ids[point_idx],
            "score": scores[query_idx, point_idx],
        }
    )


def _top_k_per_query(pairs_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct pairs per query. Spark applies the limit within each task before the shuffle."""
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked_df = pairs_df.select(
        "query_id", dense_rank().over(score_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(col("rank") <= k).distinct()


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), BLOCK_ROWS)
    )


def _assign_cells(df: DataFrame, tables: LSHTables, num_probes: int) -> DataFrame:
    def append_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches):
            cells = tables.cells(_to_matrix(block, tables.dimensions), num_probes)
            offsets = np.arange(len(block) + 1, dtype=np.int32) * cells[0].size
            yield block.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    return materialize(
        df.mapInArrow(
            append_cells, f"{df.schema.toNullable().toDDL()}, cells array<long>"
        )
    )


def _tune_probe_count(
    index_df: DataFrame,
    tables: LSHTables,
    sample: pa.Table,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the probe count at which the sample reaches ``target_recall``, and the measured recall."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _score_top_k_pairs(sample, block, tables.dimensions, k)
            for block in _split_batches(batches)
        )

    # Safe to broadcast and collect: there are at most k rows per sampled query.
    ground_truth_df = _top_k_per_query(
        index_df.drop("cells").mapInArrow(brute_force_search, _PAIRS_SCHEMA), k
    ).selectExpr("query_id", "vec_id AS id")
    true_neighbours = (
        index_df.join(broadcast(materialize(ground_truth_df)), "id")
        .select("query_id", "cells")
        .collect()
    )
    num_probes = 1
    while True:
        cells = tables.cells(_to_matrix(sample, tables.dimensions), num_probes)
        probed_cells = {
            query_id: set(query_cells.ravel().tolist())
            for query_id, query_cells in zip(sample["id"].to_pylist(), cells)
        }
        recall = 1 - sum(
            probed_cells[query_id].isdisjoint(neighbour_cells)
            for query_id, neighbour_cells in true_neighbours
        ) / max(len(true_neighbours), 1)
        if recall >= target_recall or num_probes >= tables.cells_per_table:
            return num_probes, recall
        num_probes = math.ceil(num_probes * 1.25)


def _rerank(
    index_df: DataFrame, queries_df: DataFrame, dimensions: int, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` among the vectors that share at least one of its ``cells``."""
    entries_df = index_df.withColumn("probe", lit(False)).unionByName(
        queries_df.withColumn("probe", lit(True))
    )
    entries_df = entries_df.select(
        explode("cells").alias("cell"), "probe", "id", "vector"
    )
    is_probe = col("probe")
    grid_sizes_df = entries_df.groupBy("cell").agg(
        ceil(count_if(is_probe) / block_rows).alias("high"),
        ceil(count_if(~is_probe) / block_rows).alias("wide"),
    )
    entries_df = spread_join(
        entries_df,
        materialize(grid_sizes_df.filter("high > 1 OR wide > 1")),
        "cell",
        "left",
    )

    # Replicate each query across a grid row and each vector down a column, so every pair is scored once per cell.
    height = greatest("high", lit(1))
    width = greatest("wide", lit(1))
    id_hash = xxhash64("id")
    row_start = pmod(id_hash, height) * width
    column = pmod(id_hash, width)
    block_ids = when(is_probe, sequence(row_start, row_start + width - 1)).otherwise(
        sequence(column, height * width - 1, width)
    )

    def score_block(block: pa.Table) -> pa.Table:
        queries_and_points = block.filter(block["probe"]), block.filter(
            pc.invert(block["probe"])
        )
        return pa.Table.from_batches(
            [_score_top_k_pairs(*queries_and_points, dimensions, k)]
        )

    blocks_df = entries_df.select(
        "cell", explode(block_ids).alias("block"), "probe", "id", "vector"
    )
    return _top_k_per_query(
        blocks_df.groupBy("cell", "block").applyInArrow(score_block, _PAIRS_SCHEMA), k
    )


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The neighbour ``pairs``, the number of probes per table, and the ``recall`` measured on the sampled queries."""

    pairs: DataFrame
    probes: int
    recall: float


def nearest_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int = 20,
    *,
    tables: int = 12,
    target_recall: float = 0.97,
    sampled_queries: int = 200,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> NeighbourSearchResult:
    """Find each query's top ``k`` vectors by inner product (all of them if fewer exist), excluding its own id.

    Each pair has a ``query_id``, a 1-based ``rank``, a ``vec_id`` and the exact double-precision ``score``. Ties go
    to the smaller id. Sampling is only used to tune the probe count, on at most ``sampled_queries`` queries.
    Rows with a null id are dropped, as are vectors that are null, zero or contain a null or non-finite component.
    Rows are deduplicated by id, shorter vectors are zero-padded, and other columns are ignored.
    """
    if min(k, tables, sampled_queries) < 1:
        raise ValueError("k, tables and sampled_queries must be positive")
    queries_df = materialize(
        _select_valid_vectors(queries_df, id_column, vector_column)
    )
    # Only the first k + 1 copies of an identical vector can appear in any result, so drop the rest.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    points_df = _select_valid_vectors(vectors_df, id_column, vector_column).withColumn(
        "copy", duplicate_rank
    )
    points_df = materialize(points_df.filter(col("copy") <= k + 1).drop("copy"))
    num_points = points_df.count()
    sample = (
        queries_df.orderBy(xxhash64(lit(seed), "id")).limit(sampled_queries).toArrow()
    )
    if not num_points or not len(sample):
        return NeighbourSearchResult(
            _top_k_per_query(
                create_empty_df(vectors_df.sparkSession, _PAIRS_SCHEMA), k
            ),
            0,
            1.0,
        )

    dimensions = points_df.union(queries_df).agg(F.max(size("vector"))).first()[0]
    lsh_tables = LSHTables.random(dimensions, tables, num_points / CELL_ROWS, seed)
    index_df = _assign_cells(points_df, lsh_tables, 1)
    num_probes, recall = _tune_probe_count(
        index_df, lsh_tables, sample, k, target_recall
    )
    log.info(
        "probing %d cells in each of %d tables, for a measured recall of %.3f",
        num_probes,
        tables,
        recall,
    )

    # Retry queries that have fewer than k results with more probes, up to probing every cell.
    completed_dfs, current_probes = [], num_probes
    while True:
        pairs_df = materialize(
            _rerank(
                index_df,
                _assign_cells(queries_df, lsh_tables, current_probes),
                dimensions,
                k,
                block_rows,
            )
        )
        completed_ids_df = pairs_df.filter(col("rank") == k).select(
            col("query_id").alias("id")
        )
        if (
            current_probes >= lsh_tables.cells_per_table
            or completed_ids_df.count() == queries_df.count()
        ):
            return NeighbourSearchResult(
                union_all([*completed_dfs, pairs_df]), num_probes, recall
            )
        completed_dfs.append(
            pairs_df.join(completed_ids_df.toDF("query_id"), "query_id", "left_semi")
        )
        queries_df = materialize(queries_df.join(completed_ids_df, "id", "left_anti"))
        current_probes = current_probes * 16
