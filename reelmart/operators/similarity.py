"""Approximate nearest-neighbor search over sets, using Jaccard similarity.

Sorting sets by a MinHash signature tends to put similar ones close together. Each of several such
orderings is split into fixed-size blocks, and an exact nearest-neighbor search runs within each block.
Unlike hash buckets, blocks cannot be skewed, and each block emits one row per set rather than per pair.
Orderings are added until the target recall is reached, measured against an exact search for a few probe sets.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    expr,
    lit,
    when,
    xxhash64,
)

from reelmart.operators.baskets import incidence_matrix
from reelmart.operators.joins import spread_join
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize
from reelmart.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "id string, partner string, similarity double"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Among probes whose exact best similarity is at least ``floor``, a fraction ``recall``
    must reach ``closeness`` times that similarity before the search stops.
    """

    floor: float = 0.5
    closeness: float = 0.8
    recall: float = 0.97
    probes: int = 512
    block_size: int = 512
    orderings_per_pass: int = 6


def _find_nearest_neighbors(
    queries: pa.RecordBatch, candidates: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each query's most similar candidate, excluding itself. Queries with no overlap are omitted."""
    items = pc.unique(queries["members"].flatten())
    left, right = (
        incidence_matrix(batch["members"], items).astype(np.float32)
        for batch in (queries, candidates)
    )
    query_sizes, candidate_sizes = (
        batch["members"].value_lengths().to_numpy() for batch in (queries, candidates)
    )
    intersection = left @ right.T
    union = np.add.outer(query_sizes, candidate_sizes, dtype=np.float32) - intersection
    intersection[intersection == union] = (
        0  # The sets are distinct, so an identical set is a self-match.
    )
    # The counts are exact in single precision; only each best match's ratio needs double precision.
    query_idx = np.arange(len(queries))
    best_idx = (intersection / union).argmax(axis=1)
    similarity = (
        intersection[query_idx, best_idx].astype(np.float64)
        / union[query_idx, best_idx]
    )
    matches = pa.record_batch(
        {
            "id": queries["id"],
            "partner": candidates["id"].take(best_idx),
            "similarity": similarity,
        }
    )
    return matches.filter(similarity > 0)


def _match_blocks(
    sets: DataFrame, block_size: int, probes: pa.RecordBatch | None = None
) -> DataFrame:
    """Find nearest neighbors in each block of consecutive sets, for its own sets or for ``probes`` if given."""

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                block = batch.slice(start, block_size)
                yield _find_nearest_neighbors(
                    block if probes is None else probes, block
                )

    return sets.mapInArrow(match_partition, _MATCH_SCHEMA)


def _sort_by_minhash(sets: DataFrame, seeds: range) -> DataFrame:
    signature = expr("sort_array(transform(members, item -> xxhash64(seed, item)))")
    replicated = sets.withColumn("seed", explode(lit(list(seeds))))
    return replicated.orderBy("seed", signature).select("id", "members")


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best = matches.groupBy("id").agg(expr("max(struct(similarity, partner)) AS best"))
    return best.select("id", "best.partner", "best.similarity")


def _search_neighbors(sets: DataFrame, config: SearchConfig) -> DataFrame:
    """Return the approximate nearest neighbor of each of the distinct sets (``id``, ``members``)."""
    spark = sets.sparkSession

    def run_search_pass(pass_no: int, previous_matches: DataFrame | None) -> DataFrame:
        seeds = range(
            pass_no * config.orderings_per_pass,
            (pass_no + 1) * config.orderings_per_pass,
        )
        matches = _match_blocks(_sort_by_minhash(sets, seeds), config.block_size)
        return materialize(
            _select_best_matches(
                matches if previous_matches is None else matches.union(previous_matches)
            )
        )

    def compute_ground_truth() -> dict[str, float]:
        probes = (
            sets.orderBy(xxhash64("id")).limit(config.probes).toArrow().combine_chunks()
        )
        if not probes.num_rows:
            return {}
        exact_neighbors = _select_best_matches(
            _match_blocks(sets, config.block_size, probes.to_batches()[0])
        )
        return {
            row.id: row.similarity
            for row in exact_neighbors.collect()
            if row.similarity >= config.floor
        }

    neighbors, ground_truth = run_in_parallel(
        spark, [lambda: run_search_pass(0, None), compute_ground_truth]
    )
    for pass_no in count(1):
        probe_rows = neighbors.filter(
            array_contains(lit(list(ground_truth)).cast("array<string>"), col("id"))
        ).collect()
        hits = sum(
            row.similarity >= config.closeness * ground_truth[row.id]
            for row in probe_rows
        )
        log.info(
            "after pass %d, %d of %d probes have a partner that is close enough",
            pass_no,
            hits,
            len(ground_truth),
        )
        if hits >= config.recall * len(ground_truth):
            return neighbors
        neighbors = run_search_pass(pass_no, neighbors)


def find_nearest_sets(
    df: DataFrame, id_col: str, members_col: str, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add each row's approximate nearest neighbor (``partner``) and their exact Jaccard ``similarity``.

    ``id_col`` holds unique strings and ``members_col`` sorted arrays of distinct strings. Rows with identical sets
    match each other and are deduplicated for the search. Both new columns are null if no overlapping set was found.
    """
    grouped = df.groupBy(col(members_col).alias("members"))
    sets = materialize(
        grouped.agg(F.min(id_col).alias("id"), F.max(id_col).alias("last_id"))
    )
    matched = materialize(
        sets.join(_search_neighbors(sets.select("id", "members"), config), "id", "left")
    )
    joined = spread_join(
        df, matched.withColumnRenamed("members", members_col), members_col
    )
    has_duplicate = col("id") != col("last_id")
    duplicate_id = when(col(id_col) == col("id"), col("last_id")).otherwise(col("id"))
    return joined.select(
        *df.columns,
        when(has_duplicate, duplicate_id).otherwise(col("partner")).alias("partner"),
        when(has_duplicate, 1.0).otherwise(col("similarity")).alias("similarity"),
    )
