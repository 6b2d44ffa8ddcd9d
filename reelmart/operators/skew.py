"""Skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, lit, xxhash64

# Fraction of rows sampled to detect hot keys. Sampling affects only partitioning, never results.
SAMPLE_FRACTION = 0.01
# Salt buckets are assigned to tasks at random, so the load balances only if each task gets several.
SALT_BUCKETS_PER_TASK = 8


def key_hash(keys: Iterable[str | Column]) -> Column:
    """Hash the key columns. With no keys, all rows get the same hash."""
    return xxhash64(lit(0), *keys)


def _compute_salt_buckets(
    counts: DataFrame, tasks: int, min_count: float
) -> dict[int, int]:
    row_count = col("count")
    rows_per_task = counts.agg(F.sum(row_count)).scalar() / tasks
    hot_df = counts.filter((row_count > rows_per_task / 2) & (row_count > min_count))
    return dict(
        hot_df.select(
            "key_hash", ceil(SALT_BUCKETS_PER_TASK * row_count / rows_per_task)
        ).collect()
    )


def hot_keys(
    rows: DataFrame, keys: Sequence[str], tasks: int, min_rows: int = 100
) -> dict[int, int]:
    """Find keys whose estimated row count exceeds both ``min_rows`` and half the average rows per task.

    Maps each hot key's ``key_hash`` to its number of salt buckets. Fewer than
    ``2 * tasks`` keys can be that large, which bounds the size of the result.
    """
    sample = rows.select(key_hash(keys).alias("key_hash")).sample(
        SAMPLE_FRACTION, seed=0
    )
    return _compute_salt_buckets(
        sample.groupBy("key_hash").count(), tasks, min_rows * SAMPLE_FRACTION
    )


def hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], tasks: int, min_rows: int = 100
) -> dict[int, int]:
    """Like ``hot_keys``, but using a precomputed ``count`` for each key."""
    return _compute_salt_buckets(
        counts.select(key_hash(keys).alias("key_hash"), "count"), tasks, min_rows
    )
