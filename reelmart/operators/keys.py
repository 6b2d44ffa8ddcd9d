"""Surrogate key generation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from reelmart.runtime.frames import is_broadcastable
from reelmart.runtime.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_unique_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add unique but non-consecutive ids from ``start``, without a shuffle.

    Apply this immediately before a write, and read the ids back from the written table: each task's output is
    committed once, whereas a recomputed DataFrame may assign different ids.
    """
    return df.withColumn(id_col, monotonically_increasing_id() + start)


def with_consecutive_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], start: int = 1
) -> DataFrame:
    """Add consecutive ids from ``start``, ascending by ``order_by`` with nulls first.

    Unless the input is small enough to broadcast, it is range-sorted in parallel and materialized once, and each
    partition's ids are offset by the number of preceding rows. Ties are broken by input partition id, so a large
    group of duplicates can span many tasks.
    """
    if is_broadcastable(df):
        sorted_df = df.coalesce(1).sortWithinPartitions(*order_by)
        return with_unique_ids(sorted_df, id_col, start).select(id_col, *df.columns)

    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(*df.columns, monotonically_increasing_id().alias("_position"))
    )
    partition_id = shiftright("_position", _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=start,
    )
    # Encode the offsets as JSON so the plan has a single literal regardless of partition count.
    offset = get(
        from_json(lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return sorted_df.select(
        (offset + col("_position") % 2**_POSITION_BITS).alias(id_col), *df.columns
    )
