"""Running aggregates over groups of any size.

A plain window sorts a whole group in one task, which is fine except for hot keys. Their rows are range-partitioned
into evenly sized slices: one window runs within each slice, and a second window over per-slice summaries
supplies the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from reelmart.operators.skew import hot_keys, key_hash
from reelmart.runtime.frames import shuffle_partitions
from reelmart.runtime.scratch import materialize
from reelmart.runtime.session import setting

# Groups with fewer rows than this are not worth the slicing overhead, whatever their share of the table.
MIN_SLICED_ROWS = 10_000
# Spark collects a sample to find range boundaries. A small one is enough, as slices sharing a task balance out.
SAMPLES_PER_SLICE = 8


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows strictly before the current row or, if ``backwards``, strictly after it.

    ``combine`` merges two partial aggregates, and ``empty`` is the result for an empty window frame.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False
    empty: int | None = None

    def over(
        self, value: Column, partition_cols: Sequence[str], order_col: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            desc(order_col) if self.backwards else order_col
        )
        running_value = self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(running_value, lit(self.empty))


def sum_before(value: Column) -> RunningAggregate:
    """Define a running sum over preceding rows, defaulting to 0."""
    return RunningAggregate(value, F.sum, add, empty=0)


def max_before(value: Column) -> RunningAggregate:
    """Define the non-null maximum over preceding rows: the latest value, for a struct led by the order column."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> RunningAggregate:
    """Define the non-null minimum over following rows: the next value, for a struct led by the order column."""
    return RunningAggregate(value, F.min, least, backwards=True)


def _with_sliced_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    num_slices: int,
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to ensure both sides of the join see the same ones.
    with setting(
        rows.sparkSession,
        "spark.sql.execution.rangeExchange.sampleSizePerPartition",
        str(SAMPLES_PER_SLICE),
    ):
        sliced = materialize(
            rows.repartitionByRange(num_slices, *keys, order_col).withColumn(
                "_slice", spark_partition_id()
            )
        )
    slice_keys = [*keys, "_slice"]
    summaries = sliced.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    carry_in = struct(
        *(
            agg.over(col(name), keys, "_slice").alias(name)
            for name, agg in columns.items()
        )
    )
    totals = [
        agg.combine(
            agg.over(agg.value, slice_keys, order_col), col("_beyond")[name]
        ).alias(name)
        for name, agg in columns.items()
    ]
    return sliced.join(
        summaries.select(*slice_keys, carry_in.alias("_beyond")), slice_keys
    ).select(*rows.columns, *totals)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    min_sliced_rows: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per group. ``keys`` must be non-null and ``order_col`` unique within each group."""
    rows = materialize(rows)
    window_exprs = {
        name: agg.over(agg.value, keys, order_col) for name, agg in columns.items()
    }
    slices_by_key = hot_keys(
        rows,
        keys,
        shuffle_partitions(rows.sparkSession),
        min_sliced_rows or MIN_SLICED_ROWS,
    )
    if not slices_by_key:
        return rows.withColumns(window_exprs)
    is_hot = key_hash(keys).isin(*slices_by_key)
    hot_df = _with_sliced_aggregates(
        rows.filter(is_hot), keys, order_col, sum(slices_by_key.values()), columns
    )
    return rows.filter(~is_hot).withColumns(window_exprs).unionByName(hot_df)
