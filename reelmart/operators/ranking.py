"""Top-k rows, ranks and exact medians, computed without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from reelmart.operators.joins import spread_join
from reelmart.operators.running import sum_before, with_running_aggregates
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1 in ``rank_col``.

    Spark limits each input partition to ``k`` rows per group before the shuffle, as long as ``k`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def cumulative_histogram(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Build a cumulative histogram of a non-null numeric column, weighting each row by ``count_col``.

    Returns one row per group and value: ``ties`` counts occurrences of that value and ``below`` of smaller values.
    """
    histogram = counts.groupBy(*keys, value_col).agg(F.sum(count_col).alias("ties"))
    return with_running_aggregates(
        histogram, keys, value_col, below=sum_before(col("ties"))
    )


def exact_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute each group's ``median``: its middle value, or the mean of the middle two."""
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("total"))
    return (
        cumulative_histogram(counts, keys, value_col, count_col)
        .join(totals, list(keys))
        .filter("2 * below <= total AND 2 * (below + ties) >= total")
        .groupBy(*keys)
        .agg(avg(value_col).alias("median"))
    )


def rank_correlations(df: DataFrame, x: str, other_cols: Sequence[str]) -> DataFrame:
    """Return one row with the count (``rows``) and Spearman's correlation of ``x`` with each of ``other_cols``.

    Values must be non-null, and ties get their average rank. Rows are pre-aggregated to counts per distinct
    combination, and ranks come from each column's histogram. A correlation is null if either column is constant.
    """
    columns = [x, *other_cols]
    counts = materialize(df.groupBy(*columns).agg(expr("count(*) AS weight")))
    total = counts.agg(F.sum("weight")).first()[0] or 0

    def get_centred_ranks(column: str) -> DataFrame:
        histogram = cumulative_histogram(counts, [], column, "weight")
        return materialize(
            histogram.selectExpr(
                column, f"double(2 * below + ties - {total}) AS rank_{column}"
            )
        )

    ranked = counts
    for column, ranks in zip(
        columns,
        run_in_parallel(
            df.sparkSession, [partial(get_centred_ranks, c) for c in columns]
        ),
    ):
        ranked = spread_join(ranked, ranks, column)

    def moment_sql(a: str, b: str) -> str:
        return f"sum(weight * rank_{a} * rank_{b})"

    return ranked.selectExpr(
        "coalesce(sum(weight), 0) AS rows",
        *(
            f"try_divide({moment_sql(x, y)}, sqrt({moment_sql(x, x)} * {moment_sql(y, y)})) AS {y}"
            for y in other_cols
        ),
    )
