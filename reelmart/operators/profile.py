"""Column profiling and heavy-hitter detection."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    length,
    lit,
    posexplode,
    when,
)

from reelmart.functions.text import NULL_MARKER
from reelmart.runtime.frames import create_local_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact null and distinct counts, computed in a single scan.

    String columns also get their maximum length and counts of null markers, empty values and padded values.
    Cells are pre-aggregated by value, so a frequent value is shuffled and checked only once.
    """
    string_df = df.select(*(col(name).cast("string") for name in df.columns))
    cells = string_df.select(posexplode(array(*df.columns)).alias("position", "value"))
    value_counts = cells.groupBy("position", "value").count()
    value = col("value")
    common_checks = {"row_count": lit(True), "null_count": value.isNull()}
    string_checks = {
        "marker_count": value == NULL_MARKER,
        "empty_count": value == "",
        "padded_count": value.startswith(" ") | value.endswith(" "),
    }
    metrics = value_counts.groupBy("position").agg(
        *(
            F.sum(when(check, col("count"))).alias(name)
            for name, check in (common_checks | string_checks).items()
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
    )
    column_metadata = create_local_df(
        df.sparkSession,
        [
            (position, name.lower(), dtype == "string")
            for position, (name, dtype) in enumerate(df.dtypes)
        ],
        "position int, column_name string, is_text boolean",
    )
    return column_metadata.join(metrics, "position", "left").selectExpr(
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in (*common_checks, "distinct_count")
        ),
        *(
            f"if(is_text, coalesce({name}, 0), NULL) AS {name}"
            for name in string_checks
        ),
        "if(is_text, max_length, NULL) AS max_length",
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find all values in at least ``min_share`` of the non-null rows, and none below half that threshold.

    Returns the value, its ``estimate`` and the exact ``total``. Each task keeps a frequent-items sketch whose size
    depends only on ``min_share``; its error stays below ``min_share * total / 4``.
    """
    k = ceil(2 / min_share)
    max_items_tracked = ceil(12 / min_share)
    summary = df.filter(col(column).isNotNull()).selectExpr(
        f"approx_top_k({column}, {k}, {max_items_tracked}) AS leaders",
        "count(*) AS total",
    )
    top_values = summary.select(inline("leaders").alias(column, "estimate"), "total")
    return top_values.filter(col("estimate") >= 0.75 * min_share * col("total"))
