"""Densify and pivot a sparse contingency table."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import batched, chain, count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

# Every pivoted column appears in the query plan, so very wide results are split into several tables.
COLUMNS_PER_TABLE = 500


def fill_missing_cells(
    df: DataFrame, row_col: str, pivot_col: str, value_col: str
) -> DataFrame:
    """Return every combination of the observed row and column labels, filling missing cells with 0.

    ``df`` is scanned twice, so materialize it first if it is expensive to compute.
    """
    labels = df.agg(collect_set(pivot_col)).scalar()
    by_row = df.groupBy(row_col).agg(
        map_from_entries(collect_list(struct(pivot_col, value_col))).alias("_cells")
    )
    return by_row.select(row_col, "_cells", explode(labels).alias(pivot_col)).select(
        row_col,
        pivot_col,
        coalesce(try_element_at("_cells", col(pivot_col)), lit(0)).alias(value_col),
    )


def column_names(labels: Sequence[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each label to a unique, portable column name.

    Spark column names are case-insensitive, so given 'Drama' and 'drama', the second becomes 'drama_2'.
    Labels that need no sanitizing take priority when names collide.
    """
    used_names = {name.lower() for name in reserved}

    def try_reserve(name: str) -> bool:
        is_available = name.lower() not in used_names
        used_names.add(name.lower())
        return is_available

    base_names = {
        label: re.sub(r"[^0-9A-Za-z_-]", "_", label) or "_" for label in labels
    }
    unchanged = {
        label
        for label, base in base_names.items()
        if base == label and try_reserve(label)
    }

    def reserve_unique_name(base: str) -> str:
        return next(
            filter(
                try_reserve, chain([base], (f"{base}_{suffix}" for suffix in count(2)))
            )
        )

    return {
        label: label if label in unchanged else reserve_unique_name(base)
        for label, base in base_names.items()
    }


def pivot_in_chunks(
    df: DataFrame, row_col: str, pivot_col: str, value_col: str
) -> tuple[list[DataFrame], dict[str, str]]:
    """Pivot on ``pivot_col``, filling missing cells with 0. Return the tables and the label-to-column-name mapping.

    Columns are sorted by label and split across as many tables as needed. Each table has a row for every row label.
    """
    labels = sorted(label for (label,) in df.select(pivot_col).distinct().collect())
    names = column_names(labels, reserved=[row_col])
    chunks = list(batched(labels, COLUMNS_PER_TABLE)) or [()]
    pivoted_dfs = (
        df.groupBy(row_col)
        .pivot(pivot_col, list(chunk))
        .sum(value_col)
        .toDF(row_col, *map(names.get, chunk))
        for chunk in chunks
    )
    return [pivoted_df.fillna(0) for pivoted_df in pivoted_dfs], names
