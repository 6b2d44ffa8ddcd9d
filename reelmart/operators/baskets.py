"""Co-occurrence counts and frequent itemsets for baskets (arrays of distinct non-null strings).

A basket of n items has n*(n-1)/2 pairs. Instead of exploding them, each task counts a whole batch of
baskets with one matrix product, and Spark sums the non-zero partial counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import batched
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from reelmart.runtime.frames import create_empty_df, union_all
from reelmart.runtime.scratch import materialize
from reelmart.runtime.tasks import register_module_by_value

register_module_by_value(__name__)

# Maximum number of cells in a basket-by-item matrix. Tasks halve their batches until they fit.
MAX_CELLS = 2**23
# Maximum number of frequent itemsets per broadcast. Any more require extra passes over the baskets.
SETS_PER_PASS = 200_000


def incidence_matrix(baskets: pa.Array, items: pa.Array) -> np.ndarray:
    """Build a boolean basket-by-item matrix marking which ``items`` each basket contains."""
    columns = pc.index_in(baskets.flatten(), items).fill_null(-1).to_numpy()
    rows = np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    matrix = np.zeros((len(baskets), len(items)), dtype=bool)
    matrix[rows[columns >= 0], columns[columns >= 0]] = True
    return matrix


def _iter_dense_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield blocks small enough for a dense matrix, each with its sorted items. Baskets must be the first column."""
    items = pc.unique(batch.column(0).flatten()).sort()
    if len(batch) > 1 and len(items) * max(len(batch), len(items)) > MAX_CELLS:
        yield from _iter_dense_blocks(batch.slice(0, len(batch) // 2))
        yield from _iter_dense_blocks(batch.slice(len(batch) // 2))
    else:
        yield batch, items


def co_occurrence(
    rows: DataFrame, basket_col: str, weight: Column | None = None
) -> DataFrame:
    """Count the baskets (or sum their ``weight``) containing each pair ``item_a`` <= ``item_b``, as ``together``.

    Rows where both items are equal give the total for that item.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, items in _iter_dense_blocks(batch):
                incidence = incidence_matrix(block.column(0), items).astype(np.float64)
                counts = np.triu((incidence.T * block.column(1).to_numpy()) @ incidence)
                a, b = np.nonzero(counts)
                yield pa.record_batch(
                    [items.take(a), items.take(b), counts[a, b]],
                    ["item_a", "item_b", "together"],
                )

    weighted = rows.select(
        basket_col, (lit(1) if weight is None else weight).cast("double")
    )
    partial_counts = weighted.mapInArrow(
        count_pairs, "item_a string, item_b string, together double"
    )
    total = F.sum(col("together").cast("bigint" if weight is None else "double"))
    return partial_counts.groupBy("item_a", "item_b").agg(total.alias("together"))


def _count_extensions(
    baskets: pa.Array, items: pa.Array, prefixes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the baskets in a block containing each prefix (a row of item indices) plus one later item."""
    incidence = np.ascontiguousarray(incidence_matrix(baskets, items).T)
    chunk_size = max(MAX_CELLS // max(incidence.shape), 1)
    for start in range(0, len(prefixes), chunk_size):
        chunk = prefixes[start : start + chunk_size]
        has_prefix = incidence[chunk].all(axis=1)
        counts = has_prefix.astype(np.float32) @ incidence.T.astype(np.float32)
        is_after_prefix = np.arange(len(items)) > chunk[:, -1:]
        prefix_idx, item_idx = np.nonzero(counts * is_after_prefix)
        candidates = np.column_stack([chunk[prefix_idx], item_idx])
        offsets = np.arange(len(candidates) + 1) * candidates.shape[1]
        itemsets = pa.ListArray.from_arrays(offsets, items.take(candidates.ravel()))
        yield pa.record_batch(
            [itemsets, counts[prefix_idx, item_idx].astype(np.int64)],
            ["items", "baskets"],
        )


def _extend_itemsets(
    baskets: DataFrame, itemsets: Sequence[Sequence[str]], items: Sequence[str]
) -> DataFrame:
    """Count the baskets containing each of the equal-sized ``itemsets`` plus one later item. All inputs are sorted."""
    item_to_index = {item: index for index, item in enumerate(items)}
    prefixes = np.array(
        [[item_to_index[item] for item in itemset] for itemset in itemsets],
        dtype=np.int32,
    )
    broadcast_args = baskets.sparkSession.sparkContext.broadcast(
        (pa.array(items), prefixes)
    )
    # This block size also keeps counts exact in float32.
    block_size = max(MAX_CELLS // len(items), 1)

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                yield from _count_extensions(
                    batch.column(0).slice(start, block_size), *broadcast_args.value
                )

    partial_counts = baskets.mapInArrow(
        count_candidates, "items array<string>, baskets bigint"
    )
    return partial_counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))


def find_frequent_itemsets(
    rows: DataFrame, basket_col: str, min_support: Fraction, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` items that meet ``min_support``, using a level-wise (Apriori-style) search.

    Returns the sorted ``items``, the number of ``baskets`` and their fraction of the total, ``support``. FP-growth
    has no itemset size limit, so it would enumerate every subset of a large, frequent basket.
    """
    baskets = materialize(rows.select(col(basket_col).alias("items")))
    num_baskets = baskets.count()
    is_frequent = col("baskets") >= ceil(min_support * num_baskets)
    item_counts = (
        baskets.selectExpr("explode(items) AS item")
        .groupBy("item")
        .agg(expr("count(*) AS baskets"))
    )
    # Safe to collect: at most (mean basket size / min_support) items are frequent, regardless of basket count.
    items = sorted(row.item for row in item_counts.filter(is_frequent).collect())
    prefixes = ([item] for item in items)
    results = [
        create_empty_df(rows.sparkSession, "items array<string>, baskets bigint")
    ]
    for size in range(2, max_size + 1):
        eligible_baskets = baskets.filter(F.size("items") >= size)
        level_results = [
            materialize(
                _extend_itemsets(eligible_baskets, itemsets, items).filter(is_frequent)
            )
            for itemsets in batched(prefixes, SETS_PER_PASS)
        ]
        results += level_results
        prefixes = (
            row["items"] for df in level_results for row in df.toLocalIterator()
        )
    return union_all(results).withColumn(
        "support", try_divide("baskets", lit(num_baskets))
    )
