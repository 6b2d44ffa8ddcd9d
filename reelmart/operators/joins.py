"""Skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.operators.skew import hot_keys_from_counts, hot_keys, key_hash
from reelmart.runtime.frames import (
    estimated_bytes,
    is_broadcastable,
    shuffle_partitions,
)

# Maximum number of keys pushed down individually. Above this, a min/max range is pushed down instead.
MAX_IN_LIST_KEYS = 32
# Maximum lookup size per task for a shuffle hash join, roughly the broadcast threshold.
HASHED_BYTES = 2**23


def data_skipping_predicate(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching at least the keys in ``keys_df``, so scans can skip files sorted by ``keys``."""
    key_rows = keys_df.select(*keys).distinct().take(MAX_IN_LIST_KEYS + 1)
    if len(key_rows) <= MAX_IN_LIST_KEYS:
        # Parquet pushdown widens a long IN list to a range, but evaluates ORed equalities individually.
        equalities = (
            [col(key) == value for value in {row[key] for row in key_rows}]
            for key in keys
        )
        predicates = [reduce(or_, terms, lit(False)) for terms in equalities]
    else:
        bounds = keys_df.select([array(F.min(key), F.max(key)) for key in keys]).first()
        predicates = [col(key).between(*min_max) for key, min_max in zip(keys, bounds)]
    return reduce(and_, predicates)


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to the keys in ``keys_df`` if they are broadcastable; otherwise return it unchanged.

    Spark cannot broadcast the preserved side of an outer, semi or anti join, and does not push join keys down to
    the scan. Without this filter, joining a small batch would scan and shuffle the entire table.
    """
    keys_df = keys_df.select(*keys)
    if is_broadcastable(table) or not is_broadcastable(keys_df):
        return table
    return (
        table.filter(data_skipping_predicate(keys_df, keys))
        .join(broadcast(keys_df), list(keys), "left_semi")
        .select(*table.columns)
    )


def _salt_join_keys(
    rows: DataFrame, lookup: DataFrame, keys: list[str], salt_counts: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides: assign one salt per row of ``rows`` and replicate ``lookup`` rows for each salt."""
    values = ", ".join(
        f"({key:d}L, {num_salts:d}L)" for key, num_salts in salt_counts.items()
    )
    salt_counts_df = broadcast(
        rows.sparkSession.sql(f"VALUES {values} AS plan(_key_hash, _pieces)")
    )
    join_key_hash = key_hash(
        col(key).try_cast(rows.schema[key].dataType) for key in keys
    )
    # The partition id separates identical rows and, unlike a random number, is stable across task retries.
    row_hash = xxhash64(spark_partition_id(), *rows.columns)
    row_salt = when(col("_pieces") > 1, pmod(row_hash, "_pieces")).otherwise(0)
    exploded_salts = explode(sequence(lit(0), coalesce("_pieces", lit(1)) - 1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", join_key_hash).join(
            salt_counts_df, "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    return with_salt(rows, row_salt), with_salt(lookup, exploded_salts)


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    *,
    by_hash: bool = False,
) -> DataFrame:
    """Equi-join ``rows``, whose keys may be skewed, to ``lookup``, which has few rows per key.

    The lookup is broadcast if it passes the size check. Otherwise the rows of each hot key are salted across
    several tasks, and only the lookup rows for those keys are replicated. Unlike AQE skew handling, this also
    works when the lookup is itself a join or an aggregate. Detecting hot keys takes a pass over ``rows``, unless
    ``counts`` provides the ``count`` of each key.

    With ``by_hash``, a shuffle hash join avoids sorting either side, provided the lookup size per task is small enough.

    Spark does not push filters or projections below the salting step, so filter and project ``rows`` first.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be spread: copies of unmatched lookup rows would show"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup), keys, how)
    if is_broadcastable(rows):
        return rows.join(
            lookup if how == "inner" else prefilter_by_keys(lookup, rows, keys),
            keys,
            how,
        )
    num_partitions = shuffle_partitions(rows.sparkSession)
    salt_counts = (
        hot_keys(rows, keys, num_partitions)
        if counts is None
        else hot_keys_from_counts(counts, keys, num_partitions)
    )
    use_shuffle_hash = (
        by_hash and estimated_bytes(lookup) <= num_partitions * HASHED_BYTES
    )

    def join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
        return left.join(
            right.hint("shuffle_hash") if use_shuffle_hash else right, join_keys, how
        )

    if not salt_counts:
        return join(rows, lookup, keys)
    return join(
        *_salt_join_keys(rows, lookup, keys, salt_counts), [*keys, "_salt"]
    ).drop("_salt")
