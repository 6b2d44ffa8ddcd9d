"""Referential actions: cascading deletes, restricted deletes and cascading key updates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from reelmart.operators.joins import spread_join
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize
from reelmart.sources.layer import Release
from reelmart.sources.tables import Table


def delete_cascade(
    release: Release, table: Table, doomed: DataFrame, model: Sequence[Table]
) -> None:
    """Delete the rows that match ``doomed`` on its columns, cascading to all referencing rows in ``model``."""
    references = [
        (child, fk.column)
        for child in model
        for fk in child.foreign_keys
        if fk.parent == table
    ]
    required_cols = dict.fromkeys(
        [*table.key, *doomed.columns, *(column for _, column in references)]
    )
    deleted = spread_join(
        release.read(table).select(*required_cols), doomed, doomed.columns, "left_semi"
    )
    if references:
        deleted = materialize(deleted)
    cascades = [
        partial(delete_cascade, release, child, deleted.select(column), model)
        for child, column in references
    ]
    run_in_parallel(release.spark, [partial(release.delete, table, deleted), *cascades])


def usage_counts(child_df: DataFrame, foreign_keys: Mapping[str, str]) -> DataFrame:
    """Count the child rows referencing each parent row in one pass; a restricted delete must keep those parents.

    ``foreign_keys`` maps a label for each parent to the child's column. Returns ``parent``, ``id`` and ``count``.
    """
    parent_ids = child_df.select(
        *(col(column).alias(label) for label, column in foreign_keys.items())
    )
    return (
        parent_ids.unpivot([], list(foreign_keys), "parent", "id")
        .groupBy("parent", "id")
        .count()
    )


def rekey(df: DataFrame, key: str, id_mapping: DataFrame) -> DataFrame:
    """Remap ``key`` using ``id_mapping`` (``old_id``, ``new_id``). Apply to both parent and child tables."""
    lookup = id_mapping.select(col("old_id").alias(key), col("new_id").alias("_new_id"))
    return (
        spread_join(df, lookup, key, "left")
        .withColumn(key, coalesce("_new_id", key))
        .select(*df.columns)
    )
