"""Keyed changes to a table: insert-or-ignore, upsert, delete and comparison.

Each reduces its input to one row per key by aggregation, which combines a hot key's rows before the
shuffle, and only then joins.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, max_by, min_by, struct, when


def _one_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], pick: Callable
) -> DataFrame:
    values = [name for name in rows.columns if name not in keys]
    picked = rows.groupBy(*keys).agg(
        pick(struct(*values), struct(*order_by)).alias("_row")
    )
    return picked.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return _one_per_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return _one_per_key(rows, keys, order_by, max_by)


def rows_to_insert(
    target: DataFrame, incoming: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """The incoming rows that an insert which ignores key conflicts would add.

    A stored row beats any incoming one, and among incoming rows the first by ``order_by`` wins.
    As under a SQL unique constraint, a key that holds a null conflicts with nothing.
    """
    keyless = " OR ".join(f"{key} IS NULL" for key in keys)
    winners = first_per_key(incoming.filter(f"NOT ({keyless})"), keys, order_by)
    return incoming.filter(keyless).unionByName(
        winners.join(target.select(*keys), list(keys), "left_anti")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], is_delete: Column
) -> DataFrame:
    """Apply at most one change per key: a delete removes the key, any other change sets its whole row."""
    untouched = target.join(changes.select(*keys), list(keys), "left_anti")
    return untouched.unionByName(changes.filter(~is_delete).select(*target.columns))


def side_by_side(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """One row per key of either table, with structs ``old`` and ``new``; null where a side lacks the key."""
    sides = [
        side.select(*keys, struct(*values).alias(name))
        for name, side in (("old", old), ("new", new))
    ]
    return sides[0].join(sides[1], list(keys), "full")


def differences(
    old: DataFrame, new: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """The rows of ``side_by_side`` that differ, null equalling null.

    ``difference`` is 'added', 'removed' or 'changed'; for the last, ``changed_columns`` lists the names.
    """
    changed = [
        expr(f"CASE WHEN NOT (old.{name} <=> new.{name}) THEN '{name}' END")
        for name in values
    ]
    kind = expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    return (
        side_by_side(old, new, keys, values)
        .filter("NOT (old <=> new)")
        .withColumns(
            {
                "difference": kind,
                "changed_columns": when(kind == "changed", concat_ws(",", *changed)),
            }
        )
    )
