"""Unique, not-null and foreign key checks. Parquet enforces none of them, so jobs run them before publishing."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, count_if, expr, shiftright, when

from reelmart.operators.joins import spread_join
from reelmart.runtime.frames import union_all
from reelmart.runtime.scratch import materialize
from reelmart.sources.layer import Snapshot
from reelmart.sources.tables import Table

# Maximum number of example values per violated constraint in an error message.
MAX_VIOLATION_EXAMPLES = 10


class ConstraintError(ValueError):
    """Raised when stored rows violate a table constraint."""


def has_any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in columns) or "false")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return key values that occur in more than one row, ignoring keys that contain a null."""
    return (
        df.filter(~has_any_null(keys))
        .groupBy(*keys)
        .count()
        .filter("count > 1")
        .select(*keys)
    )


def summarize_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``copies`` and ``distinct_rows`` (1 for exact duplicates, more for conflicts).

    ``find_duplicate_keys`` runs first, so only rows with duplicate keys need a full-row comparison.
    """
    duplicates = spread_join(
        df.filter(~has_any_null(keys)),
        materialize(find_duplicate_keys(df, keys)),
        keys,
        "left_semi",
    )
    row_counts = duplicates.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    return row_counts.groupBy(*keys).agg(
        expr("sum(_copies) AS copies"), expr("count(*) AS distinct_rows")
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return non-null ``key`` values missing from ``parent``, with the child ``row_count`` for each."""
    key_counts = (
        child.filter(f"{key} IS NOT NULL")
        .groupBy(*by, key)
        .agg(expr("count(*) AS row_count"))
    )
    return key_counts.join(parent.select(key), key, "left_anti")


def _describe_violations(
    table_dfs: Mapping[str, DataFrame], table: Table
) -> Iterator[str]:
    """Check each constraint of a stored table and yield messages describing example violations."""
    df = table_dfs[table.name]
    if not df.filter(has_any_null(table.not_null)).isEmpty():
        yield f"{table.name}({', '.join(table.not_null)}) has a null"
    for key in table.unique_keys:
        for value in find_duplicate_keys(df, key).take(MAX_VIOLATION_EXAMPLES):
            yield f"{table.name}({', '.join(key)}) repeats {', '.join(map(repr, value))}"
    for fk in table.foreign_keys:
        for value, _ in find_orphan_keys(df, table_dfs[fk.parent.name], fk.column).take(
            MAX_VIOLATION_EXAMPLES
        ):
            yield f"{fk.parent.name}({fk.column}) lacks {value!r}, which is in use"


def _scan_key_occurrences(
    table_dfs: Mapping[str, DataFrame], table_defs: Sequence[Table]
) -> DataFrame:
    """Return one row per key definition (``holds`` is true) or key reference, scanning each table once.

    All keys share one schema: a constraint id (``rule``), two integers (``id`` and ``second``) and the remaining
    columns as a string (``others``). A not-null violation is encoded as a reference to a nonexistent key.
    """
    rule_ids: dict[tuple, int] = {}

    def build_key_expr(
        owner: Table,
        key: Sequence[str],
        defines_key: bool,
        condition: str | None = None,
    ) -> str:
        int_cols = [name for name in key if owner.columns[name] in ("int", "bigint")][
            :2
        ]
        first, second, *_ = [*int_cols, "0", "0"]
        string_exprs = [
            f"concat(length({name}), ':', {name})"
            for name in key
            if name not in int_cols
        ]
        rule_id = rule_ids.setdefault((owner.name, *key), len(rule_ids))
        condition = condition or " AND ".join(f"{name} IS NOT NULL" for name in key)
        return f"""CASE WHEN {condition} THEN struct({rule_id} AS rule, {defines_key} AS holds,
            bigint({first}) AS id, bigint({second}) AS second, concat({", ".join(string_exprs)}) AS others) END"""

    exprs_by_table: dict[str, set[str]] = {}
    for table in table_defs:
        null_condition = (
            " OR ".join(f"{name} IS NULL" for name in table.not_null) or "false"
        )
        table_exprs = exprs_by_table.setdefault(table.name, set())
        table_exprs.add(
            build_key_expr(table, (), defines_key=False, condition=null_condition)
        )
        table_exprs.update(
            build_key_expr(table, key, defines_key=True) for key in table.unique_keys
        )
        for fk in table.foreign_keys:
            table_exprs.add(build_key_expr(fk.parent, [fk.column], defines_key=False))
            exprs_by_table.setdefault(fk.parent.name, set()).add(
                build_key_expr(fk.parent, [fk.column], defines_key=True)
            )
    scans = (
        table_dfs[name].selectExpr(f"inline(array({', '.join(sorted(exprs))}))")
        for name, exprs in exprs_by_table.items()
    )
    return union_all(scans).filter("rule IS NOT NULL")


def enforce_constraints(
    snapshot: Snapshot,
    table_defs: Sequence[Table],
    appended: Mapping[str, DataFrame] | None = None,
) -> None:
    """Validate all constraints of the given tables and raise ``ConstraintError`` with examples of any violations.

    If a table has only gained rows with new ids, pass them in ``appended``, keyed by table name, to check just those.

    All constraints are satisfied if every key value that occurs is defined by exactly one row. Ids come in
    consecutive runs, so packing 64 into each bitmap keeps the single shuffle to a small fraction of the input.
    """
    table_defs = [
        table
        for table in table_defs
        if table.not_null or table.unique or table.foreign_keys
    ]
    if not table_defs:
        return
    parents = [fk.parent for table in table_defs for fk in table.foreign_keys]
    table_dfs = {
        table.name: snapshot.read(table) for table in (*table_defs, *parents)
    } | dict(appended or {})
    id_mask = expr("shiftleft(1L, int(id & 63))")
    bitmaps = (
        _scan_key_occurrences(table_dfs, table_defs)
        .groupBy("rule", shiftright("id", 6), "second", "others")
        .agg(
            bit_or(id_mask).alias("mentioned"),
            bit_or(when(col("holds"), id_mask).otherwise(0)).alias("held"),
            count_if("holds").alias("holders"),
        )
    )
    if not bitmaps.filter("held != mentioned OR holders != bit_count(held)").isEmpty():
        raise ConstraintError(
            "; ".join(
                violation
                for table in table_defs
                for violation in _describe_violations(table_dfs, table)
            )
        )
