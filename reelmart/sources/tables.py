"""Table declarations: column types, keys, required columns, foreign keys and defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from reelmart.runtime.frames import is_broadcastable

# Updating a row rewrites its file, so tables updated in every batch use smaller files.
FILE_ROWS = 5_000_000
OFTEN_CHANGED_FILE_ROWS = 50_000


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``column`` must exist in the parent table's column of the same name."""

    column: str
    parent: Table


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints. ``columns`` maps names to SQL types, ``defaults`` to SQL literals.

    Data is partitioned on disk by ``partition_by`` and sorted within each partition by ``sort_by``.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    file_rows: int = FILE_ROWS
    format: str = "parquet"

    @classmethod
    def like(cls, name: str, df: DataFrame, **options) -> Table:
        """Declare a table with the schema of ``df``."""
        return cls(name, dict(df.dtypes), **options)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote_identifier(name)} {dtype}" for name, dtype in self.columns.items()
        )

    @property
    def not_null(self) -> tuple[str, ...]:
        return (*self.key, *self.required)

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        return [key for key in (self.key, self.unique) if key]

    @property
    def order(self) -> tuple[str, ...]:
        return (*self.partition_by, *self.sort_by)

    def sorted_by(self, *columns: str) -> Table:
        return replace(self, sort_by=columns)

    def changed_by(self, column: str) -> Table:
        """Return a copy sorted by ``column`` with smaller files, for frequent selective lookups and updates."""
        return replace(self, sort_by=(column,), file_rows=OFTEN_CHANGED_FILE_ROWS)

    def named(self, name: str) -> Table:
        return replace(self, name=name)

    def narrowed(self, name: str, *columns: str) -> Table:
        """Return a new table with this table's primary key and the given columns."""
        return Table(
            name,
            {column: self.columns[column] for column in (*self.key, *columns)},
            key=self.key,
        )

    def with_columns(self, **columns: str) -> Table:
        return replace(self, columns={**self.columns, **columns})

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast ``df`` to this table's schema, matching columns by name and dropping any others.

        A missing column takes its default, or null if it has none. Explicit nulls are preserved.
        """
        input_columns = {name.lower() for name in df.columns}

        def get_column_sql(name: str) -> str:
            return (
                quote_identifier(name)
                if name.lower() in input_columns
                else self.defaults.get(name, "NULL")
            )

        return df.selectExpr(
            *(
                f"CAST({get_column_sql(name)} AS {dtype}) AS {quote_identifier(name)}"
                for name, dtype in self.columns.items()
            )
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Apply ``conform`` and sort for writing, so each file covers a narrow value range for data skipping.

        A DataFrame known to be small is coalesced into one file. Others are range-partitioned with the input
        partition id as a tiebreaker, so that even skewed sort keys are spread across many tasks.
        """
        df = self.conform(df)
        if not self.order:
            return df
        if is_broadcastable(df):
            return df.coalesce(1).sortWithinPartitions(*self.order)
        return (
            df.withColumn("_origin", spark_partition_id())
            .orderBy(*self.order, "_origin")
            .drop("_origin")
        )
