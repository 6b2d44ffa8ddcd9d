"""Utilities for keying documents and passing their text to Python workers in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from reelmart.llm.arrays import lengths_to_offsets, find_runs
from reelmart.operators.joins import spread_join

DOCUMENT_KEY = ["id", "variant"]
NULL_ID = 2**63 - 1
CHUNK_BYTES = 1 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB for the rest of the session, unless a limit is already configured.

    Spark's default suits short rows. With whole documents, the off-heap copies of a batch add up to hundreds of
    megabytes per executor.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "8m")


def sanitize_utf8(text: str | Column) -> Column:
    """Replace invalid UTF-8 sequences in a text column with U+FFFD."""
    return make_valid_utf8(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def utf8_bytes(text_column: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(text_column).cast("string"), lit("")).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with intermediate columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, into: str, value: Column) -> DataFrame:
    """Undo ``pack_row``, adding ``value`` as the column ``into``."""
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() != into.lower()
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in names), value.alias(into)
    )


@dataclass(frozen=True)
class Documents:
    """A DataFrame of documents with a non-null composite key: ``id``, plus a ``variant`` per distinct text of that id.

    ``label`` is the original, nullable id, and ``unique`` indicates that there are no duplicate ids.
    """

    rows: DataFrame
    key: tuple[Column, Column]
    label: Column
    unique: bool

    @classmethod
    def of(cls, df: DataFrame, id_column: str, text_column: str) -> Documents:
        """Wrap ``df`` and derive its document key.

        If ids are unique, the variant is a constant 0, which adds no shuffle cost and lets joins skip reading the text.
        """
        label = col(id_column).cast("long")
        identifier = coalesce(label, lit(NULL_ID)).alias("id")
        has_unique_ids = (
            df.select(identifier).groupBy("id").count().where("count > 1").isEmpty()
        )
        variant = (
            lit(0).cast("long") if has_unique_ids else xxhash64(utf8_bytes(text_column))
        )
        return cls(
            df,
            (identifier, variant.alias("variant")),
            label.alias("label"),
            has_unique_ids,
        )

    def select(self, *columns: Column) -> DataFrame:
        return self.rows.select(*self.key, *columns)

    def distinct(self, *columns: Column) -> DataFrame:
        """Select the document key and ``columns``, dropping duplicate rows."""
        return (
            self.select(*columns) if self.unique else self.select(*columns).distinct()
        )

    def beside(self, annotations_df: DataFrame, *columns: Column) -> DataFrame:
        """Select the document key and ``columns``, then left join ``annotations_df`` (at most one row per key).

        To handle skew, the rows of a heavily duplicated document are distributed across many tasks.
        """
        join = DataFrame.join if self.unique else spread_join
        return join(self.select(*columns), annotations_df, DOCUMENT_KEY, "left")

    def annotated(
        self, annotations_df: DataFrame, into: str, value: Column
    ) -> DataFrame:
        """Return every row with column ``into`` set to ``value``, an expression over the joined ``annotations_df``."""
        return unpack_row(self.beside(annotations_df, pack_row()), into, value)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each exceeding ``chunk_bytes`` by at most the size of its last text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return (
        slice(start, start + count)
        for start, count in zip(*find_runs(lengths_to_offsets(lengths) // chunk_bytes))
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size so that working memory scales with ``chunk_bytes`` rather than batch size."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"], chunk_bytes)
    )


def map_texts(
    func: Callable[[str], object], text_column: str, return_type: str
) -> Column:
    """Apply ``func`` to each value of a text column using an Arrow UDF. Nulls are passed as empty strings."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        chunks = (texts[chunk_slice].to_pylist() for chunk_slice in chunk_slices(texts))
        results = [
            pa.array([func(text or "") for text in chunk], arrow_type)
            for chunk in chunks
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return apply(sanitize_utf8(text_column))
