"""Helpers for creating DataFrames and estimating their size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow yields a local relation, which needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``pad`` is true, fill missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses for join planning. It is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    aqe_initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
