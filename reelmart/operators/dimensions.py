"""Dimension and fact table loading. Each dimension has a surrogate key (id) and a unique natural key (code)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, explode, lit

from reelmart.operators.constraints import has_any_null
from reelmart.operators.joins import spread_join
from reelmart.operators.keys import with_consecutive_ids
from reelmart.runtime.frames import estimated_bytes, create_local_df, union_all
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize
from reelmart.sources.layer import Release, Snapshot
from reelmart.sources.tables import Table

# Broadcast dimensions up to this size even when auto-broadcast is disabled, to avoid shuffling the fact table.
CODE_LIST_BYTES = 2**20


def dimension_table(name: str, *, code_required: bool = False, **columns: str) -> Table:
    """Define a dimension whose first column is its surrogate key and whose second is its natural key."""
    id_col, code_col, *_ = columns
    return Table(
        name,
        columns,
        key=(id_col,),
        unique=(code_col,),
        required=(code_col,) if code_required else (),
    )


class MemberCandidates(NamedTuple):
    """Candidate rows for a dimension (duplicates allowed) and an optional unknown member as (id, code, ...)."""

    dimension: Table
    candidates: DataFrame
    unknown: tuple | None = None


def _append_new_members(release: Release, members: MemberCandidates) -> None:
    """Append the already deduplicated candidates and the unknown member, skipping any that exist in the dimension."""
    dimension, candidates, unknown = members
    (id_col,), (code_col,) = dimension.key, dimension.unique

    def exclude_existing(df: DataFrame) -> DataFrame:
        if not release.is_written(dimension):
            return df
        existing_codes = release.read(dimension).select(col(code_col).alias("_stored"))
        return df.join(
            existing_codes, col(code_col).eqNullSafe(col("_stored")), "left_anti"
        )

    start_id = release.first_free_id(dimension)
    seed_dfs = []
    if unknown:
        unknown_id, unknown_code, *_ = unknown
        start_id = max(start_id, unknown_id + 1)
        seed_dfs = [
            exclude_existing(
                create_local_df(release.spark, [unknown], dimension.schema)
            )
        ]
        candidates = candidates.filter(~col(code_col).eqNullSafe(unknown_code))
    new_members = with_consecutive_ids(
        exclude_existing(candidates), id_col, [code_col], start_id
    )
    release.append(dimension, union_all([*seed_dfs, new_members], pad=True))


def add_members(release: Release, dimensions: Sequence[MemberCandidates]) -> None:
    """Append new codes to each dimension, assigning ids in code order after its current maximum id.

    Existing members keep their ids. Null is treated as a code, so it is added at most once. Candidates for all
    dimensions are unioned so that a single shuffle deduplicates them.
    """
    tagged_dfs = (
        members.candidates.withColumn("_dimension", lit(members.dimension.name))
        for members in dimensions
    )
    distinct_codes = materialize(union_all(tagged_dfs, pad=True).distinct())

    def load_dimension(members: MemberCandidates) -> None:
        candidates = distinct_codes.filter(
            col("_dimension") == members.dimension.name
        ).select(*members.candidates.columns)
        _append_new_members(release, members._replace(candidates=candidates))

    run_in_parallel(
        release.spark, [partial(load_dimension, members) for members in dimensions]
    )


def _join_dimension(df: DataFrame, dim_df: DataFrame, on: Sequence[str]) -> DataFrame:
    if estimated_bytes(dim_df) <= CODE_LIST_BYTES:
        return df.join(broadcast(dim_df), list(on), "left")
    return spread_join(df, dim_df, on, "left")


def with_member_ids(
    df: DataFrame, snapshot: Snapshot, *dimensions: Table, unknown_id: int | None = None
) -> DataFrame:
    """Look up each dimension's surrogate key by code. Null or unmatched codes get ``unknown_id``."""
    for dimension in dimensions:
        df = _join_dimension(
            df,
            snapshot.read(dimension).select(*dimension.unique, *dimension.key),
            dimension.unique,
        )
    return (
        df
        if unknown_id is None
        else df.fillna(unknown_id, [dimension.key[0] for dimension in dimensions])
    )


def join_dimensions(df: DataFrame, snapshot: Snapshot, *dimensions: Table) -> DataFrame:
    """Left join each dimension on its surrogate key (a star join). A null key gives null attributes."""
    for dimension in dimensions:
        attributes = [name for name in dimension.columns if name not in df.columns]
        df = _join_dimension(
            df,
            snapshot.read(dimension).select(*dimension.key, *attributes),
            dimension.key,
        )
    return df


def build_bridge_rows(
    df: DataFrame, id_col: str, codes: Column, snapshot: Snapshot, dimension: Table
) -> DataFrame:
    """Explode the ``codes`` array and pair each row's ``id_col`` with the matching dimension ids."""
    (code_col,) = dimension.unique
    return with_member_ids(
        df.select(id_col, explode(codes).alias(code_col)), snapshot, dimension
    )


def list_members(snapshot: Snapshot, dimensions: Mapping[str, Table]) -> DataFrame:
    """Union dimensions into ``dim_name``, ``member_code`` (as a string), ``member_id`` and a nullable ``decade``."""
    return union_all(
        snapshot.read(dimension).selectExpr(
            f"'{name}' AS dim_name",
            f"CAST({dimension.unique[0]} AS STRING) AS member_code",
            f"{dimension.key[0]} AS member_id",
            (
                "decade"
                if "decade" in dimension.columns
                else "CAST(NULL AS INT) AS decade"
            ),
        )
        for name, dimension in dimensions.items()
    )


def append_facts(
    release: Release,
    fact_table: Table,
    df: DataFrame,
    reject_table: Table | None = None,
) -> DataFrame:
    """Append rows by column name, with ids above the current maximum, and return them as written.

    Omitted columns take their defaults. If ``reject_table`` is given, rows still missing a required value are
    routed there, skipping any that an earlier attempt already wrote.
    """
    df = fact_table.conform(df)
    if reject_table:
        release.append(
            reject_table,
            df.filter(has_any_null(fact_table.required)).exceptAll(
                release.read(reject_table)
            ),
        )
        df = df.filter(~has_any_null(fact_table.required))
    return release.append(fact_table, df, numbered=True)
