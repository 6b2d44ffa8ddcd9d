"""Test that every query with a reference SQL definition returns the same result as that SQL."""

from __future__ import annotations

import tomllib
from concurrent.futures import Future, ThreadPoolExecutor
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

import reelmart
from reelmart.definitions import load_sql_definition
from reelmart.registry import discover_queries
from tests.support import (
    assert_same_rows,
    to_multiset,
    get_executed_plan,
    run_sql,
    written_plans,
)

RESULT_COLUMNS = tomllib.loads(
    (Path(__file__).parent / "result_columns.toml").read_text()
)
SQL_DEFINITION_PATHS = sorted(Path(reelmart.__file__).parent.glob("*/sql/*.sql"))
ALL_QUERIES = [path.stem for path in SQL_DEFINITION_PATHS]
REPORT_QUERIES = [
    path.stem for path in SQL_DEFINITION_PATHS if path.parts[-3] == "reports"
]
BUILD_QUERIES = [
    "files_to_report",
    "star_incremental_refresh",
    "wide_model_build",
    "reserved_model_dimensions",
]
EMPTY_INPUT_QUERIES = [
    *REPORT_QUERIES,
    *BUILD_QUERIES,
    "resolve_title_redirects",
    "duplicate_film_groups",
    "export_star_files",
]
SKEWED_JOIN_QUERIES = [
    "star_full_refresh",
    "star_incremental_refresh",
    "genres_by_region",
    "layout_for_title_joins",
    "duplicate_film_groups",
    "delete_facts_cascade",
    "check_unique_keys",
]

# Surrogate key columns whose values are arbitrary but must be positive and unique.
ROW_ID_COLUMNS = {
    "star_full_refresh": "version_id",
    "star_title_dimension": "title_id",
    "star_incremental_refresh": "title_id",
    "star_apply_redirects": "title_id",
    "wide_model_build": "fact_id",
    "wide_model_append": "fact_id",
    "reserved_model_build": "fact_id",
    "append_facts_with_defaults": "fact_id",
}
# Surrogate keys that must map one-to-one to natural keys in the result.
MEMBER_IDS = [(["dim_name", "member_id"], ["dim_name", "member_code"])]
MATCHING_IDS = {
    "star_small_dimensions": MEMBER_IDS,
    "wide_model_dimensions": MEMBER_IDS,
    "star_genre_bridge": [(["title_id"], ["tconst"]), (["genre_id"], ["genre_name"])],
    "reserved_genre_bridge": [(["genre_id"], ["genre_name"])],
    "reserved_model_build": [
        (["region_id"], ["region_name"]),
        (["language_id"], ["language_name"]),
        (["time_id"], ["year"]),
    ],
}


def run(spark, name: str, source: str) -> DataFrame:
    """Run a query, validate its schema and assert that its result and write plans contain no slow operators."""
    with written_plans() as plans:
        result_df = discover_queries()[name](spark, source)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_COLUMNS[name]
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not any(
            slow_operator in plan for plan in (*plans, get_executed_plan(result_df))
        )
    return result_df


def check(spark, name: str, source: str) -> int:
    result_df = run(spark, name, source)
    expected = run_sql(source, load_sql_definition(name))
    assert_same_rows(result_df, expected)
    if name in ROW_ID_COLUMNS:
        assert (
            len(
                {
                    row_id
                    for (row_id,) in result_df.select(ROW_ID_COLUMNS[name]).collect()
                    if row_id > 0
                }
            )
            == expected.num_rows
        )
    for surrogate_key, natural_key in MATCHING_IDS.get(name, []):
        assert (
            len(to_multiset(result_df, *surrogate_key))
            == len(to_multiset(result_df, *natural_key))
            == len(to_multiset(result_df, *surrogate_key, *natural_key))
        )
    if {"fact_id", "genre_name"} <= set(result_df.columns):
        assert len(to_multiset(result_df, "fact_id", "genre_name")) == expected.num_rows
    return expected.num_rows


@pytest.fixture(scope="module")
def checks(
    request, spark, data_dir, odd_source, empty_source
) -> dict[tuple[str, str], Future]:
    """Return a completed future per selected case. Cases run concurrently because one leaves most cores idle."""
    sources = {
        "odd": odd_source,
        "sample": str(data_dir / "sf0.001"),
        "empty": empty_source,
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["tables"], case["name"]): pool.submit(
                check, spark, case["name"], sources[case["tables"]]
            )
            for case in selected_cases
        }


@pytest.mark.parametrize(
    ("tables", "name"),
    [
        *product(["odd", "sample"], ALL_QUERIES),
        *product(["empty"], EMPTY_INPUT_QUERIES),
    ],
)
def test_query_matches_sql_definition(checks, tables, name):
    row_count = checks[tables, name].result()
    assert row_count > 0 or tables != "odd"


@pytest.mark.parametrize("name", sorted(discover_queries().keys() - set(ALL_QUERIES)))
def test_query_without_sql_definition_has_expected_schema(spark, small_source, name):
    run(spark, name, small_source)


@pytest.mark.parametrize("name", SKEWED_JOIN_QUERIES)
def test_query_matches_sql_definition_without_broadcast_joins(
    spark, data_dir, as_if_large, name
):
    assert check(spark, name, str(data_dir / "sf0.01")) > 0
