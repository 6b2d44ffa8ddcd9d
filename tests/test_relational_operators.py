"""Tests for join, key, merge, constraint, ranking and pivot operators against plain Python results."""

from __future__ import annotations

import re
import statistics
from collections import Counter
from functools import reduce
from random import Random

import pytest
from pyspark.sql.functions import desc, lit, spark_partition_id

from reelmart.operators import joins
from reelmart.operators.constraints import ConstraintError, enforce_constraints
from reelmart.operators.dimensions import MemberCandidates, add_members, append_facts
from reelmart.operators.joins import spread_join
from reelmart.operators.keys import with_consecutive_ids
from reelmart.operators.merge import diff_tables, rows_to_insert
from reelmart.operators.pivot import pivot_in_chunks
from reelmart.operators.profile import profile_columns
from reelmart.operators.ranking import exact_median, top_per_group
from reelmart.operators.running import sum_before, with_running_aggregates
from reelmart.operators.skew import SALT_BUCKETS_PER_TASK, hot_keys
from reelmart.runtime.frames import create_local_df
from reelmart.sources.layer import Layer
from reelmart.sources.tables import ForeignKey, Table
from tests.support import to_multiset, get_executed_plan, settings

COLOURS = Table(
    "colours",
    {"colour_id": "bigint", "colour": "string"},
    key=("colour_id",),
    unique=("colour",),
)
SIZES = Table(
    "sizes", {"size_id": "bigint", "size": "int"}, key=("size_id",), unique=("size",)
)
SALES = Table(
    "sales",
    {"sale_id": "bigint", "shop": "string", "colour_id": "bigint", "size_id": "bigint"},
    key=("sale_id",),
    required=("shop", "size_id"),
    foreign_keys=(ForeignKey("colour_id", COLOURS),),
    defaults={"size_id": "-1"},
)


def max_partition_fraction(df) -> float:
    sizes = [
        size
        for _, size in df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_spread_join_matches_unsalted_join(spark, as_if_large, how):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 3 WHEN 1 THEN NULL WHEN 2 THEN 1000 ELSE id % 50 END"
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        f"int({key_expr}) AS key", "id % 3 AS value"
    )
    lookup_df = spark.range(80).selectExpr("id DIV 2 AS key", "id AS found")
    joined_df = spread_join(df, lookup_df, "key", how)
    assert "_salt" in get_executed_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("task_bytes", "method"), [(2**20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_uses_hash_join_only_if_lookup_partition_fits_in_memory(
    spark, as_if_large, monkeypatch, task_bytes, method
):
    monkeypatch.setattr(joins, "HASHED_BYTES", task_bytes)
    df = spark.range(0, 20_000, 1, 8).selectExpr("if(id % 2 = 0, 1, id) AS key")
    joined_df = spread_join(df, spark.range(10_000).toDF("key"), "key", by_hash=True)
    assert re.search(rf"{method} \[key.*_salt", get_executed_plan(joined_df))
    assert joined_df.count() == 15_000


def test_hot_keys_get_salt_buckets_proportional_to_frequency(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL ELSE id END AS key"
    )
    (salt_buckets,) = hot_keys(df, ["key"], tasks=30).values()
    assert salt_buckets == pytest.approx(10 * SALT_BUCKETS_PER_TASK, rel=0.1)
    assert (
        hot_keys(df.dropna(), ["key"], tasks=30)
        == hot_keys(df.limit(0), ["key"], tasks=30)
        == {}
    )


def test_spread_join_distributes_identical_rows_across_partitions(spark, as_if_large):
    df = spark.range(0, 60_000, 1, 32).selectExpr("if(id % 2 = 0, 1, id) AS key")
    lookup_df = spark.range(60_000).toDF("key")
    assert max_partition_fraction(df.join(lookup_df, "key")) > 0.5
    assert max_partition_fraction(spread_join(df, lookup_df, "key")) < 0.25


@pytest.mark.parametrize(
    ("threshold", "method"), [("1m", "BroadcastHashJoin"), ("100k", "SortMergeJoin")]
)
def test_lookup_size_determines_join_strategy(spark, threshold, method):
    df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 2 = 0, 1, id) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = spread_join(df, spark.range(60_000).toDF("key"), "key")
        assert f"{method} [key" in get_executed_plan(joined_df)
        assert joined_df.count() == 60_000


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_small_batch_prefilters_large_lookup_with_broadcast_semi_join(spark, how):
    batch_df = create_local_df(
        spark, [(1, "a"), (1, "a"), (None, "b"), (-5, "c")], "key bigint, note string"
    )
    lookup_df = spark.range(60_000).selectExpr("-id AS found", "id AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = spread_join(batch_df, lookup_df, "key", how)
        assert re.search(r"BroadcastHashJoin .* LeftSemi", get_executed_plan(joined_df))
        assert to_multiset(joined_df) == to_multiset(
            batch_df.join(lookup_df, "key", how)
        )


def test_spread_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="cannot be spread"):
        spread_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("small_up_to", ["-1", "10m"])
def test_consecutive_ids_follow_sort_order_regardless_of_partitioning(
    spark, as_if_large, partitions, small_up_to
):
    rng = Random(partitions)
    rows = [
        (rng.randrange(3), rng.choice([None, 5, 5, rng.randrange(100)]))
        for _ in range(600)
    ]
    df = create_local_df(spark, rows, "kind int, value int").repartition(partitions)
    sorted_rows = sorted(rows, key=lambda row: (row[0], row[1] is not None, row[1]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": small_up_to}):
        numbered_df = with_consecutive_ids(df, "id", ["kind", "value"], start=10)
        assert to_multiset(numbered_df) == Counter(
            (row_id, *row) for row_id, row in enumerate(sorted_rows, 10)
        )
        assert with_consecutive_ids(df.filter("kind < 0"), "id", ["value"]).isEmpty()


def test_insert_skips_existing_keys_and_allows_null_keys(spark):
    schema = "key string, position int"
    incoming_df = create_local_df(
        spark, [("a", 1), ("b", 3), ("b", 2), (None, 4), (None, 4)], schema
    )
    new_df = rows_to_insert(
        create_local_df(spark, [("a", 0), (None, 0)], schema),
        incoming_df,
        ["key"],
        ["position"],
    )
    assert to_multiset(new_df) == {("b", 2): 1, (None, 4): 2}


def test_diff_tables_is_null_safe(spark):
    schema = "key int, a int, b int"
    old_df = create_local_df(
        spark, [(1, None, None), (2, None, 1), (3, None, None)], schema
    )
    new_df = create_local_df(
        spark, [(1, None, None), (2, 0, None), (4, None, None)], schema
    )
    diffs = to_multiset(
        diff_tables(old_df, new_df, ["key"], ["a", "b"]),
        "key",
        "difference",
        "changed_columns",
    )
    assert diffs == Counter(
        [(2, "changed", "a,b"), (3, "removed", None), (4, "added", None)]
    )


def test_add_members_preserves_ids_and_inserts_null_once(spark):
    layer = Layer(spark)
    for colours, sizes in (
        [["red", None, "blue", "red"], [10, 9, None]],
        [["amber", None, "red"], [2, 10, None]],
    ):
        with layer.release() as release:
            add_members(
                release,
                [
                    MemberCandidates(
                        COLOURS,
                        create_local_df(spark, list(zip(colours)), "colour string"),
                    ),
                    MemberCandidates(
                        SIZES,
                        create_local_df(spark, list(zip(sizes)), "size int"),
                        unknown=(-1, None),
                    ),
                ],
            )
    assert to_multiset(release.read(COLOURS)) == Counter(
        [(1, None), (2, "blue"), (3, "red"), (4, "amber")]
    )
    assert to_multiset(release.read(SIZES)) == Counter(
        [(-1, None), (1, 9), (2, 10), (3, 2)]
    )


def test_append_facts_defaults_omitted_columns_and_rejects_explicit_nulls(spark):
    rejects = Table("rejects", SALES.columns)
    with Layer(spark).release() as release:
        first = append_facts(
            release, SALES, create_local_df(spark, [("a",)], "shop string")
        ).first()
        incoming_df = create_local_df(
            spark, [(None, "b"), (4, "c")], "size_id int, shop string"
        )
        (second,) = append_facts(release, SALES, incoming_df, rejects).collect()
        for shops in (["d"], ["b", "d"]):
            invalid_df = create_local_df(
                spark, [(None, shop) for shop in shops], "size_id int, shop string"
            )
            append_facts(release, SALES, invalid_df, rejects)
    assert (first[1:], second[1:]) == (("a", None, -1), ("c", None, 4))
    assert 0 < first.sale_id < second.sale_id
    assert to_multiset(release.read(rejects), "shop") == {("b",): 1, ("d",): 1}


@pytest.mark.parametrize(
    ("colour", "sale", "complaint"),
    [
        ((3, None), (2, "b", None, 0), None),
        ((1, "blue"), (2, "b", 1, 0), r"colours\(colour_id\) repeats 1$"),
        ((3, "red"), (2, "b", 1, 0), r"colours\(colour\) repeats 'red'$"),
        ((None, "blue"), (2, "b", 1, 0), r"colours\(colour_id\) has a null$"),
        ((3, "blue"), (1, "b", 1, 0), r"sales\(sale_id\) repeats 1$"),
        ((3, "blue"), (2, None, 1, 0), r"sales\(sale_id, shop, size_id\) has a null$"),
        (
            (3, "blue"),
            (2, "b", 9, 0),
            r"colours\(colour_id\) lacks 9, which is in use$",
        ),
    ],
)
def test_constraint_violations_block_publishing(spark, colour, sale, complaint):
    layer = Layer(spark)

    def publish():
        with layer.release() as release:
            table_rows = [
                (COLOURS, [(1, "red"), (2, None), colour]),
                (SALES, [(1, "a", 1, 0), sale]),
            ]
            release.replace_all(
                (table, create_local_df(spark, rows, table.schema))
                for table, rows in table_rows
            )
            enforce_constraints(release, [COLOURS, SALES])

    if complaint:
        with pytest.raises(ConstraintError, match=f"^{complaint}"):
            publish()
    else:
        publish()
    assert layer.current().table_names == ([] if complaint else ["colours", "sales"])


@pytest.mark.parametrize(
    ("kinds", "keys"),
    [
        (
            ("bigint", "int"),
            [
                (id_, n)
                for id_ in (-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1)
                for n in (0, 64)
            ],
        ),
        (
            ("string", "string"),
            [
                ("", ""),
                ("a", ""),
                ("", "a"),
                ("1:a", ""),
                ("a", "b"),
                ("ab", ""),
                ("A", "b"),
            ],
        ),
        (("string", "bigint"), [("", 0), ("", 64), ("0", 0), ("a", 1)]),
    ],
)
def test_composite_key_uniqueness_check_is_exact(spark, kinds, keys):
    table = Table("pairs", dict(zip("ab", kinds)), key=("a", "b"))
    release = Layer(spark).release()
    release.append(table, create_local_df(spark, keys, table.schema))
    enforce_constraints(release, [table])
    release.append(table, create_local_df(spark, keys[-1:], table.schema))
    with pytest.raises(
        ConstraintError,
        match=rf"^pairs\(a, b\) repeats {keys[-1][0]!r}, {keys[-1][1]!r}$",
    ):
        enforce_constraints(release, [table])


def test_duplicate_id_does_not_mask_foreign_key_violation_on_adjacent_id(spark):
    release = Layer(spark).release()
    release.append(
        COLOURS, create_local_df(spark, [(1, "red"), (1, "blue")], COLOURS.schema)
    )
    release.append(SALES, create_local_df(spark, [(1, "a", 2, 0)], SALES.schema))
    with pytest.raises(ConstraintError, match="repeats 1; .* lacks 2"):
        enforce_constraints(release, [COLOURS, SALES])


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_split_skewed_group_with_clustered_sort_values(
    spark, as_if_large, keys
):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id < 30000, 0, id) AS key", "id", "1 + id / 1e9 AS time"
    )
    sums_df = with_running_aggregates(df, keys, "time", earlier=sum_before(lit(1)))
    expected_expr = "if(key = 0, id, 0)" if keys else "id"
    assert (
        sums_df.filter(f"earlier = {expected_expr}").count()
        == sums_df.count()
        == 60_000
    )
    assert max_partition_fraction(sums_df.filter("earlier >= 0")) < 0.3


def test_exact_median(spark, groups_either_way):
    rng = Random(3)
    sizes = [*range(1, 14), 200, 201]
    groups = {
        key: [rng.choice([5, -70_000, rng.randrange(10**6)]) for _ in range(key)]
        for key in sizes
    }
    histogram = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = exact_median(
        create_local_df(spark, histogram, "key int, value int, n bigint"),
        ["key"],
        "value",
        "n",
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [desc("id")],
        2,
        "rank",
    )
    assert to_multiset(top_df) == Counter(
        [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)]
    )
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


@pytest.mark.parametrize(("columns_per_table", "tables"), [(500, 1), (3, 3)])
def test_pivot_assigns_unique_column_names_to_edge_case_labels(
    spark, monkeypatch, columns_per_table, tables
):
    monkeypatch.setattr("reelmart.operators.pivot.COLUMNS_PER_TABLE", columns_per_table)
    labels = ["Drama", "drama", "drama_2", "", " Drama", "a.b", "Row"]
    rows = [("y", "Drama", 9), *(("x", label, n) for n, label in enumerate(labels))]
    long_df = create_local_df(spark, rows, "row string, label string, n int")
    chunks, column_names = pivot_in_chunks(long_df, "row", "label", "n")
    wide_df = reduce(lambda left, right: left.join(right, "row"), chunks)
    assert len(chunks) == tables
    assert len({name.lower() for name in wide_df.columns}) == len(labels) + 1
    assert (column_names["Drama"], column_names["drama_2"]) == ("Drama", "drama_2")
    x, y = wide_df.orderBy("row").collect()
    assert [x[column_names[label]] for label in labels] == list(range(len(labels)))
    assert [y[column_names[label]] for label in labels] == [9, 0, 0, 0, 0, 0, 0]


def test_profile_columns_handles_empty_table(spark):
    profile = profile_columns(create_local_df(spark, [], "Name string, age int"))
    assert to_multiset(profile) == Counter(
        [("name", 0, 0, 0, 0, 0, 0, None), ("age", 0, 0, 0, None, None, None, None)]
    )
