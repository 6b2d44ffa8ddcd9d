"""Tests for storage layers, scratch storage and catalog views."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest
from pyspark.sql.functions import input_file_name

from reelmart.operators.joins import prefilter_by_keys
from reelmart.runtime import files
from reelmart.runtime.frames import create_local_df
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize, scratch_scope, get_checkpoint_dir
from reelmart.sources import layer as layer_module
from reelmart.sources.layer import Layer
from reelmart.sources.tables import Table
from reelmart.sources.views import register_views
from tests.support import to_multiset, get_executed_plan, settings, written_plans

STOCK = Table("stock", {"amount": "int", "item": "string"}, key=("item",))
SPARE_STOCK = STOCK.named("spare")


def make_stock_df(spark, **amounts):
    return create_local_df(spark, list(amounts.items()), "item string, amount int")


def read_table_as_dict(tables, table=STOCK) -> dict:
    rows = tables.read(table).select("item", "amount").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_release_commits_atomically_with_snapshot_isolation(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with layer.release() as release:
        release.replace(STOCK, make_stock_df(spark, a=1))
    previous_snapshot = layer.current()
    with layer.release() as release:
        release.replace_all(
            [
                (STOCK, make_stock_df(spark, a=2)),
                (SPARE_STOCK, make_stock_df(spark, b=3)),
            ]
        )
        assert layer.current().table_names == ["stock"]
    assert read_table_as_dict(previous_snapshot) == {"a": 1}
    assert (
        read_table_as_dict(layer.current()),
        read_table_as_dict(layer.current(), SPARE_STOCK),
    ) == ({"a": 2}, {"b": 3})


def test_failed_release_removes_only_its_own_files(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    with layer.release() as release:
        release.replace(STOCK, make_stock_df(spark, a=1))
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), layer.release(empty=True) as release:
        release.replace(STOCK, make_stock_df(spark, a=2))
        raise ZeroDivisionError
    assert set(tmp_path.rglob("*")) == paths_before
    assert read_table_as_dict(layer.current()) == {"a": 1}


def test_relative_path_is_made_absolute(spark):
    assert re.fullmatch("file:/.*/some/layer", Layer(spark, "some/layer/").path)


def test_second_commit_of_concurrent_writers_fails(spark):
    layer = Layer(spark)
    with pytest.raises(
        FileExistsError
    ), layer.release() as outer_release, layer.release() as inner_release:
        outer_release.declare(STOCK)
        inner_release.declare(SPARE_STOCK)
    assert layer.current().table_names == ["spare"]


def test_declare_creates_empty_typed_tables_and_preserves_existing_tables(spark):
    layer = Layer(spark)
    with pytest.raises(LookupError):
        layer.current().read("stock")
    with layer.release() as release:
        release.append(STOCK, make_stock_df(spark, a=1))
    layer.declare([STOCK, SPARE_STOCK])
    assert (
        read_table_as_dict(layer.current()),
        read_table_as_dict(layer.current(), "spare"),
    ) == ({"a": 1}, {})
    assert dict(layer.current().read("spare").dtypes) == SPARE_STOCK.columns


def test_merges_and_appends_apply_in_order(spark):
    layer = Layer(spark)
    with layer.release() as release:
        release.merge(STOCK, make_stock_df(spark, a=1, b=1, c=1, d=1))
        release.merge(
            STOCK,
            make_stock_df(spark, a=2, e=2),
            deletes=make_stock_df(spark, a=0, b=0, c=0),
        )
    with layer.release() as release:
        assert to_multiset(release.append(STOCK, make_stock_df(spark, b=3))) == {
            (3, "b"): 1
        }
        release.merge(
            STOCK, make_stock_df(spark, a=4), deletes=make_stock_df(spark, e=0)
        )
    assert read_table_as_dict(layer.current()) == {"a": 4, "b": 3, "d": 1}


def test_small_writes_preserve_unaffected_files_and_reads_do_not_shuffle(
    spark, as_if_large
):
    table = replace(STOCK, file_rows=100)
    expected = {f"item{n:03}": n for n in range(400)}
    with Layer(spark).release() as release:
        release.replace(
            table,
            make_stock_df(spark, **expected).coalesce(1).sortWithinPartitions("item"),
        )
        files_before = dict(
            release.read(table).select("item", input_file_name()).collect()
        )
        for n in range(40):
            changes = {"item007": -n} if n % 8 == 0 else {f"new{n}": n}
            (release.merge if n % 8 == 0 else release.append)(
                table, make_stock_df(spark, **changes)
            )
            expected |= changes
        entry = release.entry(table)
        release.merge(table, make_stock_df(spark))
    files_after = dict(release.read(table).select("item", input_file_name()).collect())
    assert sum(files_after[item] == path for item, path in files_before.items()) == 300
    assert (read_table_as_dict(release), release.entry(table)) == (expected, entry)
    assert "Exchange" not in get_executed_plan(release.read(table))


@pytest.mark.parametrize("partition_by", [(), ("shelf",), ("shelf", "amount")])
def test_rewritten_files_are_identified_without_per_row_regex(
    spark, tmp_path, partition_by
):
    table = replace(
        STOCK.with_columns(shelf="string"), partition_by=partition_by, file_rows=2
    )
    rows = [
        (1, f"item{n}", shelf)
        for n, shelf in enumerate(["a/b", "it's 5%", "a\\b", None, "kept"] * 2)
    ]
    updated_rows = [(2, item, shelf) for _, item, shelf in rows[:4]]
    with Layer(
        spark, str(tmp_path / "a layer")
    ).release() as release, written_plans() as plans:
        release.replace(table, create_local_df(spark, rows, table.schema).coalesce(1))
        updates_df = create_local_df(spark, updated_rows, table.schema)
        release.update(table, updates_df.select("item"), updates_df)
    assert release.entry(table).retired
    assert to_multiset(release.read(table)) == Counter([*updated_rows, *rows[4:]])
    assert not any(
        "regexp_extract" in plan
        for plan in (*plans, get_executed_plan(release.read(table)))
    )


def test_small_key_set_is_pushed_down_to_large_table_scan(spark):
    stock_df = materialize(make_stock_df(spark, **{f"item{n}": n for n in range(2000)}))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "2000",
            "spark.sql.maxMetadataStringLength": "999",
        },
    ):
        single_key_df = prefilter_by_keys(
            stock_df, make_stock_df(spark, item7=0), ["item"]
        )
        key_range_df = prefilter_by_keys(
            stock_df,
            make_stock_df(spark, **{f"item{n}": 0 for n in range(100, 140)}),
            ["item"],
        )
        assert "EqualTo(item,item7)" in get_executed_plan(single_key_df)
        assert (
            "GreaterThanOrEqual(item,item100), LessThanOrEqual(item,item139)"
            in get_executed_plan(key_range_df)
        )
    assert (single_key_df.count(), key_range_df.count()) == (1, 40)


def test_append_compaction_limits_folder_count_and_skips_largest_folder(
    spark, monkeypatch
):
    monkeypatch.setattr(layer_module, "MAX_FOLDERS", 4)
    large_batch = {f"large{n}": n for n in range(5000)}
    with Layer(spark).release() as release:
        release.append(STOCK, make_stock_df(spark, **large_batch))
        (first_folder,) = release.entry(STOCK).folders
        for n in range(7):
            assert to_multiset(
                release.append(STOCK, make_stock_df(spark, **{str(n): n}))
            ) == {(n, str(n)): 1}
    assert read_table_as_dict(release) == large_batch | {str(n): n for n in range(7)}
    assert len(release.entry(STOCK).folders) == 4
    assert first_folder in release.entry(STOCK).folders


def test_first_free_id_exceeds_all_stored_ids(spark):
    table = Table("numbered", {"id": "bigint"}, key=("id",))
    layer = Layer(spark)
    start_ids = []
    for ids in ([-1], [1, 7], [], [8, 500]):
        with layer.release() as release:
            start_ids.append(release.first_free_id(table))
            release.append(table, create_local_df(spark, list(zip(ids)), table.schema))
    assert [*start_ids, layer.release().first_free_id(table)] == [1, 1, 8, 8, 501]


def test_only_superseded_folders_count_as_stale(spark, tmp_path):
    layer = Layer(spark, str(tmp_path))
    (tmp_path / "notes" / "v1-mine").mkdir(parents=True)
    with layer.release() as first_release:
        first_release.replace_all(
            [
                (STOCK, make_stock_df(spark, a=1)),
                (SPARE_STOCK, make_stock_df(spark, a=1)),
            ]
        )
    with layer.release() as second_release:
        second_release.replace(STOCK, make_stock_df(spark, a=2))
        second_release.merge(SPARE_STOCK, make_stock_df(spark, b=2))
    layer.release().replace(STOCK, make_stock_df(spark, unpublished=3))
    assert layer.stale_folders() == [
        f"file:{tmp_path}/{folder}" for folder in first_release.entry(STOCK).folders
    ]


def test_catalog_views_show_appends_merges_and_deletes_to_other_sessions(
    spark, tmp_path
):
    with Layer(spark, str(tmp_path)).release() as release:
        release.declare(SPARE_STOCK)
        release.append(STOCK, make_stock_df(spark, a=1, b=1))
        release.append(STOCK, make_stock_df(spark, c=1))
        register_views(release, "shop")
        assert spark.table("shop.stock").count() == 3
        release.merge(STOCK, make_stock_df(spark, a=2, d=2))
        release.delete(STOCK, make_stock_df(spark, b=0, d=0))
    register_views(release, "shop")
    other_session = spark.newSession()
    assert (
        dict(other_session.sql("SELECT item, amount FROM shop.stock").collect())
        == read_table_as_dict(release)
        == {"a": 2, "c": 1}
    )
    assert (
        other_session.table("shop.spare").count(),
        dict(other_session.table("shop.spare").dtypes),
    ) == (0, SPARE_STOCK.columns)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (materialized_df,) = run_in_parallel(
            spark, [lambda: materialize(spark.range(3))]
        )
        path = materialized_df.inputFiles()[0]
        assert Path(path.removeprefix("file:")).is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not files.exists(spark, path)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///c"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///c"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
