"""Tests for loading delivered files. The corrupt lines are synthetic test data."""

from __future__ import annotations

import gzip
from collections import Counter
from decimal import Decimal

import pytest

from reelmart.operators.constraints import ConstraintError
from reelmart.plans import loading
from reelmart.plans.queries.loads import load_ratings_files, load_verify_encoding
from reelmart.sources.layer import Layer
from reelmart.sources.raw import DUMP_LINES
from tests.samples import EDGE_CASE_FILES, delivery
from tests.support import to_multiset, make_dataframe, settings, written_plans


def lines(spark, files):
    return make_dataframe(spark, DUMP_LINES, delivery(files))


def test_bad_lines_report_first_failed_check(spark):
    assert set(
        to_multiset(
            loading.find_bad_lines(lines(spark, EDGE_CASE_FILES)),
            "file_name",
            "line_no",
            "reason",
            "field_no",
        )
    ) == {
        ("basics-2", 1, "bad_value", 6),
        ("basics-2", 3, "duplicate_key", None),
        ("basics-3", 1, "duplicate_key", None),
        ("basics-3", 2, "null_key", None),
        ("basics-3", 3, "bad_value", 5),
        ("ratings-2", 1, "bad_value", 2),
        ("ratings-2", 2, "bad_value", 3),
        ("ratings-2", 3, "field_count", None),
        ("ratings-2", 4, "bad_value", 2),
        ("ratings-2", 5, "field_count", None),
        ("akas-2", 2, "bad_value", 2),
        ("akas-2", 3, "bad_value", 8),
        ("akas-2", 4, "bad_value", 2),
    }


def test_load_is_resumable_and_idempotent(spark):
    files = {
        f"ratings-{n}": [f"tt{n}a|1|1", f"tt{n}b|2|{'x' if n % 4 == 0 else 2}"]
        for n in range(12)
    }
    lines_df = lines(spark, files)
    raw_layer = Layer(spark)
    partial_snapshot = next(
        loading.load_in_steps(lines_df, raw_layer, ["ratings"], commits=3)
    )
    assert 0 < partial_snapshot.read(loading.LEDGER).count() < len(files)

    final_snapshot = loading.load_delivery(lines_df, raw_layer, ["ratings"])
    ledger = to_multiset(
        loading.reconcile_ledger(final_snapshot),
        "line_count",
        "bad_lines",
        "status",
        "rows_stored",
    )
    assert ledger == {(2, 0, "loaded", 2): 9, (2, 1, "refused", 0): 3}
    assert to_multiset(final_snapshot.read(loading.QUARANTINE), "line_text") == Counter(
        (f"tt{n}b\t2\tx",) for n in (0, 4, 8)
    )
    assert (
        loading.load_delivery(lines_df, raw_layer, ["ratings"]).number
        == final_snapshot.number
    )


def test_incremental_load_accepts_corrected_file_and_rejects_duplicate_key(spark):
    raw_layer = Layer(spark)
    loading.load_delivery(
        lines(spark, {"ratings-1": ["tt1|1|1"], "ratings-2": ["tt2|two|2"]}),
        raw_layer,
        ["ratings"],
    )
    next_delivery_df = lines(
        spark, {"ratings-2": ["tt2|2|2"], "ratings-3": ["tt3|3|3", "tt1|9|9"]}
    )
    snapshot = loading.load_delivery(next_delivery_df, raw_layer, ["ratings"])
    assert to_multiset(snapshot.read("title_ratings"), "tconst", "numvotes") == Counter(
        [("tt1", 1), ("tt2", 2)]
    )
    assert to_multiset(loading.get_rejected_files(snapshot), "file_name") == {
        ("ratings-3",): 1
    }


def test_detects_duplicate_key_across_deliveries_regardless_of_escaping(spark):
    raw_layer = Layer(spark)
    for name, key in (("ratings-1", r"tt\t\\1"), ("ratings-2", r"tt\t\\\1")):
        snapshot = loading.load_delivery(
            lines(spark, {name: [f"{key}|1|0000000000001"]}), raw_layer, ["ratings"]
        )
    assert to_multiset(snapshot.read("title_ratings"), "tconst", "numvotes") == {
        ("tt\t\\1", 1): 1
    }
    assert to_multiset(loading.get_rejected_files(snapshot), "file_name") == {
        ("ratings-2",): 1
    }


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "title.akas 1+%.tsv": [f"línea {n}" for n in range(400)],
        "title.basics.tsv": ["a\rb", "", "c"],
        "notes.txt": ["d"],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(
            "".join(f"{line}\r\n" for line in content).encode()
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        rows = loading.read_delivery(spark, str(tmp_path)).orderBy("line_id").collect()
    datasets = {
        "notes.txt": None,
        "title.akas 1+%.tsv": "akas",
        "title.basics.tsv": "basics",
    }
    expected = [
        (datasets[name], name, *line)
        for name in datasets
        for line in enumerate(files[name], 1)
    ]
    assert [row[1:] for row in rows] == expected


def test_loads_directory_of_plain_and_gzip_files(spark, tmp_path):
    (tmp_path / "one.tsv").write_text(
        "tt1\t7.123456789012345678\t+007\ntt\\t2\t\\N\t\\N"
    )
    (tmp_path / "three.tsv.gz").write_bytes(gzip.compress(b"tt3\t3\t3\n"))
    (tmp_path / "two.tsv").write_text("tt4\t4\t4\ntt1\t1\t1\n")
    assert to_multiset(load_ratings_files(spark, str(tmp_path))) == Counter(
        [
            ("tt1", Decimal("7.123456789012345678"), 7),
            ("tt\t2", None, None),
            ("tt3", Decimal(3), 3),
        ]
    )


def test_duplicate_key_after_unescaping_rejects_basics_file_and_fails_ratings_load(
    spark,
):
    non_key_fields = r"|movie|x|x|0|1|\N|1|x"
    lines_df = lines(
        spark,
        {
            "ratings-1": ["tt1|1|1", r"tt\1|2|2"],
            "basics-1": [f"tt1{non_key_fields}"],
            "basics-2": [rf"tt\1{non_key_fields}"],
        },
    )
    assert loading.find_bad_lines(lines_df).isEmpty()
    snapshot = loading.load_delivery(lines_df, Layer(spark), ["basics"])
    assert to_multiset(loading.get_rejected_files(snapshot), "file_name") == {
        ("basics-2",): 1
    }
    with pytest.raises(ConstraintError, match="repeats 'tt1'"):
        loading.load_delivery(lines_df, Layer(spark), ["ratings"])


def test_every_file_in_directory_is_loaded_or_reported(spark, tmp_path):
    names = [
        "_ratings2.tsv",
        ".ratings",
        "basics_ratings.tsv",
        "_late/[a]{b}*.tsv",
        "title.akas.tsv",
    ]
    (tmp_path / "in/_late").mkdir(parents=True)
    for index, name in enumerate(names):
        (tmp_path / "in" / name).write_text(f"tt{index}\t1\t{index}\n")
    for name in ("empty.tsv", "_SUCCESS"):
        (tmp_path / "in" / name).touch()
    ratings_df = load_ratings_files(spark, str(tmp_path / "in"), str(tmp_path / "raw"))
    assert to_multiset(ratings_df, "numvotes") == Counter(zip(range(4)))
    ledger_df = Layer(spark, str(tmp_path / "raw")).current().read(loading.LEDGER)
    expected_loaded = [
        ("ratings", name, "loaded") for name in [*names[:4], "empty.tsv"]
    ]
    assert to_multiset(ledger_df, "dataset", "file_name", "status") == Counter(
        [*expected_loaded, ("unassigned", "title.akas.tsv", "refused")]
    )


def test_rejects_files_with_invalid_utf8(spark, tmp_path):
    files = {
        "fine": "tt�\t1\t1\ntté\t1\t1\r\n".encode(),
        "latin": b"tt1\t1\t1\ntt\xe9\t1\t1\r\n\xff\xfe\nshort\n",
        "surrogate": b"tt\xed\xa0\x80\t1\t1\n",
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    report_df = load_verify_encoding(
        spark, str(tmp_path / "in"), str(tmp_path / "raw"), {"*": "ratings"}
    )
    assert sorted(report_df.collect()) == [
        ("ratings", "fine", 2, 0, None, 0, "loaded", 2),
        ("ratings", "latin", 4, 2, 2, 1, "refused", 0),
        ("ratings", "surrogate", 1, 1, 1, 0, "refused", 0),
    ]
    snapshot = Layer(spark, str(tmp_path / "raw")).current()
    assert to_multiset(snapshot.read("title_ratings"), "tconst") == Counter(
        [("tt�",), ("tté",)]
    )
    quarantined_row = (
        snapshot.read(loading.QUARANTINE)
        .filter("file_name = 'latin' AND line_no = 2")
        .first()
    )
    assert (quarantined_row.line_text, quarantined_row.line_bytes) == (
        None,
        b"tt\xe9\t1\t1",
    )


def test_changed_file_is_reported_and_only_reloaded_with_replace_changed(spark):
    raw_layer = Layer(spark)

    def load_ratings(content: list[str], **policy_kwargs) -> tuple[dict, list[str]]:
        lines_df = lines(spark, {"ratings-1": content, "ratings-2": ["tt9|9|9"]})
        snapshot = loading.load_delivery(
            lines_df, raw_layer, ["ratings"], policy=loading.LoadPolicy(**policy_kwargs)
        )
        rejected_files = [
            row.file_name for row in loading.get_rejected_files(snapshot).collect()
        ]
        return (
            dict(snapshot.read("title_ratings").select("tconst", "numvotes").collect()),
            rejected_files,
        )

    initial_votes = {"tt1": 1, "tt2": 2, "tt9": 9}
    assert load_ratings(["tt1|1|1", "tt2|2|2"]) == (initial_votes, [])
    assert load_ratings(["tt1|1|5", "tt3|3|3"]) == (initial_votes, ["ratings-1"])
    assert load_ratings(["tt1|1|5", "tt9|3|3"], replace_changed=True) == (
        initial_votes,
        ["ratings-1"],
    )
    assert load_ratings(["tt1|1|5", "tt3|3|3"], replace_changed=True) == (
        {"tt1": 5, "tt3": 3, "tt9": 9},
        [],
    )


def test_load_delivery_scans_source_twice(spark, odd_source, as_if_large):
    with written_plans() as plans, settings(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ):
        loading.load_delivery(
            loading.read_delivery(spark, odd_source), Layer(spark), ["basics"]
        )
    assert sum(plan.count("dump_lines.parquet") for plan in plans) == 2
