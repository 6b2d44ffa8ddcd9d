from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.cli import main
from reelmart.plans import suite
from reelmart.registry import discover_queries, get_query_summary
from reelmart.sources.layer import Layer
from tests.samples import make_event
from tests.support import write_source

pytestmark = pytest.mark.usefixtures("spark")


def test_end_to_end_from_tsv_files_to_reports(spark, tmp_path, capsys):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "title.basics.tsv").write_text(
        "tt1\tmovie\tAlpha\tAlpha\t0\t1994\t\\N\t142\tDrama\n"
    )
    (delivery_dir / "title.akas.tsv").write_text("tt1\t1\tAlfa\tBR\tpt\t\\N\t\\N\t0\n")
    # This file is deliberately malformed so that the load rejects it.
    (delivery_dir / "title.ratings.tsv").write_text("tt1\tnine\t10\n")
    feeds_dir = write_source(
        tmp_path / "feeds",
        {"akas_feed": [make_event(1, "tt1", 0, "BR", language="pt")]},
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    assert main(["load", "--delivery", str(delivery_dir), *warehouse_args]) == 0
    assert "title.ratings.tsv" in capsys.readouterr().out
    assert main(["refresh", *warehouse_args]) == 0
    assert main(["stream", "facts", "--feeds", feeds_dir, *warehouse_args]) == 0
    assert main(["compact", *warehouse_args]) == 0
    assert main(["report", "--output", str(tmp_path / "reports"), *warehouse_args]) == 0
    reports = Layer(spark, str(tmp_path / "reports")).current()
    assert set(reports.table_names) == {
        *suite.RESULT_NAMES,
        "genre_region_matrix_wide",
        "genre_region_matrix_legend",
    }
    assert reports.read("top_region_languages").collect() == [("BR", "pt", 2)]

    statement = "SELECT primary_title FROM dim_title WHERE year = :year"
    assert (
        main(["sql", statement, "--parameters", '{"year": 1994}', *warehouse_args]) == 0
    )
    assert "Alpha" in capsys.readouterr().out

    assert main(["export", "--output", str(tmp_path / "export"), *warehouse_args]) == 0
    export_dirs = dict(
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    (titles_file,) = Path(export_dirs["dim_title"].removeprefix("file:")).glob("part-*")
    assert titles_file.read_text() == "1\ttt1\tAlpha\tmovie\t142\t\\N\t\\N\t2\t1\t1\n"


def test_streams_into_star_schema_and_queries_across_layers(small_source, tmp_path):
    path_args = ["--source", small_source, "--warehouse", str(tmp_path / "warehouse")]
    feeds_dir = write_source(
        tmp_path / "feeds", {"akas_feed": [make_event(1, "tt6", 0)]}
    )
    assert main(["refresh", *path_args, "--copy", "title_redirects"]) == 0
    assert main(["stream", "star", "--feeds", feeds_dir, *path_args]) == 0

    statement = """SELECT (SELECT count(*) FROM stage.title_akas) AS staged,
                          (SELECT count(*) FROM stage.title_redirects) AS copied,
                          (SELECT sum(localization_count) FROM dwh.dim_title) AS published"""
    database_args = ["--database", "staging", "stage", "--database", "star", "dwh"]
    assert (
        main(
            [
                "sql",
                statement,
                *database_args,
                *path_args[2:],
                "--output",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "result").to_pylist() == [
        {"staged": 8, "copied": 0, "published": 9}
    ]


def test_run_writes_query_result_without_overwriting(small_source, tmp_path):
    command = [
        "run",
        "top_regions",
        "--source",
        small_source,
        "--output",
        str(tmp_path / "result"),
    ]
    assert [main(command), main(command)] == [0, 1]
    assert pq.read_table(tmp_path / "result").to_pydict() == {
        "region_name": ["US", "JP"],
        "localized_count": [3, 1],
    }


def test_failed_refresh_returns_nonzero_exit_code(tmp_path):
    assert (
        main(
            [
                "refresh",
                "--source",
                str(tmp_path / "absent"),
                "--warehouse",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_documentation_describes_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    documented = dict(re.findall(r"^\| `(\w+)`[ *]* \| (.*) \|$", text, re.MULTILINE))
    assert documented == {
        name: get_query_summary(query).replace("``", "`")
        for name, query in discover_queries().items()
    }
