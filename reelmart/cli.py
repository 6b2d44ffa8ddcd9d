"""Command-line interface. A failed command exits with status 1 and never publishes a partial write."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmart.model.catalogue import Catalogue
from reelmart.model.star import STAR_TABLES
from reelmart.model.warehouse import Warehouse
from reelmart.plans import (
    export,
    incremental,
    loading,
    redirects,
    refresh,
    snapshots,
    staging,
    suite,
)
from reelmart.registry import discover_queries, writes_tables, get_query_summary
from reelmart.runtime.session import build_session
from reelmart.sources.feeds import Feeds
from reelmart.sources.jdbc import CONNECTIONS, Database
from reelmart.sources.layer import Layer
from reelmart.sources.raw import (
    AKAS_FEED,
    RATINGS_FEED,
    TITLE_REDIRECTS,
    read_stream,
    read_table,
    read_undeclared_tables,
)
from reelmart.streaming import facts

log = logging.getLogger("reelmart")

PARTIAL_STREAMS = {
    "facts": (AKAS_FEED, facts.stream_facts),
    "ratings": (RATINGS_FEED, facts.stream_ratings),
}


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _open_catalogue_and_warehouse(
    spark: SparkSession, args: Namespace
) -> tuple[Catalogue, Warehouse]:
    warehouse = Warehouse(spark, args.warehouse)
    catalogue = (
        Catalogue.read(spark, args.source)
        if args.source
        else Catalogue.stored_in(warehouse.raw.current())
    )
    return catalogue, warehouse


def _run(spark: SparkSession, args: Namespace) -> None:
    """run a named query on a folder of source tables"""
    query_kwargs = {"target": args.target} if args.target else {}
    _write_or_show(
        discover_queries()[args.name](spark, args.source, **query_kwargs), args
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """load delivered text files into the raw layer and show the rejected files"""
    lines = loading.read_delivery(spark, args.delivery, named=dict(args.dataset))
    policy = loading.LoadPolicy(
        unescaped_keys=loading.ALL_DATASETS, replace_changed=args.replace_changed
    )
    raw = loading.load_delivery(
        lines, Warehouse(spark, args.warehouse).raw, commits=args.commits, policy=policy
    )
    _write_or_show(loading.get_rejected_files(raw), args)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """stage movies from a relational database and rebuild the star schema"""
    options = json.loads(Path(args.options).read_text()) if args.options else {}
    warehouse = Warehouse(spark, args.warehouse)
    database = Database(args.url, options, args.schema)
    staged = staging.stage_from_database(
        database, warehouse.staging, dict(args.split), args.connections
    )
    refresh.build_star(staged, warehouse)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """stage the movies and rebuild the star schema"""
    refresh.refresh_star(
        *_open_catalogue_and_warehouse(spark, args),
        read_undeclared_tables(spark, args.source, args.copy),
    )


def _update(spark: SparkSession, args: Namespace) -> None:
    """apply the three change feeds to the published star schema"""
    catalogue, warehouse = _open_catalogue_and_warehouse(spark, args)
    incremental.update_star(catalogue, Feeds.read(spark, args.feeds), warehouse)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """stream the feeds into the whole star schema, or only its facts or ratings"""
    if args.what == "star":
        catalogue, warehouse = _open_catalogue_and_warehouse(spark, args)
        feeds = Feeds.stream(spark, args.feeds, args.files_per_batch)
        query = facts.stream_star(catalogue, feeds, warehouse, args.every)
    else:
        feed, start_stream = PARTIAL_STREAMS[args.what]
        messages = read_stream(spark, args.feeds, feed, args.files_per_batch)
        query = start_stream(messages, Warehouse(spark, args.warehouse), args.every)
    query.awaitTermination()


def _merge(spark: SparkSession, args: Namespace) -> None:
    """merge redirected title ids into their target films in the published star schema"""
    catalogue, warehouse = _open_catalogue_and_warehouse(spark, args)
    redirects.apply_redirects(
        catalogue, read_table(spark, args.feeds, TITLE_REDIRECTS), warehouse
    )


def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """write end-of-day snapshots of every film for the given dates to the 'snapshots' layer"""
    catalogue, warehouse = _open_catalogue_and_warehouse(spark, args)
    snapshots.backfill_snapshots(
        catalogue,
        Feeds.read(spark, args.feeds),
        args.dates,
        warehouse.layer("snapshots"),
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """export the published star schema as bulk-load files and list each table's folder in load order"""
    exported = export.export_star(
        Warehouse(spark, args.warehouse), Layer(spark, args.output)
    )
    for name, folder in export.exported_folders(exported).items():
        print(f"{name}\t{folder}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """compact the star schema tables, merging in incremental and streaming writes"""
    with Warehouse(spark, args.warehouse).star.release() as release:
        for table in STAR_TABLES:
            release.compact(table)


def _stale(spark: SparkSession, args: Namespace) -> None:
    """list a layer's superseded folders, which may be removed once nothing reads them"""
    for folder in Warehouse(spark, args.warehouse).layer(args.layer).stale_folders():
        print(folder)


def _report(spark: SparkSession, args: Namespace) -> None:
    """write the audits and standard reports for the published star schema and show the load audit"""
    results = suite.run_reports(
        *_open_catalogue_and_warehouse(spark, args), Layer(spark, args.output)
    )
    results.read("audit_warehouse_load").show(truncate=False)


def _register(spark: SparkSession, args: Namespace) -> None:
    """register layers as databases of views in the Spark catalog"""
    Warehouse(spark, args.warehouse).register(dict(args.database))


def _sql(spark: SparkSession, args: Namespace) -> None:
    """run SQL against the published star schema"""
    _register(spark, args)
    _write_or_show(
        Warehouse(spark, args.warehouse)
        .published_star()
        .sql(args.statement, args.parameters),
        args,
    )


def _parser() -> argparse.ArgumentParser:
    warehouse, source, feeds, output, databases = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument("--warehouse", required=True, help="the warehouse's folder")
    source.add_argument(
        "--source", help="folder of source tables (default: the warehouse's raw layer)"
    )
    feeds.add_argument("--feeds", required=True, help="folder of feed tables")
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    databases.add_argument(
        "--database",
        **pair_kwargs,
        metavar=("LAYER", "NAME"),
        help="a layer and its name in SQL",
    )

    parser = argparse.ArgumentParser(
        prog="reelmart", description="A film-localization data warehouse on PySpark."
    )
    parser.add_argument(
        "--master", help="Spark master URL (default: that of spark-submit, or local)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, output)
    run.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a query that 'list' shows",
    )
    run.add_argument("--source", required=True, help="folder of source tables")
    run.add_argument(
        "--target",
        help="where a query that stores tables publishes them (default: scratch space)",
    )
    load = add_command("load", _load, warehouse, output)
    load.add_argument("--delivery", required=True, help="folder of tab-separated files")
    load.add_argument(
        "--commits", type=int, default=1, help="publish the files in this many groups"
    )
    load.add_argument(
        "--dataset",
        **pair_kwargs,
        metavar=("PATTERN", "NAME"),
        help="the dataset of the files that match",
    )
    load.add_argument(
        "--replace-changed",
        action="store_true",
        help="load a changed file in place of its old rows",
    )
    extract = add_command("extract", _extract, warehouse)
    extract.add_argument("--url", required=True, help="JDBC URL")
    extract.add_argument(
        "--schema", help="the database schema that holds the source tables"
    )
    extract.add_argument(
        "--options", help="JSON file of JDBC options, such as user and password"
    )
    extract.add_argument(
        "--connections", type=int, default=CONNECTIONS, help="parallel reads per table"
    )
    extract.add_argument(
        "--split",
        **pair_kwargs,
        metavar=("TABLE", "SQL"),
        help="integer expression that divides a read",
    )
    rebuild = add_command("refresh", _refresh, warehouse, source)
    rebuild.add_argument(
        "--copy",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="tables of --source to stage whole",
    )
    add_command("update", _update, warehouse, source, feeds)
    stream = add_command("stream", _stream, warehouse, source, feeds)
    stream.add_argument("what", choices=["star", *PARTIAL_STREAMS])
    stream.add_argument(
        "--every",
        help="poll at this interval, such as '1 minute' (default: catch up and stop)",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most feed files to take in one batch"
    )
    add_command("merge", _merge, warehouse, source, feeds)
    snapshot = add_command("snapshot", _snapshot, warehouse, source, feeds)
    snapshot.add_argument(
        "dates", nargs="+", type=date.fromisoformat, help="days such as 2025-01-31"
    )
    add_command("export", _export, warehouse).add_argument(
        "--output", required=True, help="folder that gets the files"
    )
    add_command("compact", _compact, warehouse)
    add_command("stale", _stale, warehouse).add_argument(
        "layer", help="such as raw, staging or star"
    )
    report = add_command("report", _report, warehouse, source)
    report.add_argument(
        "--output", required=True, help="folder that gets one table per result"
    )
    add_command("register", _register, warehouse, databases)
    sql = add_command("sql", _sql, warehouse, output, databases)
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        help="JSON object with a value for each :name in the statement",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:32}{get_query_summary(query)}")
        return 0
    if (
        args.command == "run"
        and args.target
        and not writes_tables(discover_queries()[args.name])
    ):
        parser.error(f"{args.name} stores nothing, so it takes no --target")
    if args.command == "refresh" and args.copy and not args.source:
        parser.error("--copy needs --source")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except Exception:
        log.exception("%s failed", args.command)
        return 1
    return 0
