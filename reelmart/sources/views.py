"""Register published tables as views in Spark's catalog, so SQL can query them as ``database.table``."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelmart.runtime import files
from reelmart.sources.layer import Snapshot, exclude_files_sql
from reelmart.sources.tables import quote_identifier


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        args={"name": name, "path": location},
    )


def _non_empty_folders(snapshot: Snapshot, name: str) -> list[str]:
    """Return the folders that contain data. An empty partitioned table has no files to infer a schema from."""
    folders = (f"{snapshot.path}/{folder}" for folder in snapshot.entry(name).folders)
    return [
        folder
        for folder in folders
        if next(files.glob_paths(snapshot.spark, f"{folder}/[^_.]*"), None)
    ]


def _build_select_sql(snapshot: Snapshot, name: str) -> str:
    """Build a SQL query equivalent to ``snapshot.read(name)``."""
    entry = snapshot.entry(name)
    casts = (
        f"CAST({quote_identifier(column)} AS {dtype}) AS {quote_identifier(column)}"
        for column, dtype in snapshot.read(name).dtypes
    )
    columns = ", ".join(casts)
    where_clause = f" WHERE {exclude_files_sql(entry.retired)}" if entry.retired else ""
    scans = (
        f"SELECT {columns} FROM {entry.format}.{quote_identifier(folder)}{where_clause}"
        for folder in _non_empty_folders(snapshot, name)
    )
    return (
        " UNION ALL ".join(scans)
        or f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{entry.schema}>>))"
    )


def register_views(snapshot: Snapshot, database: str) -> None:
    """Create the database if it does not exist, and create or replace one view in it for each table.

    Any session that shares the metastore can query the views without this package. They are pinned to this
    snapshot, so register them again after committing a new version.
    """
    create_database(snapshot.spark, database, f"{snapshot.path}/_database")
    for name in snapshot.table_names:
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{quote_identifier(name)} AS {_build_select_sql(snapshot, name)}"
        )
