"""Source table definitions for the film catalogue, and readers for a folder of ``<table>.parquet`` datasets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelmart.runtime import files
from reelmart.sources.tables import Table

TITLE_BASICS = Table(
    "title_basics",
    {
        "tconst": "string",
        "titletype": "string",
        "primarytitle": "string",
        "originaltitle": "string",
        "isadult": "boolean",
        "startyear": "int",
        "endyear": "int",
        "runtimeminutes": "int",
        "genres": "string",
    },
    key=("tconst",),
)
TITLE_AKAS = Table(
    "title_akas",
    {
        "titleid": "string",
        "ordering": "int",
        "title": "string",
        "region": "string",
        "language": "string",
        "types": "string",
        "attributes": "string",
        "isoriginaltitle": "boolean",
    },
)
TITLE_RATINGS = Table(
    "title_ratings",
    {"tconst": "string", "averagerating": "decimal(38,18)", "numvotes": "int"},
    key=("tconst",),
)

DUMP_LINES = Table(
    "dump_lines",
    {
        "line_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
    key=("line_id",),
)

# Feeds have at-least-once delivery: rows with the same message id (the table's key) are duplicates.
AKAS_FEED = Table(
    "akas_feed",
    {
        "event_id": "bigint",
        "added_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **TITLE_AKAS.columns,
    },
    key=("event_id",),
)
RATINGS_FEED = Table(
    "ratings_feed",
    {
        "reading_id": "bigint",
        "observed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **TITLE_RATINGS.columns,
    },
    key=("reading_id",),
)
# Weekly rating readings for tracked titles, delivered like a feed but from a separate source.
RATINGS_PANEL = RATINGS_FEED.named("ratings_panel")
BASICS_CHANGES = Table(
    "basics_changes",
    {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "change_type": "string",
        **TITLE_BASICS.columns,
    },
    key=("change_id",),
)

TITLE_REDIRECTS = Table(
    "title_redirects",
    {"old_tconst": "string", "new_tconst": "string", "merged_at": "timestamp_ntz"},
    key=("old_tconst",),
)
MEMBER_REQUESTS = Table(
    "member_requests",
    {
        "request_id": "bigint",
        "dim_name": "string",
        "request_type": "string",
        "member_code": "string",
        "new_id": "bigint",
    },
    key=("request_id",),
)


def table_path(source: str, table: Table) -> str:
    return f"{source}/{table.name}.parquet"


def read_table(spark: SparkSession, source: str, table: Table) -> DataFrame:
    """Read ``<source>/<table>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(source, table))


def read_undeclared_tables(
    spark: SparkSession, source: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read additional source tables by name, inferring their schemas from the files."""
    return {name: spark.read.parquet(f"{source}/{name}.parquet") for name in names}


def read_stream(
    spark: SparkSession, source: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<source>/<table>.parquet`` as a stream. If it is a folder, files added later are picked up."""
    reader = spark.readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(source, table)
    # The streaming file source requires a folder or a glob, so a single file is read through a glob matching only it.
    return reader.parquet(
        f"{source}/{{{table.name}}}.parquet" if files.is_file(spark, path) else path
    )
