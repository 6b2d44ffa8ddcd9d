"""Read input text files as numbered lines, including hidden and empty files."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
)

from reelmart.operators.joins import spread_join
from reelmart.operators.keys import with_consecutive_ids
from reelmart.runtime import files
from reelmart.runtime.frames import create_local_df, create_empty_df
from reelmart.runtime.scratch import materialize, scratch_path
from reelmart.sources.raw import DUMP_LINES

# Number of line ids reserved for each file split.
_IDS_PER_SPLIT = 2**33
# Marker and checksum files that Spark and Hadoop write alongside data files.
_MARKER_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc")
_FILE_SYSTEM_PATTERN = r"^[^/]*(//[^/]*)?"


class DeliveredFile(NamedTuple):
    """An input file: its ``path``, the ``name`` used in reports, and its ``dataset`` if known."""

    path: str
    name: str
    dataset: str | None


def list_data_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, str]]:
    """Recursively yield the full path and relative path of every data file under ``folder``."""
    root = files.qualify_path(spark, folder)
    for path in files.walk_files(spark, root):
        if not _MARKER_FILE_PATTERN.fullmatch(path.rpartition("/")[2]):
            yield path, (
                path.rpartition("/")[2]
                if path == root
                else path.removeprefix(f"{root}/")
            )


def _copy_if_hidden(spark: SparkSession, path: str) -> str:
    """Return a readable path. Spark ignores names starting with a dot or an underscore, so such files are copied."""
    name = path.rpartition("/")[2]
    if name.startswith((".", "_")):
        copy_path = f"{scratch_path(spark, 'delivery')}/file{name}"
        files.copy(spark, path, copy_path)
        return files.qualify_path(spark, copy_path)
    return files.qualify_path(spark, path)


def read_lines(spark: SparkSession, input_files: Sequence[DeliveredFile]) -> DataFrame:
    """Read files as ``line_id``, ``dataset``, ``file_name``, ``line_no`` and ``line_text``, preserving raw bytes.

    Lines end with LF or CRLF. An empty file produces one row with only ``dataset`` and ``file_name`` set.
    ``line_id`` increases with file name and line number. Large files are read in parallel splits, and line numbers
    are derived from the cumulative line counts of preceding splits to avoid sorting the lines.
    """
    if not input_files:
        return create_empty_df(spark, DUMP_LINES.schema)
    paths = [_copy_if_hidden(spark, file.path) for file in input_files]
    file_records = [
        (re.sub(_FILE_SYSTEM_PATTERN, "", path), file.name, file.dataset)
        for path, file in zip(paths, input_files)
    ]
    files_df = create_local_df(
        spark, file_records, "path string, file_name string, dataset string"
    )

    line_text = expr(
        "if(endswith(value, '\\r'), string(substr(binary(value), 1, octet_length(value) - 1)), value)"
    )
    lines = materialize(
        spark.read.text(
            [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths], lineSep="\n"
        ).select(
            col("_metadata.file_path").alias("address"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("position"),
            line_text.alias("line_text"),
        )
    )
    split_keys = ["address", "split_start"]
    file_window = Window.partitionBy("address").orderBy("split_start")
    path = url_decode(
        replace(
            regexp_replace("address", _FILE_SYSTEM_PATTERN, ""), lit("+"), lit("%2B")
        )
    )
    splits = lines.groupBy(*split_keys).agg(
        expr("min(position) AS first_position"), expr("count(*) AS size")
    )
    splits = splits.withColumns(
        {"lines_before": F.sum("size").over(file_window) - col("size"), "path": path}
    )
    splits = materialize(splits.join(files_df, "path", "full"))
    numbered_splits = with_consecutive_ids(
        splits, "split_no", ["file_name", *split_keys], start=0
    )
    numbered_lines = spread_join(lines, numbered_splits, split_keys).selectExpr(
        f"split_no * {_IDS_PER_SPLIT} + (position - first_position) + 1 AS line_id",
        "dataset",
        "coalesce(file_name, path) AS file_name",
        "lines_before + (position - first_position) + 1 AS line_no",
        "line_text",
    )
    return numbered_lines.union(DUMP_LINES.conform(splits.filter("size IS NULL")))
