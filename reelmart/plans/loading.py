"""Load delivered text files into the raw layer. Each file loads atomically: one bad line rejects the whole file.

A delivery is read twice: once to validate every line, and once to parse the lines of the accepted files.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from reelmart.functions.text import NULL_MARKER, unescaped
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.joins import spread_join
from reelmart.runtime import files
from reelmart.runtime.frames import union_all
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize
from reelmart.sources import tsv
from reelmart.sources.layer import Layer, Release, Snapshot
from reelmart.sources.raw import (
    DUMP_LINES,
    TITLE_AKAS,
    TITLE_BASICS,
    TITLE_RATINGS,
    read_table,
    table_path,
)
from reelmart.sources.tables import Table
from reelmart.sources.text_files import DeliveredFile, list_data_files, read_lines

log = logging.getLogger(__name__)

DATASET_TABLES = {"akas": TITLE_AKAS, "basics": TITLE_BASICS, "ratings": TITLE_RATINGS}
ALL_DATASETS = tuple(DATASET_TABLES)
# Placeholder dataset in the ledger for files that match none of the datasets being loaded.
UNASSIGNED = "unassigned"

FILE_KEY = ["dataset", "file_name"]
LEDGER = Table(
    "load_ledger",
    {
        "dataset": "string",
        "file_name": "string",
        "line_count": "bigint",
        "bad_lines": "bigint",
        "status": "string",
        "undecodable_lines": "bigint",  # number of bad lines that are not valid UTF-8
        "first_undecodable": "bigint",
        "fingerprint": "bigint",  # checksum of the lines that were checked
        "changed": "boolean",  # whether a loaded file was redelivered with different content that was not loaded
    },
    key=tuple(FILE_KEY),
    defaults={"changed": "false"},
)
# Lines that are not valid UTF-8 are stored in ``line_bytes`` instead of as text.
QUARANTINE = Table(
    "quarantine",
    {
        **DUMP_LINES.columns,
        "reason": "string",
        "field_no": "int",
        "line_bytes": "binary",
    },
)


@dataclass(frozen=True)
class LoadPolicy:
    """Options for duplicate key detection and for handling changed files.

    Within a delivery, keys are compared as raw text, except for datasets in ``unescaped_keys``, whose keys are
    unescaped first. Two escaped forms of the same key therefore reject the later file in those datasets, and fail the
    load's final key constraint check in the others. With ``replace_changed``, a loaded file that is redelivered with
    different content replaces its existing rows; otherwise it is only reported.
    """

    unescaped_keys: Collection[str] = ("basics",)
    replace_changed: bool = False


RAW_KEY_POLICY = LoadPolicy(unescaped_keys=())


def raw_table(dataset: str) -> Table:
    """Return the target table for a dataset, with a ``file_name`` column recording each row's source file."""
    return DATASET_TABLES[dataset].with_columns(file_name="string")


def _infer_dataset(
    name: str, datasets: Sequence[str], named: Mapping[str, str]
) -> str | None:
    if name.endswith("._COPYING_"):  # Hadoop's suffix for an incomplete upload
        return None
    overrides = [
        dataset
        for pattern, dataset in named.items()
        if name == pattern or fnmatchcase(name, pattern)
    ]
    candidates = (
        overrides[:1]
        or re.findall("|".join(ALL_DATASETS), name)
        or (datasets if len(datasets) == 1 else ())
    )
    return next((dataset for dataset in candidates if dataset in datasets), None)


def read_delivery(
    spark: SparkSession,
    source_dir: str,
    datasets: Sequence[str] = ALL_DATASETS,
    named: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a delivery's lines from the directory's ``dump_lines`` table if present, else from all files recursively.

    A file's dataset is looked up in ``named`` by file name or by a glob pattern such as ``v*.tsv``. The fallback is the
    first of ``datasets`` to appear in the file name, or the only requested dataset if the name contains no known one.
    Otherwise the dataset is null, and the load reports the file as unassigned.
    """
    if files.exists(spark, table_path(source_dir, DUMP_LINES)):
        return read_table(spark, source_dir, DUMP_LINES)
    resolve_dataset = partial(_infer_dataset, datasets=datasets, named=named or {})
    return read_lines(
        spark,
        [
            DeliveredFile(path, name, resolve_dataset(name))
            for path, name in list_data_files(spark, source_dir)
        ],
    )


def _filter_by_dataset(df: DataFrame, dataset: str) -> DataFrame:
    return df.filter(col("dataset") == dataset)


def _validate_lines(lines: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Materialize each line's hash and any error or ``key``. Keep the text only if the line may be quarantined."""
    dataset = col("dataset")
    parse_error = coalesce(
        *(
            when(dataset == name, tsv.line_parse_error(DATASET_TABLES[name]))
            for name in datasets
        )
    )
    key = when(
        dataset.isin([name for name in datasets if DATASET_TABLES[name].key]),
        tsv.first_field(),
    )
    checked_lines = lines.filter(dataset.isin(*datasets) | dataset.isNull())
    checked_lines = checked_lines.select(
        *DUMP_LINES.columns, key.alias("key"), inline(array(parse_error))
    )
    checked_lines = checked_lines.withColumn(
        "reason", coalesce("reason", when(col("key") == NULL_MARKER, "null_key"))
    )
    output_columns = {
        "dataset": coalesce(dataset, lit(UNASSIGNED)),
        "key": expr("if(reason IS NULL, key, NULL)"),
        "line_text": expr(
            "if(coalesce(reason != 'bad_encoding', key IS NOT NULL), line_text, NULL)"
        ),
        "line_bytes": expr("if(reason = 'bad_encoding', binary(line_text), NULL)"),
        "line_hash": xxhash64("line_no", "line_text"),
    }
    return materialize(checked_lines.withColumns(output_columns))


def _select_bad_lines(
    checked_lines: DataFrame,
    datasets: Sequence[str],
    policy: LoadPolicy,
    existing_keys: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return malformed lines and lines whose key already appears on an earlier line or in ``existing_keys``."""
    malformed = QUARANTINE.conform(checked_lines.filter("reason IS NOT NULL"))
    if not any(DATASET_TABLES[name].key for name in datasets):
        return malformed
    raw_key = when(col("dataset").isin(list(policy.unescaped_keys)), "").otherwise(
        col("key")
    )
    keyed_lines = checked_lines.filter("key IS NOT NULL").withColumns(
        {"spelling": raw_key, "key": unescaped(col("key"))}
    )
    key_stats = keyed_lines.groupBy("dataset", "key", "spelling").agg(
        expr("min(line_id) AS first_line"), expr("count(*) AS claims")
    )
    if existing_keys:
        key_stats = key_stats.join(
            union_all(existing_keys).withColumn("taken", lit(True)),
            ["dataset", "key"],
            "left",
        )
        key_stats = key_stats.withColumn(
            "first_line", expr("if(taken, NULL, first_line)")
        )
    duplicate_keys = materialize(key_stats.filter("claims > 1 OR first_line IS NULL"))
    duplicate_lines = spread_join(
        keyed_lines, duplicate_keys, ["dataset", "key", "spelling"]
    ).filter("NOT line_id <=> first_line")
    return malformed.union(
        QUARANTINE.conform(duplicate_lines.withColumn("reason", lit("duplicate_key")))
    )


def find_bad_lines(
    lines: DataFrame,
    datasets: Sequence[str] = ALL_DATASETS,
    policy: LoadPolicy = RAW_KEY_POLICY,
) -> DataFrame:
    """Return every line that would cause its file to be rejected, with the first ``reason`` that applies.

    The reasons are 'bad_encoding', 'field_count', 'bad_value' (with the ``field_no``), 'null_key' and 'duplicate_key'.
    Lines that repeat the key of an earlier well-formed line are duplicates, even if that line's file is rejected, so a
    file's status does not depend on the load order.
    """
    return _select_bad_lines(_validate_lines(lines, datasets), datasets, policy)


def _compute_file_statuses(
    delivered_files: DataFrame, bad_lines: DataFrame
) -> DataFrame:
    error_stats = bad_lines.groupBy(*FILE_KEY).agg(
        expr("count(*) AS bad_lines"),
        expr("count_if(reason = 'bad_encoding') AS undecodable_lines"),
        expr("min(if(reason = 'bad_encoding', line_no, NULL)) AS first_undecodable"),
    )
    file_stats = delivered_files.join(error_stats, FILE_KEY, "left").fillna(
        0, ["bad_lines", "undecodable_lines"]
    )
    return file_stats.withColumn(
        "status",
        expr(f"if(bad_lines = 0 AND dataset != '{UNASSIGNED}', 'loaded', 'refused')"),
    )


def _read_existing_keys(
    snapshot: Snapshot, dataset: str, replaced_files: DataFrame
) -> DataFrame:
    """Read the keys in a raw table, excluding rows loaded from ``replaced_files``."""
    table = raw_table(dataset)
    file_names = _filter_by_dataset(replaced_files, dataset).select("file_name")
    retained = spread_join(
        snapshot.read(table).select(*table.key, "file_name"),
        file_names,
        "file_name",
        "left_anti",
    )
    return retained.select(lit(dataset).alias("dataset"), col(*table.key).alias("key"))


def _plan_file_actions(
    checked_lines: DataFrame,
    snapshot: Snapshot,
    datasets: Sequence[str],
    policy: LoadPolicy,
) -> tuple[DataFrame, DataFrame]:
    """Return the new or changed ledger entries, each with its required ``action``, and the bad lines."""
    file_aggs = expr("count(line_id) AS line_count"), expr(
        "bit_xor(line_hash) AS fingerprint"
    )
    delivered_files = checked_lines.groupBy(*FILE_KEY).agg(*file_aggs)
    if not snapshot.is_written(LEDGER):
        bad_lines = _select_bad_lines(checked_lines, datasets, policy)
        entries = LEDGER.conform(_compute_file_statuses(delivered_files, bad_lines))
        return (
            materialize(
                entries.withColumn(
                    "action", expr("if(status = 'loaded', 'load', 'report')")
                )
            ),
            bad_lines,
        )

    ledger = snapshot.read(LEDGER)
    entry = struct(*LEDGER.columns)
    loaded_files = ledger.filter("status = 'loaded'").select(
        *FILE_KEY, entry.alias("old")
    )
    delivered_files = materialize(delivered_files.join(loaded_files, FILE_KEY, "left"))
    is_new = col("old").isNull()
    is_changed = expr("fingerprint != old.fingerprint")
    is_replaced = is_changed & policy.replace_changed
    existing_keys = [
        _read_existing_keys(snapshot, name, delivered_files.filter(is_replaced))
        for name in datasets
        if DATASET_TABLES[name].key
    ]
    pending_lines = spread_join(
        checked_lines,
        delivered_files.filter(is_new | is_replaced).select(FILE_KEY),
        FILE_KEY,
        "left_semi",
    )
    bad_lines = _select_bad_lines(pending_lines, datasets, policy, existing_keys)

    # A loaded file keeps its ledger entry and rows unless a new version of it is accepted.
    is_accepted = (is_new | is_replaced) & (col("status") == "loaded")
    outcome_columns = {
        "entry": when(is_new | is_accepted, entry).otherwise(
            col("old").withField("changed", is_changed)
        ),
        "action": when(~is_accepted, "report")
        .when(is_new, "load")
        .otherwise("replace"),
    }
    entries = (
        _compute_file_statuses(delivered_files, bad_lines)
        .withColumn("changed", lit(False))
        .withColumns(outcome_columns)
    )
    updates = entries.join(ledger.select(entry.alias("entry")), "entry", "left_anti")
    return (
        materialize(
            _drop_superseded_unassigned(updates.select("entry.*", "action"), ledger)
        ),
        bad_lines,
    )


def _drop_superseded_unassigned(
    entries: DataFrame, other_entries: DataFrame
) -> DataFrame:
    """Drop the unassigned ``entries`` of files that have a dataset in ``other_entries``."""
    assigned = other_entries.filter(col("dataset") != UNASSIGNED).select(
        lit(UNASSIGNED).alias("dataset"), "file_name"
    )
    return entries.join(assigned, FILE_KEY, "left_anti")


def _commit_files(
    release: Release,
    lines: DataFrame,
    entries: DataFrame,
    bad_lines: DataFrame,
    datasets: Sequence[str],
) -> None:
    def write_dataset(dataset: str) -> None:
        table = raw_table(dataset)
        accepted_files = _filter_by_dataset(entries, dataset).filter(
            "action != 'report'"
        )
        text_lines = (
            _filter_by_dataset(lines, dataset)
            .filter("line_text IS NOT NULL")
            .select("file_name", "line_text")
        )
        text_lines = spread_join(
            text_lines,
            accepted_files.select("file_name"),
            "file_name",
            "left_semi",
            counts=line_counts,
        )
        rows = tsv.decode(text_lines, DATASET_TABLES[dataset], "file_name")
        replaced_files = accepted_files.filter("action = 'replace'")
        if release.is_written(table) and not replaced_files.isEmpty():
            release.update(table, replaced_files, rows, on=["file_name"])
        else:
            release.append(table, rows)
        enforce_constraints(release, [table])

    line_counts = entries.withColumnRenamed("line_count", "count")
    retained_entries = _drop_superseded_unassigned(release.read(LEDGER), entries).join(
        entries, FILE_KEY, "left_anti"
    )
    quarantined = spread_join(
        bad_lines, entries.select(*FILE_KEY), FILE_KEY, "left_semi", counts=line_counts
    )
    run_in_parallel(
        release.spark,
        [
            *(partial(write_dataset, dataset) for dataset in datasets),
            partial(release.append, QUARANTINE, quarantined),
            partial(
                release.replace,
                LEDGER,
                retained_entries.unionByName(entries.drop("action")),
            ),
        ],
    )


def load_in_steps(
    lines: DataFrame,
    raw_layer: Layer,
    datasets: Sequence[str] = ALL_DATASETS,
    commits: int = 1,
    policy: LoadPolicy = LoadPolicy(),
) -> Iterator[Snapshot]:
    """Load a delivery in ``commits`` batches of files, yielding a snapshot of the raw layer after each.

    A batch's rows, bad lines and ledger entries are committed atomically, so an interrupted run loses
    at most one batch, and the next run resumes with the files missing from the ledger. A rejected file is
    revalidated on every delivery, and loads once it has been corrected.
    """
    raw_layer.declare([*map(raw_table, datasets), LEDGER, QUARANTINE])
    pending, bad_lines = _plan_file_actions(
        _validate_lines(lines, datasets), raw_layer.current(), datasets, policy
    )
    num_pending, num_rejected, num_changed = pending.selectExpr(
        "count(*)", "count_if(status = 'refused')", "count_if(changed)"
    ).first()
    message = "%d files to record, of which %d are refused and %d have changed since they were loaded"
    log.log(
        logging.WARNING if num_rejected or num_changed else logging.INFO,
        message,
        num_pending,
        num_rejected,
        num_changed,
    )
    if not num_pending:
        return
    # Keys may have moved between replaced files, so commit all replacements in the first batch.
    file_batch_id = when(col("action") == "replace", 0).otherwise(
        pmod(xxhash64(*FILE_KEY), commits)
    )
    for batch_id in range(commits):
        with raw_layer.release() as release:
            _commit_files(
                release,
                lines,
                pending.filter(file_batch_id == batch_id),
                bad_lines,
                datasets,
            )
        yield release


def load_delivery(
    lines: DataFrame,
    raw_layer: Layer,
    datasets: Sequence[str] = ALL_DATASETS,
    commits: int = 1,
    policy: LoadPolicy = LoadPolicy(),
) -> Snapshot:
    """Run ``load_in_steps`` to completion and return the raw layer's current snapshot."""
    for snapshot in load_in_steps(lines, raw_layer, datasets, commits, policy):
        log.info("published state %d of %s", snapshot.number, raw_layer.path)
    return raw_layer.current()


def get_rejected_files(snapshot: Snapshot) -> DataFrame:
    """Return the files whose latest content was not loaded because they are invalid, unassigned or changed."""
    return (
        snapshot.read(LEDGER)
        .filter("status = 'refused' OR changed")
        .drop("fingerprint")
    )


def reconcile_ledger(snapshot: Snapshot) -> DataFrame:
    """Return the ledger with ``rows_stored``, each file's actual row count in the raw tables."""
    rows = union_all(
        snapshot.read(raw_table(name)).withColumn("dataset", lit(name)).select(FILE_KEY)
        for name in ALL_DATASETS
    )
    row_counts = rows.groupBy(*FILE_KEY).agg(expr("count(*) AS rows_stored"))
    return (
        snapshot.read(LEDGER)
        .join(row_counts, FILE_KEY, "left")
        .fillna(0, ["rows_stored"])
    )


def load_with_encoding_report(lines: DataFrame, raw_layer: Layer) -> DataFrame:
    """Load a delivery and return a per-file report that counts invalid UTF-8 lines separately from other bad lines."""
    return reconcile_ledger(
        load_delivery(lines, raw_layer, policy=RAW_KEY_POLICY)
    ).selectExpr(
        *FILE_KEY,
        "line_count",
        "undecodable_lines",
        "first_undecodable",
        "bad_lines - undecodable_lines AS other_bad_lines",
        "status",
        "rows_stored",
    )
