"""Suffix-array deduplication: remove every long byte string that occurs more than once in a corpus.

Duplicates are found in merged Burrows-Wheeler transforms (BWTs), as intervals of suffixes with a long common prefix.
A BWT of the whole corpus would not fit in one task, so the corpus is partitioned into merge groups such that
identical strings always end up in the same group:

1. A window is a substring of the minimum length. Its anchor (minimizer) is the minimum hash of its long substrings.
   Identical windows have the same anchor, so a window whose anchor occurs only once cannot be a duplicate.
2. Every other window is routed to its anchor's bucket (``home``), keyed by one of the text regions containing the
   anchor. Adjacent windows usually share a bucket and are shuffled together as one passage.
3. Buckets are packed into merge groups of bounded size. One stage builds a BWT for each shard of a group, and the
   next stage merges them.
4. A bucket too large for one group, e.g. for a passage found in a third of all documents, is split across several.
   Each of those groups reports its duplicates and carries over one copy of each distinct window. The search is then
   repeated on the carried-over windows, with longer anchors, until no bucket is split.

Hashes are only used for partitioning. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    lag,
    least,
    lit,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from reelmart.llm import bwt
from reelmart.llm.arrays import (
    GOLDEN_RATIO_64,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    sliding_reduce,
    find_true_spans,
    windows,
)
from reelmart.llm.documents import DOCUMENT_KEY, Documents, chunk_batches, utf8_bytes
from reelmart.operators.joins import spread_join
from reelmart.runtime.frames import create_empty_df, union_all
from reelmart.runtime.scratch import materialize, shuffle_cleanup_scope

# Merging uses about 200 bytes of memory per input byte.
MERGE_BYTES = 1 << 19
SHARDS_PER_MERGE = 4
# Maximum number of windows per chunk of a long text, and per passage.
PIECE_WINDOWS = 1 << 18
PASSAGE_WINDOWS = 1 << 12
# Hashing makes many passes over each sub-batch of text, so it should fit in the CPU cache.
HASHED_BYTES = 1 << 16

_CHUNK_KEY = [*DOCUMENT_KEY, "offset"]
_MATCHES_SCHEMA = "id long, variant long, start long, end long, text binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _split_into_chunks(texts_df: DataFrame, width: int) -> DataFrame:
    """Split long texts into overlapping chunks so that each window falls in exactly one chunk."""
    starts = sequence(lit(0), F.length("text") - width, lit(PIECE_WINDOWS))
    exploded_df = texts_df.filter(F.length("text") >= width).select(
        *DOCUMENT_KEY, "text", explode(starts).alias("offset")
    )
    text = substring("text", col("offset") + 1, PIECE_WINDOWS + width - 1)
    return exploded_df.select(
        *DOCUMENT_KEY, col("offset").cast("long"), text.alias("text")
    )


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    combined = left * GOLDEN_RATIO_64
    combined ^= combined >> 29
    combined += right
    return combined


def _find_anchor_runs(chunks_df: DataFrame, width: int, slack: int) -> DataFrame:
    """Find runs of windows with the same ``anchor``, the minimum hash of their substrings of ``width - slack`` bytes.

    ``seen`` is 2 if the anchor occurs again within the run, and 1 otherwise.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_batches = [
                find_batch_runs(sub_batch)
                for sub_batch in chunk_batches([batch], HASHED_BYTES)
            ]
            yield from (
                pa.Table.from_batches(run_batches).combine_chunks().to_batches()
                if run_batches
                else ()
            )

    def find_batch_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        lengths = np.array([len(text) for text in texts])
        hashes = sliding_reduce(
            np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64),
            width - slack,
            _combine_hashes,
        )
        starts, chunk_idx = windows(lengths, width)
        anchors = sliding_reduce(hashes, slack + 1, np.minimum)[starts]
        run_starts, run_lengths = find_runs(chunk_idx, anchors)
        anchor_recurs = hashes[slack:][starts] == anchors
        anchor_recurs[run_starts] = False
        chunk_idx = chunk_idx[run_starts]
        chunk_keys = batch.select(_CHUNK_KEY).take(chunk_idx)
        start = (
            chunk_keys["offset"].to_numpy()
            + starts[run_starts]
            - lengths_to_offsets(lengths)[chunk_idx]
        )
        seen = 1 + np.logical_or.reduceat(anchor_recurs, run_starts)
        columns = [
            *chunk_keys.columns,
            start,
            start + run_lengths,
            anchors[run_starts].view(np.int64),
            seen,
        ]
        return pa.record_batch(columns, [*_CHUNK_KEY, "start", "end", "anchor", "seen"])

    return chunks_df.mapInArrow(
        process_partition,
        "id long, variant long, offset long, start long, end long, anchor long, seen long",
    )


def _build_passages(
    runs_df: DataFrame, width: int, region_windows: int, max_gap: int
) -> DataFrame:
    """Group windows with a repeated anchor into passages per ``home`` bucket, allowing gaps of ``max_gap`` windows."""
    region_hash = xxhash64(*DOCUMENT_KEY, floor(col("start") / region_windows))
    anchor_buckets_df = runs_df.groupBy("anchor").agg(
        F.min(region_hash).alias("home"), F.sum("seen").alias("seen")
    )
    candidates_df = spread_join(
        runs_df.drop("seen"),
        anchor_buckets_df.filter("seen > 1").drop("seen"),
        "anchor",
    )
    window_spec = Window.partitionBy(*_CHUNK_KEY, "home").orderBy("start")
    is_new_passage = coalesce(
        col("start") - lag("end").over(window_spec) > max_gap, lit(True)
    )
    numbered_df = candidates_df.withColumn("opens", is_new_passage).withColumn(
        "passage", count_if("opens").over(window_spec)
    )
    merged_df = numbered_df.groupBy(*_CHUNK_KEY, "home", "passage").agg(
        F.min("start").alias("first"), F.max("end").alias("end")
    )
    passages_df = merged_df.withColumn(
        "start", explode(sequence("first", col("end") - 1, lit(PASSAGE_WINDOWS)))
    )
    length = least(col("end") - col("start"), lit(PASSAGE_WINDOWS)) + width - 1
    return passages_df.select(*_CHUNK_KEY, "home", "start", length.alias("length"))


def _assign_shards(
    passages_df: DataFrame, chunks_df: DataFrame, total_bytes: int, merge_bytes: int
) -> DataFrame:
    """Return each passage's text with its ``merge`` group, its ``shard`` and whether its bucket was ``split``."""
    sized_df = spread_join(
        passages_df,
        passages_df.groupBy("home").agg(F.sum("length").alias("size")),
        "home",
    )
    salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), ceil(col("size") / merge_bytes))
    shared_group_id = pmod(xxhash64("home"), lit(math.ceil(total_bytes / merge_bytes)))
    group_id = when(col("size") > merge_bytes / 8, xxhash64("home", salt)).otherwise(
        shared_group_id
    )
    assigned_df = sized_df.withColumns(
        {"merge": group_id, "split": col("size") > merge_bytes}
    ).drop("home", "size")
    text = substring(
        "text",
        (col("start") - col("offset") + 1).cast("int"),
        col("length").cast("int"),
    )
    # A shuffle hash join builds on the small span table and streams the texts; a sort-merge join would sort them.
    passage_texts_df = chunks_df.join(
        assigned_df.hint("shuffle_hash"), _CHUNK_KEY
    ).select("merge", "split", *DOCUMENT_KEY, "start", text.alias("text"))
    return passage_texts_df.withColumn(
        "shard", pmod(xxhash64("text"), lit(SHARDS_PER_MERGE))
    )


def _build_shard_bwts(passages_df: DataFrame) -> DataFrame:
    """Return one row per shard with the BWT of its distinct passages, their lengths and the locations of their copies."""

    def build_bwt(shard: pa.Table) -> pa.Table:
        locations_by_text = defaultdict(set)
        for text, *location in zip(
            *(shard[name].to_pylist() for name in ("text", *DOCUMENT_KEY, "start"))
        ):
            locations_by_text[text].add(tuple(location))
        columns = {
            "transform": bwt.transform(list(locations_by_text)),
            "lengths": np.array([len(text) for text in locations_by_text], np.int64),
            "copies": np.array(
                [len(locations) for locations in locations_by_text.values()], np.int64
            ),
            "places": np.array(
                [
                    location
                    for locations in locations_by_text.values()
                    for location in sorted(locations)
                ],
                np.int64,
            ),
        }
        packed = {name: [values.tobytes()] for name, values in columns.items()}
        return pa.table(
            {"merge": shard["merge"][:1], "split": shard["split"][:1], **packed}
        )

    schema = "merge long, split boolean, transform binary, lengths binary, copies binary, places binary"
    return passages_df.groupBy("merge", "shard").applyInArrow(build_bwt, schema)


def _merge_shards(shards_df: DataFrame, width: int) -> DataFrame:
    """Return each merge group's duplicate spans, plus the spans carried over from split buckets with their ``text``."""

    def merge_group(group: pa.Table) -> pa.Table:
        lengths, copy_counts, locations = (
            np.frombuffer(b"".join(group[name].to_pylist()), np.int64)
            for name in ("lengths", "copies", "places")
        )
        locations, copy_offsets, passage_offsets = (
            locations.reshape(-1, 3),
            lengths_to_offsets(copy_counts),
            lengths_to_offsets(lengths + 1),
        )
        index = bwt.ShardedBWT.of(
            [
                np.frombuffer(shard, np.uint16)
                for shard in group["transform"].to_pylist()
            ]
        )
        order, lcp = index.interleave(width)
        rows = index.rows_in_text_order(lengths)
        text_positions = np.empty_like(rows)
        text_positions[rows] = np.arange(len(rows))
        suffix_array = text_positions[order]
        interval_starts = np.flatnonzero(lcp < width)

        # Passages may overlap, so an interval is a duplicate only if its suffixes start at different corpus positions.
        doc_idx = np.unique(locations[:, :2], axis=0, return_inverse=True)[1].ravel()
        corpus_positions = doc_idx << 32 | locations[:, 2]
        min_positions = np.minimum.reduceat(
            concat_ranges(corpus_positions[copy_offsets], lengths + 1)[suffix_array],
            interval_starts,
        )
        max_positions = np.maximum.reduceat(
            concat_ranges(
                corpus_positions[copy_offsets + copy_counts - 1], lengths + 1
            )[suffix_array],
            interval_starts,
        )
        is_full_window, is_duplicate, is_carryover = np.zeros((3, len(rows)), bool)
        is_full_window[concat_ranges(passage_offsets, lengths - width + 1)] = True
        is_duplicate[suffix_array] = np.repeat(
            min_positions != max_positions, np.diff(interval_starts, append=len(rows))
        )
        if group["split"][0].as_py():
            is_carryover[np.minimum.reduceat(suffix_array, interval_starts)] = True

        def build_spans(
            mask: np.ndarray, counts: np.ndarray, text: bytes | None
        ) -> pa.Table:
            starts, ends = find_true_spans(mask & is_full_window)
            passage_idx = np.searchsorted(passage_offsets, starts, "right") - 1
            span_locations = locations[
                concat_ranges(copy_offsets[passage_idx], counts[passage_idx])
            ]
            starts, ends, base_offsets = (
                np.repeat(x, counts[passage_idx])
                for x in (starts, ends + width - 1, passage_offsets[passage_idx])
            )
            texts = [
                text and text[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ]
            shift = span_locations[:, 2] - base_offsets
            columns = [
                span_locations[:, 0],
                span_locations[:, 1],
                starts + shift,
                ends + shift,
                pa.array(texts, pa.binary()),
            ]
            return pa.table(columns, [*DOCUMENT_KEY, "start", "end", "text"])

        text = (index.first[rows] - 1).astype(np.uint8).tobytes()
        return pa.concat_tables(
            [
                build_spans(is_duplicate, copy_counts, None),
                build_spans(is_carryover, np.ones_like(copy_counts), text),
            ]
        )

    return shards_df.groupBy("merge").applyInArrow(merge_group, _MATCHES_SCHEMA)


def _find_repeated_spans(
    texts_df: DataFrame, width: int, merge_bytes: int
) -> DataFrame:
    match_dfs = [create_empty_df(texts_df.sparkSession, _MATCHES_SCHEMA)]
    chunks_df = _split_into_chunks(texts_df, width)
    slack = width // 2
    while True:
        # With zero slack an anchor covers its whole window. With regions this small, a merge group carries over at
        # most a quarter of its size.
        region_windows = PASSAGE_WINDOWS if slack else merge_bytes // (4 * width)
        passages_df = materialize(
            _build_passages(
                materialize(_find_anchor_runs(chunks_df, width, slack)),
                width,
                region_windows,
                2 * slack,
            )
        )
        total_bytes = passages_df.agg(F.sum("length")).first()[0]
        if not total_bytes:
            break
        match_dfs.append(
            materialize(
                _merge_shards(
                    _build_shard_bwts(
                        _assign_shards(passages_df, chunks_df, total_bytes, merge_bytes)
                    ),
                    width,
                )
            )
        )
        carryover_df = match_dfs[-1].filter("text IS NOT NULL")
        if carryover_df.isEmpty():
            break
        chunks_df = carryover_df.groupBy(
            *DOCUMENT_KEY, col("start").alias("offset")
        ).agg(F.max("text").alias("text"))
        slack //= 16
    return union_all(match_dfs).filter("text IS NULL").drop("text")


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        texts, removed_spans = batch["text"].to_pylist(), [
            [] for _ in range(len(batch))
        ]
        for row, (starts, ends) in enumerate(
            zip(batch["starts"].to_pylist(), batch["ends"].to_pylist())
        ):
            if starts:
                starts, ends = (
                    offsets.tolist()
                    for offsets in merge_spans(np.array(starts), np.array(ends))
                )
                removed_spans[row] = list(zip(starts, ends))
                texts[row] = b"".join(
                    texts[row][start:end]
                    for start, end in zip([0, *ends], [*starts, None])
                )
        columns = [
            batch["label"],
            pa.array(texts, pa.binary()),
            pa.array(removed_spans, _SPANS_TYPE),
        ]
        yield pa.record_batch(columns, ["label", "kept", "removed"])


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    merge_bytes: int = MERGE_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs at another position in any document.

    All occurrences are removed, including the first, and they may overlap. Returns each row's id, the ``kept`` bytes,
    which may end mid-character, and the maximal ``removed`` spans as end-exclusive byte offsets. Other columns are
    ignored. Null text is treated as empty, and duplicate input rows do not count as repeats of each other.
    """
    if not 1 <= min_bytes <= merge_bytes // 4:
        raise ValueError(
            "min_bytes must be positive and at most a quarter of merge_bytes"
        )
    documents = Documents.of(docs, id_column, text_column)
    text = utf8_bytes(text_column).alias("text")
    with shuffle_cleanup_scope(docs.sparkSession):
        spans_df = _find_repeated_spans(
            documents.distinct(text), min_bytes, merge_bytes
        )
    doc_spans_df = spans_df.groupBy(*DOCUMENT_KEY).agg(
        collect_list("start").alias("starts"), collect_list("end").alias("ends")
    )
    joined_df = documents.beside(
        doc_spans_df.hint("shuffle_hash"), documents.label, text
    ).drop(*DOCUMENT_KEY)
    result_df = joined_df.mapInArrow(
        _remove_spans,
        "label long, kept binary, removed array<struct<start: long, end: long>>",
    )
    return result_df.withColumnRenamed("label", id_column)
