"""Substring deduplication using recompression: remove passages that already appear in an earlier document.

Recompression parses identical word windows into the same interior symbols. This allows a two-pass approach:

1. Candidate generation. Adjacent windows share their highest-level interior symbol (the core), so there are far fewer
   cores than windows. Cores are shuffled, and the windows around any core found in two documents become candidates.
2. Verification. Only the candidate windows get a signature, built from the symbols on both sides of the core, and
   are shuffled again. Matching signatures confirm a duplicate.

Records are keyed by a hash (the ``name`` field). Two different windows collide only if both their bucket and their
64-bit hash match. Each task deduplicates its own chunk of text before the shuffle and emits one representative per
hash. The reduce side also keeps only one, so even a passage found in a third of all documents does not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from reelmart.llm import parcels, recompression
from reelmart.llm.arrays import (
    combine,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    hash_uint64,
    windows,
    word_hashes,
)
from reelmart.llm.documents import DOCUMENT_KEY, Documents, chunk_batches, utf8_bytes

# Bytes of input text per hash bucket. Bounds how much data a task holds in memory at once.
BUCKET_BYTES = 1 << 22

# A hash for ``count`` consecutive windows of a document. ``settled`` records only need routing back to that document.
_RECORD_DTYPE = np.dtype(
    {
        "names": ["name", "id", "variant", "start", "count", "bucket", "settled"],
        "formats": ["u8", "i8", "i8", "i4", "i4", "i4", "?"],
    }
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _build_records(
    batch: pa.RecordBatch, row_indices: np.ndarray, **fields: np.ndarray | int
) -> np.ndarray:
    records = np.zeros(len(row_indices), _RECORD_DTYPE)
    for name, values in {
        **{key: batch[key].to_numpy()[row_indices] for key in DOCUMENT_KEY},
        **fields,
    }.items():
        records[name] = values
    return records


def _build_core_records(
    batch: pa.RecordBatch, window_size: int, num_buckets: int
) -> np.ndarray:
    """Build one record per run of consecutive windows that share a core symbol."""
    words, lengths = word_hashes(batch["text"].to_pylist())
    starts, row_indices = windows(lengths, window_size)
    cores = recompression.window_core_symbols(words, starts, window_size)
    run_starts, run_lengths = find_runs(row_indices, cores)
    row_indices = row_indices[run_starts]
    cores = cores[run_starts]
    positions = starts[run_starts] - lengths_to_offsets(lengths)[row_indices]
    return _build_records(
        batch,
        row_indices,
        name=cores,
        bucket=hash_uint64(cores) % num_buckets,
        start=positions,
        count=run_lengths,
    )


def _build_signature_records(
    batch: pa.RecordBatch, window_size: int, num_buckets: int
) -> np.ndarray:
    """Build one signature record per window in the ranges given by each document's ``starts`` and ``ends``."""
    words, lengths = word_hashes(batch["text"].to_pylist())
    starts, ends = (
        batch[column].flatten().to_numpy().astype(np.int64)
        for column in ("starts", "ends")
    )
    span_counts = batch["starts"].value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(
        np.repeat(np.arange(len(batch)), span_counts), ends - starts
    )
    positions = concat_ranges(starts, ends - starts)
    left, right = recompression.window_signatures(
        words, lengths_to_offsets(lengths)[row_indices] + positions, window_size
    )
    signatures = combine(left, right)
    bucket_ids = combine(right, left) % num_buckets
    return _build_records(
        batch, row_indices, name=signatures, bucket=bucket_ids, start=positions, count=1
    )


def _find_duplicate_records(
    records: np.ndarray, earliest_too: bool, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the representatives (records with the smallest id per hash) and the hits, rebucketed by document."""
    order = np.argsort(records["name"].copy())
    ids = records["id"][order]
    run_starts, run_lengths = find_runs(records["name"][order])
    is_duplicate, is_hit = np.empty((2, len(records)), bool)
    is_duplicate[order] = is_hit[order] = is_duplicate_sorted = ids > np.repeat(
        np.minimum.reduceat(ids, run_starts), run_lengths
    )
    if earliest_too:
        is_hit[order] = np.repeat(
            np.logical_or.reduceat(is_duplicate_sorted, run_starts), run_lengths
        )
    hits = records.compress(is_hit)
    hits["name"], hits["settled"] = 0, True
    hits["bucket"] = (
        combine(hits["id"].astype(np.uint64), hits["variant"].astype(np.uint64))
        % num_buckets
    )
    return records.compress(~is_duplicate), hits


def _group_hits_by_document(hits: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Return one row per document with the ``starts`` and ``ends`` of its merged window ranges."""
    records = parcels.concatenate(list(hits))
    records = records.take(np.lexsort([records[key] for key in DOCUMENT_KEY]))
    run_starts, run_lengths = find_runs(*(records[key] for key in DOCUMENT_KEY))
    starts = np.repeat(np.arange(len(run_starts)) << 32, run_lengths) + records["start"]
    bounds = merge_spans(starts, starts + records["count"])
    offsets = np.searchsorted(bounds[0] >> 32, np.arange(len(run_starts) + 1)).astype(
        np.int32
    )
    span_columns = [
        pa.ListArray.from_arrays(offsets, bound.astype(np.int32)) for bound in bounds
    ]
    return pa.record_batch(
        [*(records[key][run_starts] for key in DOCUMENT_KEY), *span_columns],
        [*DOCUMENT_KEY, "starts", "ends"],
    )


def _find_shared_windows(
    texts_df: DataFrame,
    named: Callable[[pa.RecordBatch], np.ndarray],
    shuffler: parcels.RecordShuffler,
    *,
    earliest_too: bool,
) -> DataFrame:
    """Find each document's windows whose hash also occurs under a smaller id, or any other id if ``earliest_too``."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = parcels.coalesce_arrays(map(named, chunk_batches(batches)))
        return shuffler.pack(
            part
            for records in buffers
            for part in _find_duplicate_records(records, earliest_too, shuffler.buckets)
        )

    def reduce_bucket(bucket: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        representatives = np.zeros(0, _RECORD_DTYPE)
        for records in bucket:
            yield records.compress(records["settled"])
            pending = parcels.concatenate(
                [representatives, records.compress(~records["settled"])]
            )
            representatives, hits = _find_duplicate_records(
                pending, earliest_too, shuffler.buckets
            )
            yield hits

    # A record's bucket depends on the records buffered with it, so sort the input to keep task retries deterministic.
    records_df = texts_df.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        map_partition, parcels.SCHEMA
    )
    hits_df = shuffler.deliver(
        records_df,
        lambda buckets: shuffler.pack(
            part for bucket in buckets for part in reduce_bucket(bucket)
        ),
    )
    schema = "id long, variant long, starts array<int>, ends array<int>"
    return shuffler.deliver(
        hits_df, lambda buckets: map(_group_hits_by_document, buckets), schema
    )


def _remove_spans(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    word_counts = []
    deduplicated_texts = []
    removed_spans = []
    for text, starts, ends in zip(
        *(batch[name].to_pylist() for name in ("text", "starts", "ends"))
    ):
        words, spans = text.split(), []
        word_counts.append(len(words))
        if starts:
            starts, ends = (
                bounds.tolist()
                for bounds in merge_spans(
                    np.array(starts), np.array(ends) + window_size - 1
                )
            )
            words = [
                b" ".join(words[a:b])
                for a, b in zip([0, *ends], [*starts, len(words)])
                if a < b
            ]
            spans = list(zip(starts, ends))
        deduplicated_texts.append(b" ".join(words))
        removed_spans.append(spans)
    columns = [
        batch["label"],
        pa.array(word_counts, pa.int64()),
        pa.array(deduplicated_texts, pa.binary()),
        pa.array(removed_spans, _SPANS_TYPE),
    ]
    return pa.record_batch(columns, ["label", "n_words", "kept", "removed"])


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 13,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove every sequence of ``min_words`` consecutive words that also appears in a document with a smaller id.

    Text is split on ASCII whitespace and compared without normalization. Each output row has the id, ``n_words``,
    ``kept`` (the remaining words joined by single spaces) and ``removed`` (maximal spans as end-exclusive word
    offsets). Other columns are ignored. Null text is treated as empty, and documents that share an id are not
    deduplicated against each other.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    documents = Documents.of(docs, id_column, text_column)
    columns = documents.label, utf8_bytes(text_column).alias("text")
    texts_df = documents.distinct(*columns)
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 1
    shuffler = parcels.RecordShuffler(
        _RECORD_DTYPE, math.ceil(total_bytes / bucket_bytes)
    )

    # Both joins use the same text columns, so Spark can reuse a single shuffle.
    candidates_df = _find_shared_windows(
        texts_df,
        lambda batch: _build_core_records(batch, min_words, shuffler.buckets),
        shuffler,
        earliest_too=True,
    )
    duplicates_df = _find_shared_windows(
        texts_df.join(candidates_df, DOCUMENT_KEY, "left"),
        lambda batch: _build_signature_records(batch, min_words, shuffler.buckets),
        shuffler,
        earliest_too=False,
    )
    annotated_df = documents.beside(duplicates_df, *columns)
    result_df = annotated_df.mapInArrow(
        lambda batches: (
            _remove_spans(batch, min_words) for batch in chunk_batches(batches)
        ),
        "label long, n_words long, kept binary, removed array<struct<start: long, end: long>>",
    )
    return result_df.select(
        col("label").alias(id_column), "n_words", col("kept").cast("string"), "removed"
    )
