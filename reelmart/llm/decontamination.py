"""Benchmark decontamination by greedy string tiling, which also detects test items whose passages were reordered.

Every tile contains a seed, a word n-gram of the minimum tile length. Documents and items are therefore joined on
their seeds, and only pairs with enough shared seeds to reach the threshold are tiled. Before the join, a size-capped
bitmap filter drops nearly all seeds that appear in no item, so little is shuffled beyond the true matches.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
)

from reelmart.llm.arrays import hash_uint64, windows, word_hashes
from reelmart.llm.documents import DOCUMENT_KEY, Documents, chunk_batches, sanitize_utf8
from reelmart.llm.tiling import KarpRabin, Tile, greedy_tiles
from reelmart.operators.joins import prefilter_by_keys, spread_join
from reelmart.runtime.scratch import materialize

# Bitmap bits per benchmark seed. The total bitmap size is capped at 32 MB.
BITS_PER_SEED = 4096
MAX_BITMAP_BITS = 1 << 28

_ASCII_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]")
_UNSPACED_SCRIPTS = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def normalize_text(text: str) -> bytes:
    """Case-fold text and replace punctuation with spaces. Each Chinese or Japanese character becomes a word."""
    if text.isascii():
        return text.encode().lower().translate(_ASCII_SEPARATORS)
    text = _OTHER_SEPARATORS.sub(" ", unicodedata.normalize("NFKC", text).casefold())
    return _UNSPACED_SCRIPTS.sub(r" \g<0> ", text).encode().translate(_ASCII_SEPARATORS)


def _explode_seeds(
    df: DataFrame,
    min_match: int,
    seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Explode ``text`` into one row per ``seed`` that passes ``seed_filter``, with the word count in ``words``."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            words, lengths = word_hashes(
                [normalize_text(text or "") for text in chunk["text"].to_pylist()]
            )
            starts, row_idx = windows(lengths, min_match)
            seeds = hash_uint64(KarpRabin(words).windows(min_match)[starts]).view(
                np.int64
            )
            selected = seed_filter(seeds) if seed_filter else slice(None)
            exploded = (
                chunk.drop_columns("text")
                .append_column("words", pa.array(lengths))
                .take(row_idx[selected])
            )
            yield exploded.append_column("seed", pa.array(seeds[selected]))

    return df.mapInArrow(
        extract_seeds,
        df.drop("text").schema.toNullable().add("words", "long").add("seed", "long"),
    )


def _build_bitmap_filter(seeds: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a broadcast bitmap filter for ``seeds``, with no false negatives and few false positives."""
    mask = (
        min(1 << (max(seeds.count(), 1) * BITS_PER_SEED).bit_length(), MAX_BITMAP_BITS)
        - 1
    )
    seeds_by_cell = seeds.groupBy(
        shiftright(col("seed").bitwiseAND(mask), 6).alias("cell")
    )
    cell_bits = seeds_by_cell.agg(
        expr("bit_or(shiftleft(1L, CAST(seed & 63 AS INT))) AS bits")
    ).toArrow()
    bitmap = np.zeros((mask >> 6) + 1, np.int64)
    bitmap[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    broadcast_bitmap = seeds.sparkSession.sparkContext.broadcast(bitmap)
    return lambda values: np.flatnonzero(
        broadcast_bitmap.value[(values & mask) >> 6] >> (values & 63) & 1
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Find (document, item) pairs that may reach the threshold, given that a seed covers at most ``min_match`` words.

    A phrase common to many items would pair each of them with every document that contains it. To limit this fan-out,
    each item's most frequent common seeds are left out of the join and credited as matches, as long as they cannot
    reach the threshold on their own.
    """

    def can_reach_threshold(seed_count: Column) -> Column:
        return seed_count * min_match / col("words") >= threshold

    seeds = materialize(
        _explode_seeds(items.select("item", "text"), min_match)
        .groupBy("seed", "item", "words")
        .count()
    )
    common_seeds = materialize(
        seeds.groupBy("seed").agg(count("*").alias("items")).filter("items > 1")
    )
    item_window = Window.partitionBy("item")
    running_count = F.sum("count").over(item_window.orderBy(desc("items"), "seed"))
    is_credited = col("items").isNotNull() & ~can_reach_threshold(running_count)
    flagged = spread_join(seeds, common_seeds, "seed", "left").withColumn(
        "credited", is_credited
    )
    credit = F.sum(when(col("credited"), col("count")).otherwise(0)).over(item_window)
    join_seeds = materialize(
        flagged.withColumn("credit", credit)
        .filter("NOT credited")
        .drop("items", "credited")
    )

    doc_seeds = materialize(
        _explode_seeds(texts, min_match, _build_bitmap_filter(join_seeds))
        .drop("words")
        .distinct()
    )
    matches_by_pair = spread_join(doc_seeds, join_seeds, "seed").groupBy(
        *DOCUMENT_KEY, "item", "words"
    )
    totals = matches_by_pair.agg((F.sum("count") + F.max("credit")).alias("seeds"))
    return totals.filter(can_reach_threshold(col("seeds"))).select(
        *DOCUMENT_KEY, "item"
    )


def _compute_tile_coverage(pairs: DataFrame, min_match: int) -> DataFrame:
    """Replace the ``item_text`` and ``text`` of each pair with their ``tiles`` and the item's ``coverage``."""

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            tilings, coverages = [], []
            for texts in zip(chunk["item_text"].to_pylist(), chunk["text"].to_pylist()):
                words, (n_item_words, _) = word_hashes(
                    [normalize_text(text) for text in texts]
                )
                tilings.append(
                    greedy_tiles(words[:n_item_words], words[n_item_words:], min_match)
                )
                coverages.append(
                    sum(tile.length for tile in tilings[-1]) / n_item_words
                )
            tiles = pa.array(
                tilings, pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int32())))
            )
            passthrough = chunk.drop_columns(["item_text", "text"])
            yield passthrough.append_column(
                "coverage", pa.array(coverages)
            ).append_column("tiles", tiles)

    passthrough_ddl = pairs.drop("item_text", "text").schema.toNullable().toDDL()
    return pairs.mapInArrow(
        tile_batches, f"{passthrough_ddl}, coverage double, tiles {_TILES_SCHEMA}"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    into: str = "leaks",
) -> DataFrame:
    """Add a column of the ``benchmark`` items (``item_id``, ``text``) leaked by each document, highest coverage first.

    An item is leaked if tiles of at least ``min_match`` words cover at least a ``threshold`` fraction of its words,
    ignoring case and punctuation. Each leak holds the ``item_id``, the ``coverage`` and the ``tiles``, in word offsets.
    Items with identical text are deduplicated to their smallest id. A document or item whose text is null or has
    fewer than ``min_match`` words matches nothing.
    """
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and the threshold above 0 and at most 1"
        )
    documents = Documents.of(docs, id_column, text_column)
    texts = documents.distinct(sanitize_utf8(text_column).alias("text"))
    items = benchmark.groupBy(sanitize_utf8("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = materialize(items.withColumn("item", monotonically_increasing_id()))

    candidates = materialize(_find_candidate_pairs(texts, items, min_match, threshold))

    with_items = spread_join(
        candidates, items.withColumnRenamed("text", "item_text"), "item"
    )
    candidate_docs = prefilter_by_keys(texts, candidates, DOCUMENT_KEY)
    leaks = _compute_tile_coverage(
        candidate_docs.join(with_items, DOCUMENT_KEY), min_match
    ).filter(col("coverage") >= threshold)
    sortable_leak = struct(
        -col("coverage"), struct("item_id", "coverage", "tiles").alias("leak")
    )
    doc_leaks = materialize(
        leaks.groupBy(*DOCUMENT_KEY).agg(
            sort_array(collect_list(sortable_leak))["leak"].alias("leaks")
        )
    )
    return documents.annotated(doc_leaks, into, coalesce("leaks", array()))
