"""SimHash near-deduplication: use BK-trees to link documents whose fingerprints are within a small Hamming distance.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Fingerprints are split into
bounded-size shards so that every near-duplicate pair shares a shard, and one tree is built per shard. The trees are
then joined to blocks of probes, using a broadcast join if their measured size allows it and a regular join otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from reelmart.llm.bk_trees import BKForest
from reelmart.llm.documents import DOCUMENT_KEY, Documents, map_texts, pack_row
from reelmart.operators.graph import connected_components, spanning_stars
from reelmart.operators.joins import spread_join
from reelmart.runtime.frames import is_broadcastable, create_local_df, union_all
from reelmart.runtime.scratch import materialize

HASH_SEED = 42
# Maximum fingerprints per tree, and the approximate probes per block. A forest holds the trees for several blocks.
SHARD_SIZE = 4096
BLOCKS_PER_FOREST = 4
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of a text: the bits set in more than half of its shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Text shorter than one shingle forms a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unmasked bits into ``radius + 1`` groups and return the mask extended with each group.

    By the pigeonhole principle, two fingerprints within ``radius`` must match on at least one group.
    """
    unmasked_bits = [
        1 << bit if bit < 63 else -(1 << 63) for bit in range(64) if not mask >> bit & 1
    ]
    return [
        mask | sum(unmasked_bits[group :: radius + 1]) for group in range(radius + 1)
    ]


def _assign_shards(
    fingerprints_df: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return one row for each ``fingerprint`` and each ``shard`` it belongs to.

    A shard contains the fingerprints that are equal under a bit mask. Oversized shards are repeatedly split with
    finer masks. This always terminates, because only a few distinct fingerprints can match on nearly all bits.
    """
    shard_key = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    entries_df = fingerprints_df.withColumn("mask", lit(0).cast("long"))
    finalized_dfs = []
    while True:
        entries_df = entries_df.withColumn("shard", shard_key)
        oversized_df = materialize(
            entries_df.groupBy("mask", "shard")
            .count()
            .filter(col("count") > shard_size)
        )
        masks = [mask for (mask,) in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return union_all([*finalized_dfs, entries_df]).select(
                "shard", "fingerprint"
            )
        finalized_dfs.append(
            spread_join(entries_df, oversized_df.select("shard"), "shard", "left_anti")
        )
        refinements = [
            (mask, refined_mask)
            for mask in masks
            for refined_mask in _refine_mask(mask, radius)
        ]
        splits_df = oversized_df.join(
            create_local_df(
                entries_df.sparkSession, refinements, "mask long, finer long"
            ),
            "mask",
        )
        entries_df = spread_join(
            entries_df, materialize(splits_df.select("shard", "finer")), "shard"
        )
        entries_df = entries_df.select("fingerprint", col("finer").alias("mask"))


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within ``radius``.

    The values in the ``fingerprint`` column must be distinct.
    """
    if radius < 0 or shard_size < 2**radius:
        raise ValueError(
            "the radius must not be negative, and a shard must hold 2 to the power of the radius"
        )
    entries_df = _assign_shards(fingerprints_df, radius, shard_size)
    num_forests = max(
        1, math.ceil(entries_df.count() / (shard_size * BLOCKS_PER_FOREST))
    )
    entries_df = entries_df.withColumn("forest", pmod("shard", lit(num_forests)))

    def build_forest(members: pa.Table) -> pa.Table:
        forest = BKForest.grow(
            members["shard"].to_numpy(), members["fingerprint"].to_numpy()
        )
        return pa.table(
            {
                "forest": members["forest"][:1],
                **{k: [v.tobytes()] for k, v in forest._asdict().items()},
            }
        )

    def find_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            forest = BKForest(
                *(
                    np.frombuffer(block[name].as_py(), np.int64)
                    for name in BKForest._fields
                )
            )
            shards, probes = (
                column.to_numpy() for column in block["probes"].values.flatten()
            )
            for probe, neighbor in forest.search(shards, probes, radius):
                yield pa.record_batch(
                    {
                        "node": probe[probe > neighbor],
                        "root": neighbor[probe > neighbor],
                    }
                )

    schema = ", ".join(
        ["forest long", *(f"{name} binary" for name in BKForest._fields)]
    )
    forests_df = materialize(
        entries_df.groupBy("forest").applyInArrow(build_forest, schema)
    )
    blocks = entries_df.groupBy(
        "forest", pmod(xxhash64("fingerprint"), lit(BLOCKS_PER_FOREST)).alias("block")
    )
    blocks = blocks.agg(collect_list(struct("shard", "fingerprint")).alias("probes"))
    queries_df = blocks.join(
        broadcast(forests_df) if is_broadcastable(forests_df) else forests_df, "forest"
    )
    return queries_df.mapInArrow(
        lambda batches: spanning_stars(find_similar_pairs(batches)),
        "node long, root long",
    )


def _assign_groups(
    documents: Documents,
    text_column: str,
    shingle_words: int,
    radius: int,
    shard_size: int,
) -> DataFrame:
    """Return each row's key, its ``fingerprint``, and that fingerprint's connected component as ``group``."""
    fingerprint_col = map_texts(
        partial(fingerprint, shingle_words=shingle_words), text_column, "long"
    )
    fingerprints_df = materialize(
        documents.select(documents.label, fingerprint_col.alias("fingerprint"))
    )
    edges_df = find_near_duplicate_edges(
        materialize(fingerprints_df.select("fingerprint").distinct()),
        radius,
        shard_size,
    )
    joined_df = spread_join(
        fingerprints_df,
        connected_components(edges_df).toDF("fingerprint", "root"),
        "fingerprint",
        "left",
    )
    return materialize(
        joined_df.select(
            *fingerprints_df.columns, coalesce("root", "fingerprint").alias("group")
        )
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null or blank text has fingerprint 0
    and is linked like any other. ``component_id`` is null if every document in the component has a null id.
    """
    members_df = _assign_groups(
        Documents.of(docs, id_column, text_column),
        text_column,
        shingle_words,
        max_distance,
        shard_size,
    )
    component_ids_df = members_df.groupBy("group").agg(
        F.min("label").alias("component_id")
    )
    return spread_join(members_df, component_ids_df, "group").select(
        col("label").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one full row per group from ``near_duplicate_groups``, choosing a row with the smallest id."""
    documents = Documents.of(docs, id_column, text_column)
    members_df = _assign_groups(
        documents, text_column, shingle_words, max_distance, shard_size
    )
    canonical_keys_df = (
        members_df.groupBy("group")
        .agg(F.min(struct(*DOCUMENT_KEY)).alias("first"))
        .select("first.*")
    )
    rows_df = documents.select(pack_row())
    if not documents.unique:
        dedup_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
            xxhash64(col("row").cast("string"))
        )
        rows_df = rows_df.withColumn(
            "delivery", row_number().over(dedup_window)
        ).filter("delivery = 1")
    return rows_df.join(canonical_keys_df, DOCUMENT_KEY, "left_semi").select("row.*")
