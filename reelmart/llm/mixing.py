"""Mix sources to target weights with weighted fair queueing, using only DataFrame operations.

Each source is a queue that holds its documents in shuffled order, once per epoch. A document's virtual finish
time is the queue's cumulative size divided by the source's target. All queues are merged by a range sort on that
time and truncated at the budget, so every prefix of the mix contains the sources in their target proportions.

The sorts carry only sizes, never text, and both running sums range-partition large sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmart.llm.documents import unpack_row, pack_row
from reelmart.operators.joins import spread_join
from reelmart.operators.running import sum_before, with_running_aggregates
from reelmart.runtime.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per source. Its ``queue`` key sorts by ``name``, nulls last.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text_column, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. Sources with weight 0 are excluded from the mix."""
    cases = [
        when(col("queue.name").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to the sources, in code point order with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = with_running_aggregates(
            sources, [], "queue", number=sum_before(lit(1))
        )
        weight = get(
            lit([float(value) for value in pattern]),
            (col("number") % len(pattern)).cast("int"),
        )
        return numbered.withColumn("weight", weight).drop("number")

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """The result of ``mix_sources``. Documents use ``number`` as a surrogate key, so duplicate rows stay distinct."""

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame

    def usage(self, into: str = "mix") -> DataFrame:
        """Return every input row with its ``size``, its source's ``source_size`` and ``target``, and sampled totals."""
        copy_counts = self.draws.groupBy("number").agg(count("*").alias("copies"))
        docs_with_counts = self.documents.join(copy_counts, "number", "left").fillna(
            0, ["copies"]
        )
        joined = spread_join(docs_with_counts, self.sources, "queue")
        sampled_size = (col("copies") * col("size")).alias("taken")
        return unpack_row(
            joined,
            into,
            struct("size", "source_size", "target", sampled_size, "copies"),
        )

    def stream(self, into: str = "mix") -> DataFrame:
        """Return one row per sampled document copy with its 0-based ``position`` in the mix, ``epoch`` and ``size``."""
        return unpack_row(
            self.documents.join(self.draws, "number"),
            into,
            struct("position", "epoch", "size"),
        )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever a source cannot supply within ``max_epochs``.

    This is water-filling: sources are exhausted in order of capacity / weight. Each prefix of that order gives a
    candidate level, remaining budget / remaining weight, and the actual level is their maximum.
    """
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    active = sources.filter(weight > 0).withColumn(
        "dry_at", struct(capacity / weight, "queue")
    )
    total_weight = active.agg(F.sum(weight)).scalar()
    cumulative = with_running_aggregates(
        active, [], "dry_at", spent=sum_before(capacity), served=sum_before(weight)
    )
    remaining_budget = budget - col("spent")
    remaining_weight = greatest(total_weight - col("served"), weight)
    level = (
        cumulative.withColumn("level", remaining_budget / remaining_weight)
        .agg(F.max("level"))
        .first()[0]
        or 0.0
    )
    return sources.select(
        "queue",
        "source_size",
        least(capacity, level * greatest(weight, lit(0))).alias("target"),
    )


def _sample_documents(
    documents: DataFrame, sources: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    epochs = explode(sequence(lit(0), lit(max_epochs - 1))).alias("epoch")
    sample_key = xxhash64(lit(seed), "epoch", "label", "size").alias("lot")
    copies = documents.filter("size > 0").select(
        "queue", "label", "size", "number", epochs
    )
    queues = copies.select(
        "queue", struct("epoch", sample_key, "size", "number").alias("turn")
    )
    # There are few sources, so even moderately sized ones must be split to keep every task busy.
    queued = with_running_aggregates(
        queues,
        ["queue"],
        "turn",
        min_sliced_rows=200,
        ahead=sum_before(col("turn.size")),
    )

    finish_time = ((col("ahead") + col("turn.size")) / col("target")).alias("time")
    scheduled = spread_join(queued, sources.filter("target > 0"), "queue")
    scheduled = scheduled.select(
        struct(finish_time, "queue").alias("finish"),
        "turn.epoch",
        "turn.size",
        "turn.number",
    )
    merged = with_running_aggregates(
        scheduled,
        [],
        "finish",
        spent=sum_before(col("size")),
        position=sum_before(lit(1)),
    )
    # Include the document that crosses the budget if that brings the total closer to it.
    return merged.filter(col("spent") + col("size") / 2 <= budget).select(
        "number", "epoch", "position"
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    *,
    size: Column | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    seed: int = 0,
) -> Mix:
    """Sample ``budget_share`` of the corpus size by source weight, using each document at most ``max_epochs`` times.

    ``size`` defaults to the word count of ``text``. Null or negative sizes count as 0, and such documents are never
    sampled. Null is treated as its own source. Duplicate rows and rows without an id are still eligible. Documents are
    ordered by a hash of seed, epoch, id and size, so results are deterministic regardless of partitioning, up to swaps
    between rows with the same id, size and source. If all sources are exhausted, the mix stays below its budget.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and there must be at least one epoch"
        )
    source_name = col(source_column).cast("string")
    documents = materialize(
        docs.select(
            monotonically_increasing_id().alias("number"),
            col(id_column).alias("label"),
            struct(
                source_name.isNull().alias("unnamed"), source_name.alias("name")
            ).alias("queue"),
            greatest(word_count() if size is None else size, lit(0))
            .cast("long")
            .alias("size"),
            pack_row(),
        )
    )
    sources = materialize(
        weighting(documents.groupBy("queue").agg(F.sum("size").alias("source_size")))
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = materialize(_with_targets(sources, budget, max_epochs))
    return Mix(
        documents,
        sources,
        _sample_documents(documents, sources, budget, max_epochs, seed),
    )
