"""Tests for the document handling shared by all corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, spark_partition_id

from reelmart.llm.repeated_bytes import remove_repeated_bytes
from reelmart.llm.repeated_words import remove_repeated_words
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize(
    "remove_repeats", [remove_repeated_bytes, remove_repeated_words]
)
def test_duplicate_documents_do_not_cause_partition_skew(
    spark, as_if_large, remove_repeats
):
    text, num_copies = generate_text(0, 20), 3000
    rows = [
        *[(0, text)] * num_copies,
        *((n, generate_text(n, 20)) for n in range(1, 100)),
    ]
    result_df = remove_repeats(documents(spark, rows).repartition(16)).withColumn(
        "task", spark_partition_id()
    )
    partition_counts_df = (
        result_df.filter((col("doc_id") == 0) & (col("kept").cast("string") == text))
        .groupBy("task")
        .count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == num_copies
    assert max(counts) < num_copies / 2
