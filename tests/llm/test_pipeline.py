"""Tests for each stage of the corpus pipeline. The documents and the credential in them are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from reelmart.runtime.frames import create_local_df
from reelmart.runtime.scratch import materialize
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    documents,
    generate_text,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_TEXT = generate_text(99, 30)


@pytest.fixture
def source(spark, tmp_path) -> str:
    create_local_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, source):
    clean_rows = [
        (n, generate_text(n, 60, ("xa", "xb")[n % 2]), ("xa", "xb")[n % 2], f"s{n % 3}")
        for n in range(12)
    ]
    edge_case_rows = [
        (20, None, "xa", "s0"),
        (21, "12345 ?!", None, None),
        clean_rows[1],
        (22, clean_rows[0][1].upper(), "xa", "s1"),
        (23, f"{generate_text(23, 50)} {BENCHMARK_TEXT}", "xa", "s1"),
        (24, f"{generate_text(24, 50)} password=made-up", "xa", "s2"),
        (25, generate_text(25, 50_000, "xb"), None, None),
        (None, generate_text(26, 50), "xa", "s2"),
    ]
    colliding_columns = {
        name: lit("own") for name in ("language", "leaks", "masked", "draw", "Position")
    }
    docs_df = materialize(
        documents(spark, clean_rows + edge_case_rows, DOCUMENTS_SCHEMA).withColumns(
            {"n_chars": length("text"), **colliding_columns}
        )
    )
    doc_ids_by_stage = []
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, source))
        assert docs_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(
            [row.doc_id for row in docs_df.orderBy("doc_id").collect()]
        )
    final_ids = [None, *range(12), 24, 25]
    assert doc_ids_by_stage == [
        [None, 0, 1, *range(1, 12), 22, 23, 24, 25],
        [None, *range(12), 23, 24, 25],
        final_ids,
        final_ids,
    ]
    texts = {
        row.doc_id: row.text
        for row in docs_df.filter("n_chars = length(text)").collect()
    }
    assert texts[24] == f"{generate_text(24, 50)} password=[SECRET]"
    assert all(texts[doc_id] == text for doc_id, text, _, _ in clean_rows)

    mixed_df = materialize(corpus_pipeline.mix(spark, docs_df, source))
    assert mixed_df.columns == [*docs_df.columns, "_position", "epoch", "_size"]
    assert sorted(row._position for row in mixed_df.collect()) == list(
        range(mixed_df.count())
    )
    assert_colliding_columns_preserved(mixed_df)


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, source
):
    docs_df = documents(
        spark,
        [(1, "kati", None, None), (2, "42", None, None), (3, None, None, None)],
        DOCUMENTS_SCHEMA,
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_known_languages(
            spark, docs_df, source
        ).collect()
    ] == [1]


def test_empty_corpus(spark, source):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{source}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, source).collect() == []
