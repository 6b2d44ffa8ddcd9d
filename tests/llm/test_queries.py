"""Test corpus queries on the sample tables against brute-force results and held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from reelmart.llm import queries
from reelmart.llm.__main__ import main
from reelmart.llm.definitions import SUBSTRING_DEDUP_SQL
from tests.llm import brute_force


@pytest.fixture(scope="module")
def source(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def docs(source) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{source}/documents.parquet").to_pylist()
    )


@pytest.fixture
def run(spark, source):
    def collect_sorted_rows(query, schema_prefix: str) -> list:
        result_df = query(spark, source)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        return sorted(result_df.collect())

    return collect_sorted_rows


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_source_mix(run, docs):
    rows = run(
        queries.source_mix,
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    )
    assert [row[:2] for row in rows] == [
        (doc_id, len(brute_force.WORD_PATTERN.findall(text))) for doc_id, text in docs
    ]
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    for source in {row.source for row in rows}:
        source_rows = [row for row in rows if row.source == source]
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) <= max(row.size for row in source_rows)


def test_embedding_neighbours(run, source):
    rows = run(
        queries.embedding_neighbours,
        "query_id bigint, rank int, vec_id bigint, score double",
    )
    embeddings = np.array(
        pq.read_table(f"{source}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id in brute_force.top_k_by_inner_product(
            embeddings, range(0, len(embeddings), 20), 20
        )
    }
    assert len(rows) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in rows}) >= 0.9 * len(
        expected
    )


def test_page_text(run, source):
    rows = run(queries.page_text, "page_id bigint, url string, text string")
    assert len(rows) == pq.read_metadata(f"{source}/pages.parquet").num_rows
    assert all(
        "* " in row.text
        and "©" in row.text
        and "<p>" not in row.text
        and "track(" not in row.text
        for row in rows
    )


def test_suffix_array_dedup(run, docs):
    rows = run(
        queries.suffix_array_dedup,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string",
    )
    sizes = [len(text.encode()) for _, text in docs]
    expected = zip(sizes, brute_force.without_repeated_bytes(docs, 400))
    assert rows == [
        (doc_id, size, size - len(deduplicated), len(spans), sha256(deduplicated))
        for size, (doc_id, deduplicated, spans) in expected
    ]


def test_substring_dedup(run, source):
    rows = run(
        queries.substring_dedup,
        "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/documents.parquet").create_view("documents")
        assert rows == sorted(connection.sql(SUBSTRING_DEDUP_SQL).fetchall())


def test_language_id(run, source):
    rows = run(
        queries.language_id,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    labels = (
        pq.read_table(f"{source}/documents.parquet")
        .sort_by("doc_id")["lang"]
        .to_pylist()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == label
                for row, label in zip(rows, labels, strict=True)
                if row.held_out
            ]
        )
        >= 0.95
    )


def test_benchmark_decontamination(run, source, docs):
    rows = run(queries.benchmark_decontamination, "doc_id bigint, contaminated boolean")
    benchmark_items = [
        text.lower()
        for text in pq.read_table(f"{source}/benchmark.parquet")["text"].to_pylist()
    ]
    assert [row[:2] for row in rows] == [
        (doc_id, any(item in text.lower() for item in benchmark_items))
        for doc_id, text in docs
    ]
    assert any(row.contaminated for row in rows)


def test_secret_scan(run, docs):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    for row, (doc_id, text) in zip(run(queries.secret_scan, schema), docs, strict=True):
        matches = brute_force.find_generic_secrets(text)
        kind_counts = Counter(kind for kind, _, _ in matches)
        serialized_spans = ",".join("{}:{}:{}".format(*match) for match in matches)
        assert row == (
            doc_id,
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialized_spans.encode()),
            serialized_spans,
        )


def test_simhash_near_dedup(run, docs):
    rows = run(
        queries.simhash_near_dedup,
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    components = brute_force.hamming_components(fingerprints, 3)
    assert rows == [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]


def test_license_scan(run, docs):
    rows = run(
        queries.license_scan,
        "doc_id bigint, license string, category string, coverage double",
    )
    expected_ids = [
        doc_id
        for doc_id, text in docs
        if "licens" in text.lower() or "rights reserved" in text.lower()
    ]
    assert [row.doc_id for row in rows if row.license] == expected_ids != []


def test_cli_writes_query_result(spark, source, docs, tmp_path):
    main(["secret_scan", source, str(tmp_path / "result")])
    assert pq.read_table(tmp_path / "result").num_rows == len(docs)
