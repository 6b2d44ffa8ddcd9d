"""Queries that run the corpus operators with production settings, given a SparkSession and a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from reelmart.llm.decontamination import find_contamination
from reelmart.llm.documents import limit_arrow_batch_size
from reelmart.llm.html_text import extract_text
from reelmart.llm.language import fit_languages, identify_languages
from reelmart.llm.licenses import find_licenses
from reelmart.llm.mixing import Mix, mix_sources, cyclic_weights, word_count
from reelmart.llm.neighbours import nearest_neighbours
from reelmart.llm.repeated_bytes import remove_repeated_bytes
from reelmart.llm.repeated_words import remove_repeated_words
from reelmart.llm.secrets import GENERIC_RULES, find_secrets
from reelmart.llm.simhash import near_duplicate_groups


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a corpus table, limiting the session's Arrow batch size to handle large rows."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def build_training_mix(docs: DataFrame, size: Column | None = None) -> Mix:
    """Build a mix with a budget of 1.5x the corpus word count, cyclic source weights 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, cyclic_weights([5, 2, 1]), budget_share=1.5, max_epochs=2, size=size
    )


def _total_span_length(spans: str) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the training mix uses from each document, with its source's size and target."""
    word_counts_df = read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count().alias("words")
    )
    return (
        build_training_mix(word_counts_df, col("words"))
        .usage()
        .select("doc_id", "mix.*", "source")
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours, by inner product, of those with an id divisible by 20."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), k=20
    ).pairs


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    return extract_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, returning per-document counts and a checksum."""
    return remove_repeated_bytes(
        read_table(spark, sf_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        (length("kept") + _total_span_length("removed")).alias("n_bytes"),
        _total_span_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove word 13-grams that occur in an earlier document, returning per-document counts and a checksum."""
    return remove_repeated_words(
        read_table(spark, sf_dir, "documents"), min_words=13
    ).select(
        "doc_id",
        "n_words",
        _total_span_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, using a model trained with a quarter of the documents held out."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(docs, fit_languages(docs.filter(~is_held_out)))
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "language.*"
    ).withColumnRenamed("lang", "lang_pred")


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items, and report the item with the highest coverage for each."""
    contamination_df = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    top_leak = get("leaks", 0)
    return contamination_df.select(
        "doc_id",
        top_leak.isNotNull().alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        top_leak.item_id.alias("item_id"),
        coalesce(top_leak.coverage, lit(0.0)).alias("coverage"),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a checksum of the generic rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda match: match.kind.isin(*kinds))

    def format_matches(matches: Column) -> Column:
        formatted = transform(
            matches, lambda match: concat_ws(":", match.kind, match.start, match.end)
        )
        return array_join(formatted, ",")

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_matches(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_matches(col("secrets")).alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's license matches, plus the license, category and coverage of its highest-coverage match."""
    best_match = get(
        F.filter(
            "licenses", lambda match: match.coverage == array_max("licenses.coverage")
        ),
        0,
    )
    return find_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(best_match[name].alias(name) for name in ("license", "category", "coverage")),
        "licenses",
    )
