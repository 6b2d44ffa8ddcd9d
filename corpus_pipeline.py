"""Five-stage pipeline that builds a training mix from raw documents, materializing each stage's output.

Each stage takes a SparkSession, the previous stage's output and the source table directory. All stages except the
last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size

from reelmart.llm.decontamination import find_contamination
from reelmart.llm.documents import unique_column_name, limit_arrow_batch_size
from reelmart.llm.language import fit_languages, has_letter, identify_languages
from reelmart.llm.queries import read_table, build_training_mix
from reelmart.llm.secrets import redact_secrets
from reelmart.llm.simhash import drop_near_duplicates
from reelmart.runtime.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for one of the languages in the labeled data.

    Null texts and texts with no letters are dropped. Unlabeled documents are scored like any other. If no document
    is labeled, no model can be trained, so every text that contains a letter is kept.
    """
    limit_arrow_batch_size(spark)
    model = fit_languages(docs)
    lang_col = unique_column_name(docs, "language")
    if not model.languages:
        return docs.filter(has_letter("text"))
    return (
        identify_languages(docs, model, into=lang_col)
        .filter(col(lang_col).score >= MIN_LANGUAGE_SCORE)
        .drop(lang_col)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item. Null and empty texts are kept."""
    matches_col = unique_column_name(docs, "leaks")
    return (
        find_contamination(
            docs, read_table(spark, sf_dir, "benchmark"), into=matches_col
        )
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets are unchanged."""
    masked_col = unique_column_name(docs, "masked")
    updates = {"text": coalesce(masked_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(masked_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return redact_secrets(docs, into=masked_col).withColumns(updates).drop(masked_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document sample, with its ``position``, ``epoch`` and ``size`` in words.

    Texts with no words are never sampled. A new column gets an underscore if its name collides with an input column.
    """
    sample_col = unique_column_name(docs, "draw")
    new_columns = {
        unique_column_name(docs, name): col(sample_col)[name]
        for name in ("position", "epoch", "size")
    }
    return (
        build_training_mix(docs)
        .stream(into=sample_col)
        .withColumns(new_columns)
        .drop(sample_col)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output as Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
