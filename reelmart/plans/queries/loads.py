"""Queries for file ingestion and staging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from reelmart.model.catalogue import Catalogue
from reelmart.plans import drills, loading, salvage
from reelmart.plans.staging import stage_movies
from reelmart.sources.layer import Layer
from reelmart.sources.raw import read_undeclared_tables


def _load_dataset(
    spark: SparkSession, source: str, target: str | None, dataset: str
) -> DataFrame:
    raw = loading.load_delivery(
        loading.read_delivery(spark, source, [dataset]), Layer(spark, target), [dataset]
    )
    return raw.read(loading.raw_table(dataset)).drop("file_name")


def load_akas_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the delivered version files, rejecting any with bad lines; return the raw table."""
    return _load_dataset(spark, source, target, "akas")


def load_basics_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the delivered title files, rejecting any with bad lines or null or duplicate keys; return the raw table."""
    return _load_dataset(spark, source, target, "basics")


def load_ratings_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the delivered rating files with exact decimals, rejecting any with bad lines; return the raw table."""
    return _load_dataset(spark, source, target, "ratings")


def load_resume_ledger(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Interrupt and resume the load of a full delivery; return each file's status and raw-layer row count."""
    return drills.simulate_interrupted_load(
        loading.read_delivery(spark, source), Layer(spark, target)
    )


def load_bad_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Validate a delivery without loading it; quarantine its bad lines and return them with rejection reasons."""
    with Layer(spark, target).release() as release:
        bad_lines = loading.find_bad_lines(loading.read_delivery(spark, source))
        return release.replace(loading.QUARANTINE, bad_lines).drop(
            "line_text", "line_bytes"
        )


def load_verify_encoding(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    datasets: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a directory, rejecting files with invalid UTF-8 or other bad lines; return each file's validation result.

    ``datasets`` maps file names or patterns to datasets, for files whose dataset cannot be inferred from the name.
    """
    return loading.load_with_encoding_report(
        loading.read_delivery(spark, source, named=datasets), Layer(spark, target)
    )


def films_in_refused_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the films that appear only in a delivery's rejected files, using permissive parsing."""
    return salvage.films_in_refused_files(loading.read_delivery(spark, source))


def stage_movie_tables(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    copy: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the staging layer; return each staged movie with its staged rating and version count.

    Additional source tables listed in ``copy`` are staged unfiltered.
    """
    staged = stage_movies(
        Catalogue.read(spark, source),
        Layer(spark, target),
        read_undeclared_tables(spark, source, copy),
    )
    counts = staged.version_summary(
        expr("count(*) AS staged_versions")
    ).withColumnRenamed("title_id", "tconst")
    return (
        staged.basics.select(
            "tconst", "primarytitle", "startyear", "runtimeminutes", "genres"
        )
        .join(staged.ratings, "tconst", "left")
        .join(counts, "tconst", "left")
        .fillna(0, ["staged_versions"])
    )
