"""Pre-load data quality checks for the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    first,
    lit,
    struct,
    to_date,
)

from reelmart.functions.films import genre_names, is_valid_rating_record
from reelmart.functions.text import folded
from reelmart.model.catalogue import CATALOGUE_TABLES, Catalogue
from reelmart.operators.constraints import summarize_duplicate_keys, find_orphan_keys
from reelmart.operators.joins import spread_join
from reelmart.operators.merge import last_per_key
from reelmart.operators.profile import profile_columns
from reelmart.operators.running import max_before, with_running_aggregates
from reelmart.runtime.frames import union_all
from reelmart.runtime.parallel import run_in_parallel
from reelmart.sources.feeds import FEED_TABLES, LATENESS_THRESHOLD, Feeds


def find_unique_key_violations(source: Catalogue) -> DataFrame:
    """Return the key values that should be unique but appear in multiple rows."""
    rules = {
        "basics_key": (source.basics, ["tconst"]),
        "ratings_key": (source.ratings, ["tconst"]),
        "akas_key": (source.akas, ["titleid", "ordering"]),
        "name_year": (source.basics, ["primarytitle", "startyear"]),
    }

    def find_violations(rule_name: str, df: DataFrame, keys: list[str]) -> DataFrame:
        return summarize_duplicate_keys(df, keys).selectExpr(
            f"'{rule_name}' AS rule_name",
            f"{keys[0]} AS key_text",
            f"int({keys[1] if len(keys) > 1 else 'NULL'}) AS key_number",
            "copies",
            "distinct_rows",
        )

    checks = [partial(find_violations, name, *rule) for name, rule in rules.items()]
    return union_all(run_in_parallel(source.basics.sparkSession, checks))


def count_null_patterns(source: Catalogue) -> DataFrame:
    """Count versions by null pattern across the required fact columns: title, region, language and year."""
    versions = source.akas.selectExpr(
        "titleid",
        "titleid IS NULL AS missing_title",
        "region IS NULL AS missing_region",
        "language IS NULL AS missing_language",
    )
    titles_with_year = source.basics.filter("startyear IS NOT NULL").selectExpr(
        "tconst AS titleid", "false AS missing_year"
    )
    null_flags = (
        spread_join(versions, titles_with_year, "titleid", "left")
        .fillna(True, ["missing_year"])
        .drop("titleid")
    )
    patterns = null_flags.groupBy(*null_flags.columns).agg(
        expr("count(*) AS row_count")
    )
    return patterns.withColumn(
        "passed", expr(f"NOT ({' OR '.join(null_flags.columns)})")
    )


def find_orphan_title_ids(
    basics: DataFrame, child_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Return title ids missing from ``basics``. ``child_keys`` maps table names to single-column DataFrames of ids."""
    ids = union_all(
        df.toDF("missing_id").withColumn("child_table", lit(name))
        for name, df in child_keys.items()
    )
    orphans = find_orphan_keys(
        ids, basics.selectExpr("tconst AS missing_id"), "missing_id", by=["child_table"]
    )
    return orphans.select("child_table", "missing_id", "row_count")


def profile_source(source: Catalogue) -> DataFrame:
    """Profile every column of the three source tables."""
    return union_all(
        profile_columns(df.select(*table.columns)).select(
            lit(table.name).alias("table_name"), "*"
        )
        for table, df in zip(
            CATALOGUE_TABLES, (source.basics, source.ratings, source.akas)
        )
    )


def find_spelling_variants(source: Catalogue) -> DataFrame:
    """Find codes and genres that differ from a more frequent value only in case or padding, splitting its counts."""
    occurrences = [
        source.akas.unpivot([], ["region", "language"], "dim_name", "spelling"),
        source.basics.select(
            lit("genre").alias("dim_name"), explode(genre_names()).alias("spelling")
        ),
    ]
    spellings = (
        union_all(occurrences)
        .dropna()
        .groupBy("dim_name", "spelling")
        .agg(expr("count(*) AS uses"))
    )
    frequency_window = Window.partitionBy("dim_name", folded(col("spelling"))).orderBy(
        desc("uses"), "spelling"
    )
    canonical_cols = {
        f"usual_{name}": first(name).over(frequency_window)
        for name in ("spelling", "uses")
    }
    return spellings.withColumns(canonical_cols).filter("spelling != usual_spelling")


def find_vote_decreases(readings: DataFrame) -> DataFrame:
    """Return valid rating records whose cumulative vote count is lower than in the title's previous record.

    Records are first deduplicated by title and timestamp, keeping the highest ``reading_id``.
    """
    valid_df = readings.filter(is_valid_rating_record()).select(
        "reading_id", "tconst", "observed_at", "numvotes"
    )
    deduplicated_df = last_per_key(valid_df, ["tconst", "observed_at"], ["reading_id"])
    previous = max_before(struct("observed_at", "numvotes"))
    return (
        with_running_aggregates(
            deduplicated_df, ["tconst"], "observed_at", previous=previous
        )
        .filter("numvotes < previous.numvotes")
        .selectExpr(
            *valid_df.columns,
            "previous.observed_at AS previous_at",
            "previous.numvotes AS previous_votes",
        )
    )


def profile_deliveries(feeds: Feeds) -> DataFrame:
    """Count distinct messages, duplicate deliveries, and late and early arrivals per feed and arrival date."""
    # The first three columns of every feed are the message id, event time and first arrival time.
    deliveries = union_all(
        df.select(lit(table.name), *list(table.columns)[:3]).toDF(
            "feed", "id", "happened_at", "received_at"
        )
        for table, df in zip(FEED_TABLES, feeds)
    )
    arrival_time = col("received_at")
    event_time = col("happened_at")
    return (
        deliveries.groupBy(*deliveries.columns)
        .agg(expr("count(*) - 1 AS repeats"))
        .groupBy("feed", to_date(arrival_time).alias("received_date"))
        .agg(
            expr("count(*) AS messages"),
            expr("sum(repeats) AS repeats"),
            count_if(arrival_time > event_time + lit(LATENESS_THRESHOLD)).alias("late"),
            count_if(arrival_time < event_time).alias("early"),
        )
    )
