"""The source catalogue: titles, their ratings and their versions, as raw or staged tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    sort_array,
)

from reelmart.functions.films import (
    code_or_unknown,
    decade_or_unknown,
    genre_names,
    has_valid_runtime,
    is_known_code,
    is_localized,
    is_movie,
    year_or_unknown,
)
from reelmart.model.view import FilmView
from reelmart.operators.joins import spread_join
from reelmart.runtime.frames import is_broadcastable, create_empty_df
from reelmart.sources.layer import Snapshot
from reelmart.sources.raw import TITLE_AKAS, TITLE_BASICS, TITLE_RATINGS, read_table
from reelmart.sources.tables import Table

CATALOGUE_TABLES = (TITLE_BASICS, TITLE_RATINGS, TITLE_AKAS)


def code_lists(versions_df: DataFrame) -> DataFrame:
    """Return the distinct code pairs, including nulls, as the array columns ``regions`` and ``languages``."""
    pairs_df = versions_df.select("region", "language").distinct()
    return pairs_df.selectExpr(
        "array(region) AS regions", "array(language) AS languages"
    )


@dataclass(frozen=True)
class Catalogue(FilmView):
    """A ``FilmView`` over the three source tables that uses ``tconst`` as the ``title_id``.

    ``akas`` can be heavily skewed towards a single title, so versions are either pre-aggregated per title before
    a join or joined with ``spread_join``.
    """

    basics: DataFrame
    ratings: DataFrame
    akas: DataFrame
    # Names of the tables that were skipped and replaced with empty DataFrames.
    omitted: frozenset[str] = frozenset()

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, without: Collection[Table] = ()
    ) -> Catalogue:
        """Read a directory of Parquet tables. Tables in ``without`` need not exist and are treated as empty."""
        return cls(
            *(
                (
                    create_empty_df(spark, table.schema)
                    if table in without
                    else read_table(spark, source, table)
                )
                for table in CATALOGUE_TABLES
            ),
            frozenset(table.name for table in without),
        )

    @classmethod
    def read_unrated(cls, spark: SparkSession, source: str) -> Catalogue:
        return cls.read(spark, source, without=[TITLE_RATINGS])

    @classmethod
    def stored_in(cls, snapshot: Snapshot) -> Catalogue:
        return cls(*(snapshot.read(table.name) for table in CATALOGUE_TABLES))

    def with_events(self, events_df: DataFrame) -> Catalogue:
        """Return a copy with deduplicated feed events appended to ``akas``. Only those rows have an ``event_id``."""
        new_versions_df = events_df.select(
            "event_id", *TITLE_AKAS.columns
        ).dropDuplicates(["event_id"])
        return replace(
            self, akas=self.akas.unionByName(new_versions_df, allowMissingColumns=True)
        )

    def where_versions(self, condition: Column) -> Catalogue:
        """Return a copy with ``akas`` filtered by ``condition``."""
        return replace(self, akas=self.akas.filter(condition))

    def movies(self) -> DataFrame:
        return self.basics.filter(is_movie())

    def versions_of(self, titles_df: DataFrame, *columns: str) -> DataFrame:
        """Return the ``akas`` rows for each ``tconst`` in ``titles_df``, optionally with a subset of columns."""
        versions_df = self.akas.select("titleid", *columns) if columns else self.akas
        return spread_join(
            versions_df,
            titles_df.selectExpr("tconst AS titleid"),
            "titleid",
            "left_semi",
        )

    def films(self) -> DataFrame:
        """Return one row per film, with ``genres`` as an array."""
        return self.basics.filter(is_movie() & has_valid_runtime()).select(
            expr("tconst AS title_id"),
            expr("tconst"),
            expr("primarytitle AS primary_title"),
            expr("originaltitle AS original_title"),
            expr("runtimeminutes AS runtime_minutes"),
            year_or_unknown().alias("year"),
            decade_or_unknown(col("startyear")).alias("decade"),
            genre_names().alias("genres"),
        )

    def rated_films(self) -> DataFrame:
        """Return ``films`` with ``num_votes`` and ``average_rating``, both null for unrated films.

        The rating is rounded half up to one decimal place.
        """
        ratings_df = self.ratings.selectExpr(
            "tconst AS title_id",
            "round(averagerating, 1) AS average_rating",
            "numvotes AS num_votes",
        )
        return self.films().join(ratings_df, "title_id", "left")

    def version_summary(self, *measures: Column) -> DataFrame:
        """Aggregate ``akas`` by ``title_id``, including titles that are not films."""
        return self.akas.groupBy(expr("titleid AS title_id")).agg(*measures)

    def movie_summary(self, *measures: Column) -> DataFrame:
        """Return each movie's ``basics`` and ``ratings`` columns with its version aggregates (null if no versions).

        The aggregates are ``measures`` plus ``regions`` and ``languages``, the distinct non-null codes. These sets are
        bounded by the cardinality of the codes, so they stay small even for a heavily skewed title.
        """
        code_aggs = expr("collect_set(region) AS regions"), expr(
            "collect_set(language) AS languages"
        )
        summary_df = self.version_summary(*code_aggs, *measures).withColumnRenamed(
            "title_id", "tconst"
        )
        return (
            self.movies()
            .join(self.ratings, "tconst", "left")
            .join(summary_df, "tconst", "left")
        )

    def movie_codes(self) -> DataFrame:
        """Return only the ``regions`` and ``languages`` used by movies, for jobs that don't need per-movie rows."""
        return code_lists(self.versions_of(self.movies(), "region", "language"))

    def film_totals(self) -> DataFrame:
        """Return each film with its ratings and version counts. This implementation also includes ``genres``."""
        localized_count = count_if(is_localized()).alias("localized_versions")
        counts_df = self.version_summary(expr("count(*) AS versions"), localized_count)
        return (
            self.rated_films()
            .join(counts_df, "title_id", "left")
            .fillna(0, counts_df.columns[1:])
        )

    def film_genres(self) -> DataFrame:
        return self.films().selectExpr("title_id", "explode(genres) AS genre_name")

    def title_markets(self, code_column: str = "region") -> DataFrame:
        """Return ``markets`` per ``title_id``: the sorted known regions or languages of its localized versions.

        Titles with no markets are omitted.
        """
        localized = self.where_versions(is_localized() & is_known_code(code_column))
        return localized.version_summary(
            sort_array(collect_set(code_column)).alias("markets")
        )

    def film_markets(self) -> DataFrame:
        """Return ``tconst`` and ``markets`` for each film with at least one market."""
        markets_df = self.title_markets().join(
            self.films().select("title_id"), "title_id", "left_semi"
        )
        return markets_df.withColumnRenamed("title_id", "tconst")

    def _films_with(self, attributes: Sequence[str]) -> DataFrame:
        select_exprs = [
            "explode(genres) AS genre_name" if name == "genre_name" else name
            for name in attributes
        ]
        return self.films().selectExpr("title_id", *select_exprs)

    def narrowed(
        self,
        *,
        regions: Sequence[str] | None = None,
        decades: tuple[int, int] | None = None,
    ) -> Catalogue:
        if not decades or decades[0] < 0:
            return self
        return replace(
            self,
            basics=self.basics.filter(
                col("startyear").between(decades[0], decades[1] + 9)
            ),
        )

    def _sides(
        self, attributes: Sequence[str], conditions: Mapping[str, Column]
    ) -> tuple[DataFrame, DataFrame, str]:
        """Return the version and film sides of the join, each projected to its own attributes, and the join type."""
        versions_df = self.akas.selectExpr(
            "titleid AS title_id",
            *({"title"} & set(attributes)),
            "region AS region_code",
            "language AS language_code",
            "isoriginaltitle <=> true AS is_original_title",
        )
        # Filter before replacing missing codes with 'UNK' so the predicates can be pushed down to the Parquet scan.
        for condition in conditions.values():
            versions_df = versions_df.filter(condition)
        version_columns = [
            name for name in versions_df.columns[1:] if name in attributes
        ]
        film_columns = [name for name in attributes if name not in versions_df.columns]
        versions_df = versions_df.select(
            "title_id",
            *(
                code_or_unknown(name).alias(name) if name.endswith("_code") else name
                for name in version_columns
            ),
        )
        return (
            versions_df,
            self._films_with(film_columns),
            "inner" if film_columns else "left_semi",
        )

    def _versions(
        self, attributes: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        versions_df, films_df, join_type = self._sides(attributes, conditions)
        return spread_join(versions_df, films_df, "title_id", join_type).selectExpr(
            *attributes
        )

    def _version_counts(
        self, attributes: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        versions_df, films_df, join_type = self._sides(attributes, conditions)
        if is_broadcastable(films_df):
            return versions_df.join(
                broadcast(films_df), "title_id", join_type
            ).withColumn("localized_count", lit(1))
        # Pre-aggregating leaves at most one row per title and code combination, so hot key detection is unnecessary.
        counts_df = versions_df.groupBy(*versions_df.columns).agg(
            expr("count(*) AS localized_count")
        )
        return counts_df.join(films_df, "title_id", join_type)

    def _localized_films(self, attributes: Sequence[str]) -> DataFrame:
        counts_df = self.where_versions(is_localized()).version_summary(
            expr("count(*) AS localized_count")
        )
        return self._films_with(
            [name for name in attributes if name != "title_id"]
        ).join(counts_df, "title_id")
