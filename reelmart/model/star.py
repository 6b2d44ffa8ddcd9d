"""The star schema: one fact row per film version, five dimensions and a title-to-genre bridge table.

    dim_region ---+
    dim_language -+--< fact_film_version >-- dim_title --< bridge_title_genre >-- dim_genre
    dim_time -----+

The physical layout serves report queries much like database indexes: facts are partitioned by original-title flag
and decade and sorted by region, while title and bridge rows are sorted by title.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from reelmart.functions.films import decade_or_unknown
from reelmart.model.view import FilmView
from reelmart.operators.dimensions import dimension_table, join_dimensions
from reelmart.operators.joins import data_skipping_predicate, spread_join
from reelmart.sources.layer import Snapshot
from reelmart.sources.raw import AKAS_FEED, BASICS_CHANGES, RATINGS_FEED
from reelmart.sources.tables import ForeignKey, Table

# Surrogate key of the unknown member in the region, language, genre and time dimensions.
UNKNOWN_ID = 1

DIM_REGION = dimension_table(
    "dim_region", region_id="bigint", region_code="string", code_required=True
)
DIM_LANGUAGE = dimension_table(
    "dim_language", language_id="bigint", language_code="string", code_required=True
)
DIM_GENRE = dimension_table(
    "dim_genre", genre_id="bigint", genre_name="string", code_required=True
)
DIM_TIME = dimension_table(
    "dim_time", time_id="bigint", year="int", decade="int", code_required=True
)
DIM_TITLE = Table(
    "dim_title",
    {
        "title_id": "bigint",
        "tconst": "string",
        "primary_title": "string",
        "title_type": "string",
        "runtime_minutes": "int",
        "average_rating": "decimal(3,1)",
        "num_votes": "int",
        "localization_count": "int",  # counts all versions, including originals
        "num_regions": "int",
        "num_languages": "int",
        "year": "int",  # provides the year for facts appended later
    },
    key=("title_id",),
    unique=("tconst",),
    required=("tconst",),
).changed_by("tconst")
BRIDGE_TITLE_GENRE = Table(
    "bridge_title_genre",
    {"title_id": "bigint", "genre_id": "bigint"},
    key=("title_id", "genre_id"),
    foreign_keys=(ForeignKey("title_id", DIM_TITLE), ForeignKey("genre_id", DIM_GENRE)),
    sort_by=("title_id",),
)
FACT_FILM_VERSION = Table(
    "fact_film_version",
    {
        "version_id": "bigint",
        "title_id": "bigint",
        "region_id": "bigint",
        "language_id": "bigint",
        "time_id": "bigint",
        "is_original_title": "boolean",
        "event_id": "bigint",  # source feed event; null for versions loaded from the catalogue
        "fact_decade": "int",  # partition column: the decade of time_id
    },
    key=("version_id",),
    required=("title_id", "region_id", "language_id", "time_id"),
    foreign_keys=(
        ForeignKey("title_id", DIM_TITLE),
        ForeignKey("region_id", DIM_REGION),
        ForeignKey("language_id", DIM_LANGUAGE),
        ForeignKey("time_id", DIM_TIME),
    ),
    partition_by=("is_original_title", "fact_decade"),
    sort_by=("region_id", "title_id"),
)

SMALL_DIMENSIONS = {
    "region": DIM_REGION,
    "language": DIM_LANGUAGE,
    "genre": DIM_GENRE,
    "time": DIM_TIME,
}
STAR_TABLES = (
    *SMALL_DIMENSIONS.values(),
    DIM_TITLE,
    BRIDGE_TITLE_GENRE,
    FACT_FILM_VERSION,
)

# Auxiliary state tables: each film's distinct codes, and the updates applied since the last full refresh.
FILM_CODES = Table(
    "film_codes",
    {"tconst": "string", "regions": "array<string>", "languages": "array<string>"},
    key=("tconst",),
).changed_by("tconst")
APPLIED_CHANGES = Table(
    "applied_changes", BASICS_CHANGES.columns, key=("tconst",)
).changed_by("tconst")
APPLIED_READINGS = Table(
    "applied_readings", RATINGS_FEED.columns, key=("tconst",)
).changed_by("tconst")
APPLIED_EVENTS = AKAS_FEED.sorted_by("event_id").narrowed(
    "applied_events", "titleid", "region", "language", "isoriginaltitle"
)
APPLIED_REDIRECTS = Table(
    "applied_redirects",
    {"old_tconst": "string", "tconst": "string", "versions": "bigint"},
    key=("old_tconst",),
    sort_by=("old_tconst",),
)

# All Star instances share the same temp view names, so this lock is held until a statement has been resolved.
_VIEW_NAME_LOCK = Lock()


class Star(FilmView):
    """A published snapshot of the star schema, isolated from later refreshes."""

    def __init__(self, tables: Snapshot, fact_filters: Sequence[Column] = ()):
        self.tables = tables
        self._wanted_facts = fact_filters

    @property
    def built_from(self) -> set[str]:
        """Names of the source tables reflected in all seven star tables."""
        return set(self.tables.notes.get("built_from", ()))

    def read(self, table: Table) -> DataFrame:
        return self.tables.read(table.name)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run Spark SQL with the star tables as temp views, binding ``:name`` markers from ``parameters``."""
        with _VIEW_NAME_LOCK:
            for table in STAR_TABLES:
                self.read(table).createOrReplaceTempView(table.name)
            return self.tables.spark.sql(statement, args=dict(parameters or {}))

    def with_titles(self, df: DataFrame) -> DataFrame:
        """Add ``tconst`` by joining to the title dimension on ``title_id``."""
        return self._joined_by_title(
            df, self.read(DIM_TITLE).select("title_id", "tconst")
        )

    def _joined_by_title(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        counts_df = self.read(DIM_TITLE).selectExpr(
            "title_id", "localization_count AS count"
        )
        return spread_join(df, lookup, "title_id", counts=counts_df)

    def resolved_facts(self, condition: str = "true") -> DataFrame:
        """Filter facts by a condition on fact table columns, then add ``tconst``, codes, year and decade."""
        facts_df = self.with_titles(self.read(FACT_FILM_VERSION).filter(condition))
        return join_dimensions(
            facts_df, self.tables, DIM_REGION, DIM_LANGUAGE, DIM_TIME
        )

    def film_inventory(self, *measures: str) -> DataFrame:
        """Return each film's ``measures``, its ``fact_rows`` and ``bridge_rows`` counts, and its ``fact_year``."""
        fact_counts = self.read(FACT_FILM_VERSION).groupBy("title_id")
        fact_counts = fact_counts.agg(
            expr("count(*) AS fact_rows"), expr("max(time_id) AS time_id")
        )
        bridge_counts_df = (
            self.read(BRIDGE_TITLE_GENRE)
            .groupBy("title_id")
            .agg(expr("count(*) AS bridge_rows"))
        )
        measures = measures or (
            "primary_title",
            "average_rating",
            "num_votes",
            "localization_count",
            "num_regions",
        )
        films_df = self.read(DIM_TITLE).select("title_id", "tconst", *measures)
        counts_with_year_df = join_dimensions(fact_counts, self.tables, DIM_TIME)
        return (
            films_df.join(counts_with_year_df, "title_id", "left")
            .join(bridge_counts_df, "title_id", "left")
            .fillna(0, ["fact_rows", "bridge_rows"])
            .selectExpr(
                *films_df.columns, "fact_rows", "bridge_rows", "year AS fact_year"
            )
        )

    def film_totals(self) -> DataFrame:
        localized_df = self._localized_films([]).selectExpr(
            "title_id", "localized_count AS localized_versions"
        )
        films_df = self.read(DIM_TITLE).withColumnRenamed(
            "localization_count", "versions"
        )
        films_df = films_df.withColumn("decade", decade_or_unknown(col("year")))
        return films_df.join(localized_df, "title_id", "left").fillna(
            0, ["localized_versions"]
        )

    def film_genres(self) -> DataFrame:
        return join_dimensions(
            self.read(BRIDGE_TITLE_GENRE), self.tables, DIM_GENRE
        ).select("title_id", "genre_name")

    def narrowed(
        self,
        *,
        regions: Sequence[str] | None = None,
        decades: tuple[int, int] | None = None,
    ) -> Star:
        filters = [col("fact_decade").between(*decades)] if decades else []
        if regions is not None:
            filters.append(
                data_skipping_predicate(
                    self.read(DIM_REGION).filter(col("region_code").isin(*regions)),
                    ["region_id"],
                )
            )
        return Star(self.tables, [*self._wanted_facts, *filters])

    def _facts(self) -> DataFrame:
        return self.read(FACT_FILM_VERSION).filter(
            reduce(and_, self._wanted_facts, lit(True))
        )

    def _versions(
        self, attributes: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        required_columns = {*attributes, *conditions}
        dimensions = [
            table
            for table in (DIM_REGION, DIM_LANGUAGE, DIM_TIME)
            if required_columns & table.columns.keys()
        ]
        versions_df = join_dimensions(self._facts(), self.tables, *dimensions)
        for condition in conditions.values():
            versions_df = versions_df.filter(condition)
        if "genre_name" in attributes:
            version_columns = [
                name for name in attributes if name not in ("title_id", "genre_name")
            ]
            versions_df = self._joined_by_title(
                versions_df.select("title_id", *version_columns),
                self.read(BRIDGE_TITLE_GENRE),
            )
            versions_df = join_dimensions(versions_df, self.tables, DIM_GENRE)
        return versions_df.select(*attributes)

    def _localized_films(self, attributes: Sequence[str]) -> DataFrame:
        facts_by_title = (
            self._facts().filter("NOT is_original_title").groupBy("title_id")
        )
        films_df = facts_by_title.agg(
            expr("count(*) AS localized_count"), expr("max(time_id) AS time_id")
        )
        if DIM_TIME.columns.keys() & attributes:
            films_df = join_dimensions(films_df, self.tables, DIM_TIME)
        return (
            films_df.join(self.film_genres(), "title_id")
            if "genre_name" in attributes
            else films_df
        )
