"""The wide model: one fact per version, denormalized with its movie's year, rating, votes and version counts.

Unlike the star schema, it includes only movies with a year and genres, regardless of runtime. It has no unknown
members, so a missing code yields a null foreign key. A version is localized only if ``isoriginaltitle`` is false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from reelmart.functions.films import decade_of, has_year_and_genres, to_rating_decimal
from reelmart.functions.text import distinct_pieces
from reelmart.model.catalogue import Catalogue
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.dimensions import (
    MemberCandidates,
    add_members,
    append_facts,
    build_bridge_rows,
    dimension_table,
    with_member_ids,
)
from reelmart.operators.joins import spread_join
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.sources.layer import Layer, Release, Snapshot
from reelmart.sources.tables import ForeignKey, Table

DIM_REGION = dimension_table(
    "dim_region", region_id="bigint", region_code="string", region_name="string"
)
DIM_LANGUAGE = dimension_table(
    "dim_language", language_id="bigint", language_code="string", language_name="string"
)
DIM_GENRE = dimension_table("dim_genre", genre_id="bigint", genre_name="string")
DIM_TIME = dimension_table("dim_time", time_id="bigint", start_year="int", decade="int")
FACT_LOCALIZATION = Table(
    "fact_localization",
    {
        "fact_id": "bigint",
        "tconst": "string",
        "region_id": "bigint",
        "language_id": "bigint",
        "is_original_title": "boolean",
        "start_year": "int",
        "genres": "string",  # allows building the bridge table from stored facts without a join
        "average_rating": "decimal(3,1)",
        "num_votes": "int",
        "localization_count": "int",
        "num_regions": "int",
        "num_languages": "int",
        "batch_no": "int",  # the batch that inserted the fact; the three counts above cover only that batch
    },
    key=("fact_id",),
    required=("tconst",),
    foreign_keys=(
        ForeignKey("region_id", DIM_REGION),
        ForeignKey("language_id", DIM_LANGUAGE),
        ForeignKey("start_year", DIM_TIME),
    ),
)
FACT_GENRE = Table(
    "fact_genre",
    {"fact_id": "bigint", "genre_id": "bigint"},
    key=("fact_id", "genre_id"),
    foreign_keys=(
        ForeignKey("fact_id", FACT_LOCALIZATION),
        ForeignKey("genre_id", DIM_GENRE),
    ),
)

DIMENSIONS = {
    "region": DIM_REGION,
    "language": DIM_LANGUAGE,
    "genre": DIM_GENRE,
    "time": DIM_TIME,
}
TABLES = (*DIMENSIONS.values(), FACT_LOCALIZATION, FACT_GENRE)


def _summarize_movies(catalogue: Catalogue) -> DataFrame:
    """Return the values to denormalize, one row per movie. Code arrays include a null if any version's code is null."""
    summary = catalogue.movie_summary(
        expr("count_if(NOT isoriginaltitle) AS localization_count"),
        expr("bool_or(region IS NULL) AS lacks_region"),
        expr("bool_or(language IS NULL) AS lacks_language"),
    )
    return summary.selectExpr(
        "tconst",
        "startyear",
        "genres",
        "averagerating",
        "numvotes",
        "localization_count",
        "array_size(regions) AS num_regions",
        "array_size(languages) AS num_languages",
        "if(lacks_region, array_append(regions, NULL), regions) AS regions",
        "if(lacks_language, array_append(languages, NULL), languages) AS languages",
    )


def load_dimensions(release: Release, movies: DataFrame, codes: DataFrame) -> None:
    """Insert new members: all ``regions`` and ``languages`` in ``codes``, and the genres and years of eligible movies."""
    eligible_movies = movies.filter(has_year_and_genres())
    year = col("startyear")
    add_members(
        release,
        [
            MemberCandidates(
                DIM_REGION, codes.selectExpr("explode(regions) AS region_code")
            ),
            MemberCandidates(
                DIM_LANGUAGE, codes.selectExpr("explode(languages) AS language_code")
            ),
            MemberCandidates(
                DIM_GENRE,
                eligible_movies.select(
                    explode(distinct_pieces(col("genres"))).alias("genre_name")
                ),
            ),
            MemberCandidates(
                DIM_TIME,
                eligible_movies.select(
                    year.alias("start_year"), decade_of(year).alias("decade")
                ),
            ),
        ],
    )


def _build_fact_rows(tables: Snapshot, movies: DataFrame, akas: DataFrame) -> DataFrame:
    versions = akas.selectExpr(
        "titleid AS tconst",
        "region AS region_code",
        "language AS language_code",
        "isoriginaltitle AS is_original_title",
    )
    eligible_movies = movies.filter(
        has_year_and_genres() & col("localization_count").isNotNull()
    ).select(
        "tconst",
        col("startyear").alias("start_year"),
        "genres",
        to_rating_decimal().alias("average_rating"),
        col("numvotes").alias("num_votes"),
        "localization_count",
        "num_regions",
        "num_languages",
    )
    return with_member_ids(
        spread_join(versions, eligible_movies, "tconst"),
        tables,
        DIM_REGION,
        DIM_LANGUAGE,
    )


def load_wide_model(
    catalogue: Catalogue, layer: Layer, *, append: bool = False
) -> Snapshot:
    """Load the catalogue's versions as one batch, overwriting the model unless ``append`` is set.

    Appending leaves existing dimension, fact and bridge rows unchanged and continues their surrogate key sequences.
    """
    layer.declare(TABLES)
    with scratch_scope(layer.spark), layer.release(empty=not append) as release:
        movies = materialize(_summarize_movies(catalogue))
        load_dimensions(release, movies, movies)
        last_batch = (
            release.read(FACT_LOCALIZATION).agg(F.max("batch_no")).first()[0]
            if append
            else None
        )
        fact_rows = _build_fact_rows(release, movies, catalogue.akas).withColumn(
            "batch_no", lit((last_batch or 0) + 1)
        )
        facts = append_facts(release, FACT_LOCALIZATION, fact_rows)
        bridge_rows = build_bridge_rows(
            facts, "fact_id", distinct_pieces(col("genres")), release, DIM_GENRE
        )
        bridge_rows = release.append(FACT_GENRE, bridge_rows)
        enforce_constraints(
            release,
            TABLES,
            appended={FACT_LOCALIZATION.name: facts, FACT_GENRE.name: bridge_rows},
        )
    return release
