"""The reserved-key model, in which missing regions, languages and years map to the surrogate key -1.

The fact table has one row per movie version and includes the movie's rating. A bridge table links facts to genres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_except, col, explode, lit

from reelmart.functions.films import (
    UNKNOWN_NAME,
    decade_of,
    genre_names,
    to_rating_decimal,
)
from reelmart.functions.text import NULL_MARKER
from reelmart.model.catalogue import Catalogue, code_lists
from reelmart.operators.constraints import enforce_constraints
from reelmart.operators.dimensions import (
    MemberCandidates,
    add_members,
    append_facts,
    build_bridge_rows,
    dimension_table,
    list_members,
    with_member_ids,
)
from reelmart.operators.joins import spread_join
from reelmart.operators.keys import with_unique_ids
from reelmart.runtime.scratch import materialize, scratch_scope
from reelmart.sources.feeds import get_new_messages
from reelmart.sources.layer import Layer, Release, Snapshot
from reelmart.sources.tables import ForeignKey, Table

RESERVED_ID = -1

DIM_REGION = dimension_table("dim_region", region_id="bigint", region_name="string")
DIM_LANGUAGE = dimension_table(
    "dim_language", language_id="bigint", language_name="string"
)
DIM_GENRE = dimension_table("dim_genre", genre_id="bigint", genre_name="string")
DIM_TIME = dimension_table("dim_time", time_id="bigint", year="int", decade="int")
FACT_FILM_VERSION = Table(
    "fact_film_version",
    {
        "fact_id": "bigint",
        "tconst": "string",
        "region_id": "bigint",
        "language_id": "bigint",
        "time_id": "bigint",
        "is_original_title": "boolean",
        "average_rating": "decimal(3,1)",
        "num_votes": "int",
        "event_id": "bigint",  # source feed event of an appended fact
    },
    key=("fact_id",),
    required=("tconst", "region_id", "language_id", "time_id"),
    foreign_keys=(
        ForeignKey("region_id", DIM_REGION),
        ForeignKey("language_id", DIM_LANGUAGE),
        ForeignKey("time_id", DIM_TIME),
    ),
    defaults=dict.fromkeys(("region_id", "language_id", "time_id"), str(RESERVED_ID)),
)
FACT_GENRE_BRIDGE = Table(
    "fact_genre_bridge",
    {"fact_id": "bigint", "genre_id": "bigint"},
    key=("fact_id", "genre_id"),
    foreign_keys=(
        ForeignKey("fact_id", FACT_FILM_VERSION),
        ForeignKey("genre_id", DIM_GENRE),
    ),
)
REJECTED_FACTS = Table("rejected_facts", FACT_FILM_VERSION.columns)

DIMENSIONS = {
    "region": DIM_REGION,
    "language": DIM_LANGUAGE,
    "genre": DIM_GENRE,
    "time": DIM_TIME,
}
TABLES = (*DIMENSIONS.values(), FACT_FILM_VERSION, FACT_GENRE_BRIDGE)


def members(tables: Snapshot) -> DataFrame:
    """List all members of the four dimensions. The unknown year is stored as null and listed as 'Unknown'."""
    return list_members(tables, DIMENSIONS).fillna(UNKNOWN_NAME, ["member_code"])


def _movie_versions(catalogue: Catalogue) -> DataFrame:
    """Join each version to its movie's attributes, producing fact rows ready for dimension key lookup."""
    movies_with_ratings = catalogue.movies().join(catalogue.ratings, "tconst", "left")
    movies = materialize(
        movies_with_ratings.selectExpr(
            "tconst", "startyear AS year", "genres", "averagerating", "numvotes"
        )
    )
    versions = catalogue.akas.selectExpr(
        "titleid AS tconst", "region", "language", "isoriginaltitle"
    )
    return spread_join(versions, movies, "tconst").select(
        "tconst",
        "region",
        "language",
        "year",
        "genres",
        col("isoriginaltitle").alias("is_original_title"),
        to_rating_decimal().alias("average_rating"),
        col("numvotes").alias("num_votes"),
    )


def load_dimensions(release: Release, movies: DataFrame, codes: DataFrame) -> None:
    """Insert new regions and languages from ``codes``, genres and years from ``movies``, and missing reserved members."""

    def build_candidates(
        dimension: Table, df: DataFrame, names: Column
    ) -> MemberCandidates:
        return MemberCandidates(
            dimension,
            df.select(explode(names).alias(*dimension.unique)),
            (RESERVED_ID, UNKNOWN_NAME),
        )

    def drop_null_codes(array_col: str) -> Column:
        return array_except(array_col, lit([NULL_MARKER, None]))

    years = movies.select(
        col("startyear").alias("year"), decade_of(col("startyear")).alias("decade")
    )
    add_members(
        release,
        [
            build_candidates(DIM_REGION, codes, drop_null_codes("regions")),
            build_candidates(DIM_LANGUAGE, codes, drop_null_codes("languages")),
            build_candidates(DIM_GENRE, movies, genre_names()),
            MemberCandidates(DIM_TIME, years, (RESERVED_ID, None, None)),
        ],
    )


def build_reserved_model(catalogue: Catalogue, layer: Layer) -> Snapshot:
    """Rebuild the model from the catalogue. Dimension members get ids starting at 1, ordered by code.

    Versions are joined to movies once and materialized with their ids, then reused for the fact and bridge tables.
    """
    layer.declare(TABLES)
    with scratch_scope(layer.spark), layer.release(empty=True) as release:
        versions = materialize(with_unique_ids(_movie_versions(catalogue), "fact_id"))
        load_dimensions(release, catalogue.movies(), code_lists(versions))
        renamed = versions.withColumnsRenamed(
            {"region": "region_name", "language": "language_name"}
        )
        facts = with_member_ids(
            renamed, release, DIM_REGION, DIM_LANGUAGE, DIM_TIME, unknown_id=RESERVED_ID
        )
        bridge_rows = build_bridge_rows(
            versions, "fact_id", genre_names(), release, DIM_GENRE
        )
        release.replace_all(
            [(FACT_FILM_VERSION, facts), (FACT_GENRE_BRIDGE, bridge_rows)]
        )
        enforce_constraints(release, TABLES)
    return release


def append_region_events(
    layer: Layer, catalogue: Catalogue, events: DataFrame
) -> Snapshot:
    """Append a fact for each new movie event, supplying only its title, original-title flag and region.

    The other foreign keys use their column defaults. A failed region lookup yields an explicit null, which the
    default does not replace, so that event is quarantined in ``rejected_facts``.
    """
    candidates = events.selectExpr(
        "event_id",
        "titleid AS tconst",
        "region AS region_name",
        "isoriginaltitle AS is_original_title",
    )
    candidates = spread_join(
        candidates, catalogue.movies().select("tconst"), "tconst", "left_semi"
    )
    with scratch_scope(layer.spark), layer.release() as release:
        new_events = materialize(
            get_new_messages(release, FACT_FILM_VERSION, candidates, "event_id")
        )
        facts = append_facts(
            release,
            FACT_FILM_VERSION,
            with_member_ids(new_events, release, DIM_REGION),
            REJECTED_FACTS,
        )
        enforce_constraints(
            release, [FACT_FILM_VERSION], appended={FACT_FILM_VERSION.name: facts}
        )
    return release
