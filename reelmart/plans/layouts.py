"""Read-optimized copies of the film data, which serve reports much like database indexes."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr

from reelmart.model.view import FilmView
from reelmart.operators.skew import hot_keys, key_hash
from reelmart.runtime import files
from reelmart.runtime.frames import shuffle_partitions
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize
from reelmart.sources.layer import Layer
from reelmart.sources.tables import Table
from reelmart.sources.views import create_database

log = logging.getLogger(__name__)

FACT_ATTRIBUTES = (
    "title_id",
    "region_code",
    "language_code",
    "year",
    "is_original_title",
    "decade",
)
LOCALIZED_PAIRS = Table(
    "localized_pairs", {"region_code": "string", "language_code": "string"}
)


def write_filter_layout(view: FilmView, layer: Layer) -> DataFrame:
    """Write the facts partitioned by ``is_original_title`` and ``decade``, sorted by region within each partition.

    This enables partition pruning on the first two columns, and file and row group skipping on region. The sort uses
    range partitioning, so a large decade or region is spread over many tasks and a small one gets a single file.
    """
    facts = view.film_versions(*FACT_ATTRIBUTES)
    table = Table.like(
        "facts_by_filter", facts, partition_by=("is_original_title", "decade")
    )
    with layer.release() as release:
        return release.replace(
            table.sorted_by("region_code", "language_code", "title_id"), facts
        )


def write_localized_pairs(view: FilmView, layer: Layer) -> DataFrame:
    """Write only the region and language of each localized version."""
    with layer.release() as release:
        return release.replace(
            LOCALIZED_PAIRS, view.localized_versions(*LOCALIZED_PAIRS.columns)
        )


@dataclass(frozen=True)
class TitleLayout:
    """Catalog tables ``films``, ``versions`` and ``genres``, co-bucketed by ``title_id``.

    Joins and aggregations by title need no shuffle. Because one task reads each bucket, versions of heavily
    skewed titles are stored in the ``oversized = true`` partition, which is read with a non-bucketed scan.
    """

    spark: SparkSession
    database: str

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")

    def genre_totals(self) -> DataFrame:
        """Return film, version and vote totals per genre, for films with at least one version."""
        measures = [
            expr("count(*) AS versions"),
            expr("count_if(NOT is_original_title) AS localized_versions"),
        ]
        versions = self.table("versions")
        regular_counts = (
            versions.filter("NOT oversized").groupBy("title_id").agg(*measures)
        )
        # Wrapping the grouping key in an array disables the bucketed scan. The result has under two rows per bucket.
        wrapped_counts = (
            versions.filter("oversized")
            .groupBy(array("title_id").alias("key"))
            .agg(*measures)
        )
        skewed_counts = broadcast(
            wrapped_counts.selectExpr(
                "key[0] AS title_id", "versions", "localized_versions"
            )
        )

        def join_films_and_genres(counts: DataFrame) -> DataFrame:
            return (
                self.table("films")
                .join(counts, "title_id")
                .join(self.table("genres"), "title_id")
            )

        return (
            join_films_and_genres(regular_counts)
            .unionByName(join_films_and_genres(skewed_counts))
            .groupBy("genre_name")
            .agg(
                expr("count(*) AS films"),
                expr("sum(versions) AS versions"),
                expr("sum(localized_versions) AS localized_versions"),
                expr("coalesce(sum(num_votes), 0) AS total_votes"),
            )
        )


def layout_database(path: str) -> str:
    """Return the default database name for the title layout at ``path``."""
    return f"title_layout_{uuid.uuid5(uuid.NAMESPACE_URL, path).hex[:12]}"


def write_title_layout(
    spark: SparkSession,
    view: FilmView,
    path: str,
    database: str | None = None,
    buckets: int | None = None,
) -> TitleLayout:
    """Write the three bucketed tables under ``path`` and register them in a catalog database with a stable name.

    Each run writes its own tables. The views ``films``, ``versions`` and ``genres`` are switched to them only after
    all three are complete, so reports keep reading the previous layout if a write fails.
    """
    database = database or layout_database(files.qualify_path(spark, path))
    buckets, run_id = buckets or shuffle_partitions(spark), uuid.uuid4().hex
    create_database(spark, database, path)

    def write_bucketed(name: str, df: DataFrame, *partition_by: str) -> None:
        writer = (
            df.write.format("parquet").bucketBy(buckets, "title_id").sortBy("title_id")
        )
        writer.saveAsTable(
            f"{database}.{name}_{run_id}",
            partitionBy=list(partition_by) or None,
            path=f"{path}/{run_id}/{name}",
        )

    def write_versions() -> None:
        facts = materialize(view.film_versions(*FACT_ATTRIBUTES))
        facts = facts.withColumn(
            "oversized",
            key_hash(["title_id"]).isin(*hot_keys(facts, ["title_id"], buckets)),
        )
        # Repartition regular titles to get one file per bucket; write skewed titles without a shuffle.
        repartitioned = facts.filter("NOT oversized").repartition(buckets, "title_id")
        write_bucketed(
            "versions", repartitioned.union(facts.filter("oversized")), "oversized"
        )

    films = view.film_totals().select(
        "title_id", "tconst", "primary_title", "year", "average_rating", "num_votes"
    )
    run_in_parallel(
        spark,
        [
            write_versions,
            partial(write_bucketed, "films", films.repartition(buckets, "title_id")),
            partial(
                write_bucketed,
                "genres",
                view.film_genres().repartition(buckets, "title_id"),
            ),
        ],
    )
    for name in ("films", "versions", "genres"):
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {database}.{name}_{run_id}"
        )
    log.info("the title layout is registered as the database %s", database)
    return TitleLayout(spark, database)
