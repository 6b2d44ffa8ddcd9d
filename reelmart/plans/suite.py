"""Multi-step pipelines: run all star schema audits and reports, or process delivered files end to end."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelmart.model.catalogue import Catalogue
from reelmart.model.view import FilmView
from reelmart.model.warehouse import Warehouse
from reelmart.plans.loading import load_delivery
from reelmart.plans.refresh import refresh_star
from reelmart.quality.audits import audit_load, audit_titles
from reelmart.reports import headline
from reelmart.runtime.frames import union_all
from reelmart.runtime.parallel import run_in_parallel
from reelmart.sources.layer import Layer, Snapshot
from reelmart.sources.tables import Table

AUDITS = {"audit_warehouse_load": audit_load, "audit_title_values": audit_titles}
STAR_REPORTS = {
    "top_region_languages": headline.top_region_languages,
    "votes_by_localization": headline.votes_by_localization,
    "genres_by_region": headline.genres_by_region,
    "genre_trend": headline.genre_trend,
    "localization_correlation": headline.localization_correlation,
}
# These reports only reshape another report, so they are built from its stored output.
DERIVED_REPORTS = {
    "top_region_languages": ("top_regions", headline.leading_regions),
    "genres_by_region": ("genre_region_matrix", headline.as_matrix),
    "genre_trend": ("genre_trend_series", headline.as_series),
}
RESULT_NAMES = (*AUDITS, *STAR_REPORTS, *(name for name, _ in DERIVED_REPORTS.values()))

# The total column of each of the four main reports, followed by the schema of their union.
MAIN_TOTAL_COLUMNS = {
    "top_region_languages": "localized_count",
    "votes_by_localization": "film_count",
    "genres_by_region": "adaptation_count",
    "genre_trend": "localized_films",
}
MAIN_REPORTS = Table(
    "main_reports",
    {
        **dict.fromkeys(
            (
                "report_name",
                "region_name",
                "language_name",
                "localization_level",
                "genre_name",
            ),
            "string",
        ),
        "decade": "int",
        "total": "bigint",
        "avg_votes": "double",
    },
)


def main_reports(view: FilmView) -> DataFrame:
    """Union the four main reports into a common schema, filling missing columns with nulls."""
    return union_all(
        MAIN_REPORTS.conform(
            STAR_REPORTS[name](view).withColumns(
                {"report_name": lit(name), "total": col(total_col)}
            )
        )
        for name, total_col in MAIN_TOTAL_COLUMNS.items()
    )


def run_reports(
    source: Catalogue,
    warehouse: Warehouse,
    output: Layer,
    reports: Collection[str] = tuple(STAR_REPORTS),
) -> Snapshot:
    """Audit the published star schema, then run ``reports`` and their derived reports, overwriting ``output``.

    All results use the same snapshot, even during a concurrent refresh. Failed audits do not stop the run.
    """
    star = warehouse.published_star()
    with output.release(empty=True) as release:

        def run_and_write(
            name: str, query: Callable[..., DataFrame], *inputs
        ) -> DataFrame:
            result = query(*inputs)
            return release.replace(Table.like(name, result), result)

        def write_report(name: str) -> None:
            report_df = run_and_write(name, STAR_REPORTS[name], star)
            if name in DERIVED_REPORTS:
                run_and_write(*DERIVED_REPORTS[name], report_df)
            if name == "genres_by_region":
                headline.write_wide_matrix(release, report_df)

        run_in_parallel(
            output.spark,
            [
                partial(run_and_write, name, audit, source, star)
                for name, audit in AUDITS.items()
            ],
        )
        run_in_parallel(output.spark, [partial(write_report, name) for name in reports])
    return release


def load_and_report(
    lines: DataFrame,
    warehouse: Warehouse,
    reports: Collection[str] = tuple(STAR_REPORTS),
) -> Snapshot:
    """Load a delivery into the raw layer, refresh the star schema from it, then run the audits and reports."""
    raw = Catalogue.stored_in(load_delivery(lines, warehouse.raw))
    refresh_star(raw, warehouse)
    return run_reports(raw, warehouse, warehouse.layer("reports"), reports)
