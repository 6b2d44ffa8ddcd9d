"""Data access interface that lets the same report run on the source catalogue or a published star schema."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from reelmart.functions.films import is_known_code

FILM_ATTRIBUTES = frozenset({"title_id", "year", "decade", "genre_name"})


def _localization_conditions(
    known: Sequence[str], regions: Sequence[str] | None
) -> dict[str, Column]:
    conditions = {
        "is_original_title": ~col("is_original_title"),
        **{code: is_known_code(code) for code in known},
    }
    if regions is not None:
        conditions["region_code"] = is_known_code("region_code") & col(
            "region_code"
        ).isin(*regions)
    return conditions


class FilmView(ABC):
    """A view of films and their versions that follows the star schema's conventions.

    A version has the attributes ``region_code``, ``language_code`` and ``is_original_title``, and inherits
    ``title_id``, ``year``, ``decade`` and ``genre_name`` from its film. Missing codes default to 'UNK' and missing
    years to -1. Selecting ``genre_name`` produces one row per version and genre.
    """

    @abstractmethod
    def film_totals(self) -> DataFrame:
        """Return one row per film with ``title_id``, ``tconst``, ``primary_title``, ``runtime_minutes``, ``year``,
        ``decade``, ``average_rating``, ``num_votes``, and the ``versions`` and ``localized_versions`` counts.
        """

    @abstractmethod
    def film_genres(self) -> DataFrame:
        """Return one row per film and genre, with ``title_id`` and ``genre_name``."""

    @abstractmethod
    def narrowed(
        self,
        *,
        regions: Sequence[str] | None = None,
        decades: tuple[int, int] | None = None,
    ) -> FilmView:
        """Return a view pruned to these regions and decades. Pruning is best effort, so other versions may remain."""

    @abstractmethod
    def _versions(
        self, attributes: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Return the versions matching ``conditions``, which maps each flag or code column to its predicate."""

    @abstractmethod
    def _localized_films(self, attributes: Sequence[str]) -> DataFrame:
        """Return the film attributes and ``localized_count`` for each film that has a localized version."""

    def _version_counts(
        self, attributes: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Like ``_versions``, but rows may be pre-aggregated, with the version count in ``localized_count``."""
        return self._versions(attributes, conditions).withColumn(
            "localized_count", lit(1)
        )

    def film_versions(self, *attributes: str) -> DataFrame:
        """Return one row per film version, including duplicates."""
        return self._versions(attributes, {})

    def localized_versions(
        self,
        *attributes: str,
        known: Sequence[str] = (),
        regions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return localized versions with a known code in each ``known`` column, optionally filtered by ``regions``."""
        return self.narrowed(regions=regions)._versions(
            attributes, _localization_conditions(known, regions)
        )

    def localized_counts(
        self,
        *group_cols: str,
        known: Sequence[str] = (),
        regions: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return ``localized_count`` grouped by the attributes in ``group_cols``."""
        if not known and regions is None and FILM_ATTRIBUTES.issuperset(group_cols):
            # When only film attributes are needed, shuffling one count per title is enough.
            counts = self._localized_films(group_cols)
        else:
            counts = self.narrowed(regions=regions)._version_counts(
                group_cols, _localization_conditions(known, regions)
            )
        return counts.groupBy(*group_cols).agg(
            expr("sum(localized_count) AS localized_count")
        )
