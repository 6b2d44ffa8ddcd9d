"""The warehouse root directory and its layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from reelmart.model.star import Star
from reelmart.runtime.scratch import scratch_path
from reelmart.sources.layer import Layer
from reelmart.sources.views import register_views


class Warehouse:
    """A warehouse whose data flows from ``raw`` through ``staging`` to ``star``. ``path`` defaults to scratch space."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = (path or scratch_path(spark, "warehouse")).rstrip("/")
        self.raw = self.layer("raw")
        self.staging = self.layer("staging")
        self.star = self.layer("star")

    def layer(self, name: str) -> Layer:
        return Layer(self.spark, f"{self.path}/{name}")

    def published_star(self) -> Star:
        return Star(self.star.current())

    def register(self, databases: Mapping[str, str]) -> None:
        """Register each layer's tables as SQL views in a database, e.g. ``dwh.dim_title`` for ``{"star": "dwh"}``."""
        for layer, database in databases.items():
            register_views(self.layer(layer).current(), database)
