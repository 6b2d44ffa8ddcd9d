"""Deterministic surrogate keys for version rows, which have no natural key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelmart.operators.keys import with_consecutive_ids
from reelmart.sources.layer import Layer
from reelmart.sources.raw import TITLE_AKAS
from reelmart.sources.tables import Table

KEYED_VERSIONS = Table(
    "keyed_versions",
    {"version_id": "bigint", "batch_no": "int", **TITLE_AKAS.columns},
    key=("version_id",),
)


def assign_version_ids(
    layer: Layer, versions: DataFrame, *, append: bool = False
) -> DataFrame:
    """Write a batch of versions with consecutive ids, ordered by all columns, and return the full table.

    Ids start at 1 or, with ``append``, after the highest existing id, leaving existing rows unchanged. They depend only
    on row values, so reloading the same batches produces the same ids.
    """
    with layer.release() as release:
        last_id, last_batch = None, None
        if append:
            last_id, last_batch = (
                release.read(KEYED_VERSIONS)
                .agg(F.max("version_id"), F.max("batch_no"))
                .first()
            )
        columns = list(TITLE_AKAS.columns)
        numbered = with_consecutive_ids(
            versions.select(*columns), "version_id", columns, start=(last_id or 0) + 1
        )
        write = release.append if append else release.replace
        write(
            KEYED_VERSIONS, numbered.withColumn("batch_no", lit((last_batch or 0) + 1))
        )
    return release.read(KEYED_VERSIONS)
