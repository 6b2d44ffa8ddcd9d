"""Deterministic train/test split by title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, right

HOLDOUT_ID_SUFFIXES = ("0", "1")


def is_held_out(title_id_col: str) -> Column:
    """Flag about 20% of titles as the holdout set. Splitting by id keeps a title's rows in the same set across runs."""
    return right(col(title_id_col), lit(1)).isin(*HOLDOUT_ID_SUFFIXES)
