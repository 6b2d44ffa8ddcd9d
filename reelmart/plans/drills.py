"""Recovery drills: inject a failure into a job and rerun it to verify that a deployment recovers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelmart.model.catalogue import Catalogue
from reelmart.model.star import STAR_TABLES
from reelmart.model.warehouse import Warehouse
from reelmart.plans.loading import (
    FILE_KEY,
    RAW_KEY_POLICY,
    load_delivery,
    load_in_steps,
    reconcile_ledger,
)
from reelmart.plans.refresh import RefreshStep, log_step, refresh_star
from reelmart.runtime.frames import union_all
from reelmart.sources.layer import Layer

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """Raised by a recovery drill to simulate a job failure."""


def simulate_interrupted_load(lines: DataFrame, raw_layer: Layer) -> DataFrame:
    """Interrupt a load after the first of two commits, resume it, then rerun it. Return the reconciled ledger."""
    next(load_in_steps(lines, raw_layer, commits=2, policy=RAW_KEY_POLICY), None)
    load_delivery(lines, raw_layer, policy=RAW_KEY_POLICY)
    ledger = reconcile_ledger(load_delivery(lines, raw_layer, policy=RAW_KEY_POLICY))
    return ledger.select(*FILE_KEY, "line_count", "bad_lines", "status", "rows_stored")


def _fail_before_fact_step(step: RefreshStep) -> None:
    if step is RefreshStep.FACT:
        raise InjectedFailure("stopped after the dimensions, before the fact")
    log_step(step)


def simulate_interrupted_refresh(
    initial: Catalogue, updated: Catalogue, warehouse: Warehouse
) -> DataFrame:
    """Refresh from ``initial``, fail midway through a refresh from ``updated``, then retry it.

    Returns the ``row_count`` visible to readers for each ``table_name`` after each ``run_no``.
    """
    counts = []
    runs = [(initial, log_step), (updated, _fail_before_fact_step), (updated, log_step)]
    for run_no, (source, on_step) in enumerate(runs, start=1):
        try:
            refresh_star(source, warehouse, on_step=on_step)
        except InjectedFailure as error:
            log.warning("refresh %d failed: %s", run_no, error)
        visible_counts = warehouse.star.current().row_counts(
            [table.name for table in STAR_TABLES]
        )
        counts.append(visible_counts.select(lit(run_no).alias("run_no"), "*"))
    return union_all(counts)
