"""Tests that streaming output is unaffected by message order, batching, duplicates and restarts."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from reelmart.model.catalogue import Catalogue
from reelmart.model.star import DIM_REGION, DIM_TITLE, FACT_FILM_VERSION
from reelmart.model.warehouse import Warehouse
from reelmart.plans.incremental import update_star
from reelmart.plans.refresh import refresh_star
from reelmart.registry import discover_queries
from reelmart.sources.feeds import Feeds
from reelmart.sources.layer import Layer, Release
from reelmart.sources.raw import AKAS_FEED, read_stream, table_path
from reelmart.streaming import counts, facts, queries
from tests.samples import make_event
from tests.support import make_arrow_table, to_multiset, write_source

STREAMING_QUERIES = [
    name
    for name, query in discover_queries().items()
    if query.__module__ == queries.__name__
]


def deliver(source_dir: Path, feed, part_number: int, messages) -> None:
    folder = Path(table_path(str(source_dir), feed))
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(feed, messages), folder / f"part-{part_number}.parquet"
    )


@pytest.mark.parametrize("published", [False, True])
def test_stream_is_exactly_once_on_crash_before_or_after_publish(
    spark, tmp_path, monkeypatch, published
):
    layer, publish = Layer(spark), Release.__exit__
    layer.declare([counts.DAILY_LOCALIZATIONS])
    deliver(tmp_path, AKAS_FEED, 0, [make_event(1, "tt1", 1), make_event(2, "tt1", 2)])
    deliver(tmp_path, AKAS_FEED, 1, [make_event(2, "tt1", 2), make_event(3, "tt1", 3)])

    def run_stream():
        events_df = read_stream(spark, str(tmp_path), AKAS_FEED, files_per_batch=1)
        counts.stream_daily_counts(events_df, layer).awaitTermination()

    def simulate_crash(release, *exc_info):
        if published:
            publish(release, *exc_info)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Release, "__exit__", simulate_crash)
        run_stream()
    run_stream()
    assert to_multiset(
        layer.current().read(counts.DAILY_LOCALIZATIONS),
        "on_time_versions",
        "late_versions",
    ) == {(3, 0): 1}


def test_update_after_fact_stream_does_not_duplicate_facts_or_counts(
    spark, small_source, tmp_path
):
    catalogue = Catalogue.read(spark, small_source)
    warehouse = Warehouse(spark)
    regions = to_multiset(refresh_star(catalogue, warehouse).read(DIM_REGION))
    source_dir = write_source(
        tmp_path,
        {"akas_feed": [make_event(1, "tt6", 0, "AR"), make_event(2, "tt5", 0, "ZA")]},
    )
    facts.stream_facts(
        read_stream(spark, source_dir, AKAS_FEED), warehouse
    ).awaitTermination()
    assert to_multiset(
        warehouse.published_star().read(DIM_REGION)
    ) == regions + Counter([(5, "AR")])

    star = update_star(catalogue, Feeds.read(spark, source_dir), warehouse)
    assert star.read(FACT_FILM_VERSION).count() == 9
    assert star.read(DIM_TITLE).filter("tconst = 'tt6'").first().localization_count == 1


def test_fact_stream_requires_published_star(spark, small_source):
    with pytest.raises(LookupError, match="full refresh"):
        facts.stream_facts(
            read_stream(spark, small_source, AKAS_FEED), Warehouse(spark)
        )
