from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelmart.operators import running, skew
from reelmart.runtime.session import build_session
from tests.samples import make_edge_case_tables, make_small_tables
from tests.support import recording_writer, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Tests run many tiny one-off jobs, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use a time zone with daylight saving time to expose any conversion of the feeds' naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def recorded_writes() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "pyspark.sql.classic.dataframe.DataFrame.write", property(recording_writer)
        )
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("small"), make_small_tables())


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to get the plans used for large tables."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture(params=["whole", "sliced"])
def groups_either_way(request, monkeypatch) -> None:
    """Run a test twice: with the defaults, and with groups of over 12 rows treated as skewed and split across tasks."""
    if request.param == "sliced":
        monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        monkeypatch.setattr(running, "MIN_SLICED_ROWS", 12)
