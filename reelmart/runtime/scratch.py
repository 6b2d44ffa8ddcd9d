"""Intermediate tables stored in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reelmart.runtime.files import ManagedFolder
from reelmart.runtime.session import setting

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


@cache
def _application_folder(spark: SparkSession, parent: str) -> str:
    folder = ManagedFolder(spark, parent, "reelmart")
    folder.keep_until_exit()
    return folder.path


def _current_folder(spark: SparkSession) -> str:
    return _scoped_folder.get() or _application_folder(spark, get_checkpoint_dir(spark))


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique temporary path that is cleaned up when the application or enclosing ``scratch_scope`` exits."""
    return f"{_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it does not accumulate in streaming jobs."""
    folder = ManagedFolder(spark, _current_folder(spark), "scope")
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def shuffle_cleanup_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete shuffle files as each action finishes, instead of waiting for garbage collection.

    Use this for a sequence of steps that materialize their results and therefore never reuse shuffle output.
    """
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    Writes Parquet instead of calling ``checkpoint()`` so that downstream steps get column pruning
    and accurate size statistics for choosing a join strategy.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
