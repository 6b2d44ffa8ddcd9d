"""Run a batch handler on every micro-batch of a stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelmart.runtime.scratch import scratch_scope
from reelmart.sources.layer import Layer, Release

BatchHandler = Callable[[Release, DataFrame], None]


def start(
    stream: DataFrame,
    layer: Layer,
    name: str,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``handler`` to each micro-batch in its own release of ``layer``.

    The query processes all available data and stops, unless ``trigger_interval`` (such as '1 minute') is set, in which
    case it keeps polling. Restarting with the same ``name`` resumes from the checkpoint stored in the layer.
    The checkpoint is tied to the tables the query wrote: after a full rebuild of the layer, a running query fails
    and a newly started one reads from the beginning.
    """
    origin = layer.current().origin

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(layer.spark), layer.release() as release:
            if release.origin != origin:
                raise RuntimeError(
                    f"{layer.path} was rebuilt while the stream ran; start the stream again"
                )
            handler(release, batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.option(
        "checkpointLocation", f"{layer.path}/_progress/{name}-{origin}"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
