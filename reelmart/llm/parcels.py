"""Shuffle large numbers of small records as compressed blocks, which is much faster and more compact than rows.

Records are NumPy structured arrays with a ``bucket`` field. All records in a bucket are sent to the same task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from reelmart.llm.arrays import find_runs

SCHEMA = "address int, records binary"
# Approximate number of records a task buffers before flushing or reducing them.
MAX_BUFFERED_RECORDS = 1 << 18


def concatenate(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays as raw bytes, avoiding the field-by-field copy of plain ``np.concatenate``."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small arrays into arrays of about ``MAX_BUFFERED_RECORDS`` records."""
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += len(array)
        if count >= MAX_BUFFERED_RECORDS:
            combined = concatenate(buffer)
            buffer = []
            count = 0
            yield combined
    if count:
        yield concatenate(buffer)


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles records of one dtype into ``buckets`` buckets.

    A task writes at most ``fan_out`` blocks per flush. With more buckets than that, each block covers a range of
    buckets and is repartitioned in further shuffle stages, so blocks stay large regardless of input size.
    """

    record: np.dtype
    buckets: int
    fan_out: int = 1024

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def pack(
        self, arrays: Iterable[np.ndarray], stride: int | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Pack records into compressed blocks matching ``SCHEMA``. Bytes are transposed to improve compression."""
        compress = zstandard.ZstdCompressor(level=1).compress
        for records in coalesce_arrays(arrays):
            addresses = records["bucket"] // (stride or self._strides()[0])
            order = np.argsort(addresses, kind="stable")
            addresses, data = addresses[order], records.take(order).view(
                np.uint8
            ).reshape(len(order), -1)
            starts, counts = find_runs(addresses)
            packed = [
                compress(data[start : start + count].T.tobytes())
                for start, count in zip(starts, counts)
            ]
            yield pa.record_batch(
                {"address": addresses[starts].astype(np.int32), "records": packed}
            )

    def _unpack(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, np.ndarray]]:
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for address, packed in zip(batch["address"].to_pylist(), batch["records"]):
                data = np.frombuffer(decompress(packed.as_py()), np.uint8).reshape(
                    self.record.itemsize, -1
                )
                yield address, data.T.flatten().view(self.record)

    def _relay(self, blocks_df: DataFrame, stride: int) -> DataFrame:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self.pack(
                map(itemgetter(1), self._unpack(batches)), stride // self.fan_out
            )

        # A retried task may group its records into different blocks, but each record is still routed the same way.
        salted_df = blocks_df.withColumn(
            "lane", spark_partition_id() % stride
        ).repartition("address", "lane")
        return salted_df.sortWithinPartitions("address").mapInArrow(repack, SCHEMA)

    def deliver(
        self,
        blocks_df: DataFrame,
        process_buckets: Callable[
            [Iterator[Iterator[np.ndarray]]], Iterator[pa.RecordBatch]
        ],
        schema: str = SCHEMA,
    ) -> DataFrame:
        """Shuffle by bucket and call ``process_buckets`` per task. Each bucket is an iterator of bounded-size arrays."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            by_bucket = groupby(self._unpack(batches), itemgetter(0))
            return process_buckets(
                coalesce_arrays(map(itemgetter(1), bucket)) for _, bucket in by_bucket
            )

        for stride in self._strides()[:-1]:
            blocks_df = self._relay(blocks_df, stride)
        return (
            blocks_df.repartition("address")
            .sortWithinPartitions("address")
            .mapInArrow(process_partition, schema)
        )
