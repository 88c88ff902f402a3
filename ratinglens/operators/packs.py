"""Serialise numeric columns into one compressed Arrow batch per destination partition to reduce shuffle size.

Even a narrow row costs about 20 bytes to shuffle; in such a batch (a *pack*) it costs about 5.
Like ``kernels``, this module is pickled by value and shipped with the tasks that use it.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame

from ratinglens.operators.kernels import iter_groups, stable_argsort

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Columns = Sequence[np.ndarray]

# Number of rows a task buffers before packing them.
_PACK_BATCH_SIZE = 500_000


def pack(*columns: np.ndarray) -> bytes:
    """Losslessly compress 1-D arrays of any lengths, splitting each into byte planes first."""
    dtypes, planes = [], []
    for column in columns:
        if column.dtype.kind == "i" and column.min(initial=0) >= 0:
            column = column.astype(np.min_scalar_type(column.max(initial=0)))
        byte_matrix = (
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize)
        )
        dtypes.append(column.dtype.str)
        planes.append(pa.array([byte_matrix.T.tobytes()], pa.binary()))
    batch = pa.record_batch(planes, dtypes)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.BinaryScalar) -> list[np.ndarray]:
    """Decompress a pack into its arrays, widening integers to int64."""
    batch = pa.ipc.open_stream(
        packed.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    columns = []
    for dtype, planes in zip(batch.schema.names, batch.columns):
        byte_matrix = np.frombuffer(planes[0].as_buffer(), np.uint8).reshape(
            np.dtype(dtype).itemsize, -1
        )
        column = np.stack(list(byte_matrix), axis=1).ravel().view(dtype)
        columns.append(column if column.dtype.kind == "f" else column.astype(np.int64))
    return columns


def in_packs(
    rows: DataFrame, part: Column, combine: Callable[[Columns], Columns] = list
) -> DataFrame:
    """Pack rows by destination partition, returning ``part, pack``.

    All columns must be numeric and non-null. The first is delta-encoded and must be an integer.
    ``combine`` can pre-aggregate rows before packing; it receives ``part`` followed by the input columns.
    """

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffered = [first_batch]
            while (
                sum(map(len, buffered)) < _PACK_BATCH_SIZE
                and (batch := next(batches, None)) is not None
            ):
                buffered.append(batch)
            parts, ids, *values = combine(
                [
                    column.to_numpy()
                    for column in pa.Table.from_batches(buffered).columns
                ]
            )
            id_order = stable_argsort(ids)
            for part_id, indices in iter_groups(parts[id_order], id_order):
                packed = pack(
                    np.diff(ids[indices].astype(np.int64), prepend=0),
                    *(col[indices] for col in values),
                )
                yield pa.record_batch(
                    {"part": pa.array([part_id], pa.int32()), "pack": [packed]}
                )

    return rows.select(part.cast("int").alias("part"), "*").mapInArrow(
        pack_rows, "part int, pack binary"
    )


def unpack_rows(packs: pa.ChunkedArray) -> list[np.ndarray]:
    """Decode packs produced by :func:`in_packs` and concatenate their columns."""
    decoded = [(np.cumsum(deltas), *values) for deltas, *values in map(unpack, packs)]
    return [np.concatenate(column) for column in zip(*decoded)]
