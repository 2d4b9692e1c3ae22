"""Helpers for applying Python functions to a task's Arrow batches with bounded memory usage."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from groundstop.shipping import ship_package

# Intermediate arrays use tens of bytes per byte of text, so each batch is processed in slices of this size.
SLICE_BYTES = 1 << 20
_ROWS_AT_ONCE = 256
# Several copies of each batch are held off-heap and in the Python worker, and that memory is rarely released.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * SLICE_BYTES


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.LargeBinaryArray]:
    """Yield ``texts`` as UTF-8 in slices of about ``SLICE_BYTES``, never splitting a text. Nulls become empty."""
    encoded = texts.cast(pa.large_binary())
    if encoded.null_count:
        encoded = encoded.fill_null(b"")
    end_offsets = np.cumsum(pc.binary_length(encoded).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *split_indices.tolist(), len(encoded)]):
        yield encoded[start:stop]


def make_text_udf(
    func: Callable[[pa.LargeBinaryArray], list], return_type: pa.DataType
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which returns one ``return_type`` value for each text in a slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(func(text_slice), return_type)
            for texts in batches
            for text_slice in iter_text_slices(texts)
        )

    prepare_workers(SparkSession.active())
    # Mark the UDF nondeterministic so Spark does not evaluate it twice when both a filter and a projection use it.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()


def map_partition_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable], schema: pa.Schema
) -> DataFrame:
    """Apply the generator ``func`` to each partition's rows, in order. It must yield rows matching ``schema``."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_AT_ONCE).columns
                ),
                strict=True
            )


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) if isinstance(value, bytes | str) else 8 for value in row
        )
        if buffer_size >= SLICE_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
