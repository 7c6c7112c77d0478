"""Apply NumPy functions to a text column in small Arrow batch slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from crossquote.llm.corpus import named

# Intermediate arrays are many times larger than the slice, and some scale with row count rather than bytes.
SLICE_BYTES = 512 * 1024
_BYTES_PER_ROW = 1024

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so the first column (texts or lists) holds about `SLICE_BYTES` per slice."""
    for batch in batches:
        payload = batch.column(0)
        lengths = (
            pc.list_value_length(payload)
            if pa.types.is_list(payload.type)
            else pc.binary_length(payload)
        )
        slice_ids = (
            np.cumsum(lengths.to_numpy().astype(np.int64) + _BYTES_PER_ROW)
            // SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_in_slices(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` over slices of ``df``. The first column must be the largest, as it sets the slice size.

    Each batch is copied off-heap several times before it reaches the worker, so this also lowers
    the session's Arrow batch size limit unless one is already configured.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, 8 * SLICE_BYTES)
    return df.mapInArrow(lambda batches: func(_slice_batches(batches)), schema)


def compute_columns_in_slices(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., Sequence[pa.Array]],
    result_ddl: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns plus the ``result_ddl`` fields that ``func`` computes from ``input_cols``.

    ``func`` takes one Arrow array per input column, largest first, and returns one per result field.
    No shuffle is needed, and results are streamed from the worker slice by slice.
    """
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_cols = [
        name for name in keep if name.lower() not in result_schema.names
    ]
    num_inputs = len(input_cols)
    input_df = df.select(*input_cols, *map(named, passthrough_cols)).toDF(
        *[f"_{i}" for i in range(num_inputs + len(passthrough_cols))]
    )
    output_schema = StructType([*input_df.schema.fields[num_inputs:], *result_schema])
    output_names = output_schema.names

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                result.cast(dtype)
                for result, dtype in zip(
                    func(*batch.columns[:num_inputs]), arrow_types, strict=True
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[num_inputs:], *results], output_names
            )

    return map_in_slices(input_df, process_batches, output_schema).toDF(
        *passthrough_cols, *result_schema.names
    )
