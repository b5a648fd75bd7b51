"""Maps over Arrow batches in slices small enough for a worker's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 256


def map_slices(df: DataFrame, schema: str, function: Callable[..., dict], rows: int = SLICE_ROWS) -> DataFrame:
    """Apply ``function(*columns as lists) -> {column: values}`` to slices of at most ``rows`` rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = function(*(part.column(i).to_pylist() for i in range(part.num_columns)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[field.name], field.type) for field in arrow_schema], schema=arrow_schema
                )

    return df.mapInArrow(run, schema)


def filter_slices(df: DataFrame, column: str, keep: Callable[[list], list], rows: int = SLICE_ROWS) -> DataFrame:
    """Keep the rows for which ``keep(values of column)`` is true, with all columns."""
    place = df.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield part.filter(pa.array(keep(part.column(place).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)
