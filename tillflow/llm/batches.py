"""Helpers for processing rows within a task through Arrow batches, using bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_ROWS_PER_BATCH = 128
_BATCH_ROWS, _BATCH_BYTES = 8192, 4 << 20


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to binary so even invalid UTF-8 can be passed to Python. Nulls become empty bytes."""
    return coalesce(col(column).cast("binary"), lit(b"")).alias(column)


def decode_utf8(data: bytes) -> str:
    return data.decode("utf-8", "replace")


def map_values(column: Column, function: Callable, result_type: str) -> Column:
    """Apply `function` to each value using an Arrow UDF. Other columns stay in the JVM."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(values: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in values], arrow_type)

    return arrow_udf(apply, spark_type)(column)


def map_partitions(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `function` to each partition as a lazy iterator of tuples."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: _batches(function(iter_tuples(batches)), arrow_schema),
        spark_schema,
    )


def iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROWS_PER_BATCH).columns
                )
            )


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type) for values, field in zip(zip(*buffer), schema)
        ]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    buffer, estimated_size = [], 0
    for row in rows:
        buffer.append(row)
        estimated_size += sum(
            len(value) for value in row if isinstance(value, (bytes, str, list))
        )
        if len(buffer) >= _BATCH_ROWS or estimated_size >= _BATCH_BYTES:
            yield build_batch(buffer)
            buffer, estimated_size = [], 0
    if buffer:
        yield build_batch(buffer)
