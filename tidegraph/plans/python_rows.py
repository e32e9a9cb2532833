"""Apply row-wise Python functions to Arrow record batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

OUTPUT_BATCH_ROWS = 2_000


def map_tuples(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each partition through `transform` as tuples. Structs and maps are passed as dicts."""
    row_type = to_arrow_type(schema)

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(
            transform(
                row for batch in batches for row in _columns_to_tuples(batch.columns)
            )
        )
        while rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return df.mapInArrow(transform_batches, schema)


def _columns_to_tuples(columns: list[pa.Array]) -> Iterator[tuple]:
    return zip(*map(_column_to_list, columns), strict=True)


def _column_to_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list, one nesting level at a time. Several times faster than `to_pylist`."""
    data_type = column.type
    if column.null_count:
        non_null_values = iter(_column_to_list(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in _column_to_list(column.is_valid())
        ]
    if pa.types.is_list(data_type):
        items = iter(_column_to_list(column.flatten()))
        return [
            list(islice(items, length))
            for length in _column_to_list(column.value_lengths())
        ]
    if pa.types.is_struct(data_type) and data_type.num_fields:
        field_names = data_type.names
        return [
            dict(zip(field_names, values, strict=True))
            for values in _columns_to_tuples(column.flatten())
        ]
    if pa.types.is_string(data_type) or (
        pa.types.is_primitive(data_type) and not pa.types.is_temporal(data_type)
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist(maps_as_pydicts="strict")
