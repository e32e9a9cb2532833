"""Literal columns of any Spark type."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, map_from_arrays, struct
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def typed_literal(value: Any, dtype: DataType) -> Column:
    """Return `value` as a literal of type `dtype`. Unlike `lit`, this also supports structs and maps."""
    if value is None or isinstance(value, Column):
        literal = lit(value)
    elif isinstance(dtype, StructType):
        field_values = (
            [value.get(name) for name in dtype.names]
            if isinstance(value, Mapping)
            else value
        )
        literal = struct(
            *(
                typed_literal(item, field.dataType)
                for item, field in zip(field_values, dtype, strict=True)
            )
        )
    elif isinstance(dtype, ArrayType):
        literal = array(*(typed_literal(item, dtype.elementType) for item in value))
    elif isinstance(dtype, MapType):
        literal = map_from_arrays(
            typed_literal(value.keys(), ArrayType(dtype.keyType)),
            typed_literal(value.values(), ArrayType(dtype.valueType)),
        )
    else:
        literal = lit(value)
    return literal.cast(ArrayType(dtype).toNullable().elementType)
