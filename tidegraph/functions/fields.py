"""Parse and format tab-separated fields, with no quoting, escaping or trimming."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, split, when

TAB = "\t"
INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"


def split_fields(column: str) -> Column:
    """Split the line in `column` on tabs, dropping trailing empty fields."""
    return split(expr(f"trim(TRAILING '{TAB}' FROM `{column}`)"), TAB)


def join_fields(*fields: Column | str) -> Column:
    """Concatenate the fields into a tab-separated line."""
    return concat_ws(TAB, *fields)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, allowing a sign and surrounding spaces. Returns null for invalid input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
