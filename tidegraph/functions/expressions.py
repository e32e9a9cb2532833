"""Build Columns from SQL strings. Each takes a single JVM call, which matters when a plan is built per superstep."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def named(**expressions: str) -> list[Column]:
    """Return one Column per SQL expression, aliased to its keyword."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
