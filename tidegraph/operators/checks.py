"""DataFrame-level checks. A null condition is treated as false."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit


def exists(df: DataFrame, condition: Column) -> bool:
    """Return whether any row satisfies the condition (false if empty). Short-circuits on the first match."""
    return not df.filter(condition).isEmpty()


def forall(df: DataFrame, condition: Column) -> bool:
    """Return whether every row satisfies the condition (true if empty). Short-circuits on the first violation."""
    return not exists(df, ~_is_true(condition))


def any_row(condition: Column) -> Column:
    """Return the aggregate form of `exists`, so that several checks can share one scan."""
    return count_if(condition) > 0


def every_row(condition: Column, among: Column | bool = True) -> Column:
    """Return the aggregate form of `forall`, restricted to the rows that satisfy `among`."""
    return ~any_row(~_is_true(condition) & among)


def run_checks(df: DataFrame, **checks: Column) -> DataFrame:
    """Evaluate named `any_row` and `every_row` checks in one scan, returning `(check_name, holds)` rows."""
    results = df.agg(*(check.alias(name) for name, check in checks.items()))
    return results.unpivot([], list(checks), "check_name", "holds")


def count_rows(**dfs: DataFrame) -> DataFrame:
    """Return a single row with the row count of each named DataFrame."""
    tagged = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("name")) for name, df in dfs.items()),
    )
    return tagged.agg(*(count_if(col("name") == name).alias(name) for name in dfs))


def _is_true(condition: Column) -> Column:
    return condition.eqNullSafe(True)
