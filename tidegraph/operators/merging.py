"""Idempotent merges into versioned tables that tolerate late-arriving and replayed changes."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tidegraph.plans.lineage import stage
from tidegraph.sources.versioned import VersionedTable


class MergeResult(NamedTuple):
    """The rows that a merge removed from and added to a table."""

    removed: DataFrame
    added: DataFrame

    def signed(self) -> DataFrame:
        """Return a changelog with `sign` -1 for removed rows and 1 for added rows."""
        return self.removed.withColumn("sign", lit(-1)).unionByName(
            self.added.withColumn("sign", lit(1))
        )


def upsert_if_newer(
    table: VersionedTable,
    updates: DataFrame,
    order_expr: str,
    version: int | None = None,
) -> MergeResult:
    """Upsert rows whose key is new or whose SQL expression `order_expr` exceeds the stored maximum for that key.

    Replaying a merge with the same `version` writes nothing and returns the same result.
    """
    version = table.latest_version() + 1 if version is None else version
    keys, updates = list(table.keys), stage(updates)
    existing = stage(table.as_of(version - 1).lookup(updates))
    max_per_key = existing.groupBy(keys).agg(expr(f"max({order_expr}) AS _held"))
    added = stage(
        updates.join(max_per_key, keys, "left")
        .filter(f"_held IS NULL OR {order_expr} > _held")
        .select(existing.columns)
    )
    table.upsert(added, version=version)
    return MergeResult(existing.join(added, keys, "left_semi"), added)


def increment_counters(
    table: VersionedTable,
    deltas: DataFrame,
    version: int,
    delete_where: str = "false",
    new_keys: bool = True,
) -> None:
    """Add `deltas` to the table's numeric columns by key, and commit the result as `version`.

    If `new_keys` is false, deltas for keys that are not in the table are ignored.
    """
    deltas = stage(deltas)
    sum_exprs = [
        F.sum(name).alias(name) for name in deltas.columns if name not in table.keys
    ]
    existing = table.as_of(version - 1).lookup(deltas)
    if not new_keys:
        deltas = deltas.join(existing, list(table.keys), "left_semi")
    table.upsert(
        existing.unionByName(deltas).groupBy(*table.keys).agg(*sum_exprs),
        delete_where,
        version,
    )
