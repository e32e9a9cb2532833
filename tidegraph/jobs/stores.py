"""Link and edge tables maintained from a change feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tidegraph.operators.grouping import keep_last
from tidegraph.operators.merging import MergeResult, upsert_if_newer
from tidegraph.sources.articles import deduplicate_dump_articles, get_latest_edits
from tidegraph.sources.versioned import VersionedTable

EDGE_COLUMNS = ["src", "dst", "weight", "created_at"]


class LinkStore:
    """A table of the links in the current version of each article.

    Each row records the edit that produced it. An article without links keeps a tombstone row with a null
    `pos`, so that it remains a vertex and an older edit cannot restore its links.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = VersionedTable(spark, f"{base_dir}/links", keys=("src",))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        self.table.create(
            "src string, pos int, dst string, update_id bigint, edited_at timestamp_ntz"
        )

    def load(self, dump_lines: DataFrame) -> None:
        """Initialize the table from a dump if it does not exist."""
        articles = deduplicate_dump_articles(dump_lines).selectExpr(
            "*",
            "CAST(NULL AS bigint) AS update_id",
            "CAST(NULL AS timestamp_ntz) AS edited_at",
        )
        self.table.replace(_explode_links(articles), version=0)

    def merge(self, updates: DataFrame, version: int | None = None) -> MergeResult:
        """Replace each title's links with those of its latest edit, unless a newer edit is stored. The result omits tombstones."""
        result = upsert_if_newer(
            self.table,
            _explode_links(get_latest_edits(updates)),
            "struct(edited_at, update_id)",
            version,
        )
        return MergeResult(*map(_drop_link_tombstones, result))

    def links(self) -> DataFrame:
        """Return the current `(src, pos, dst, update_id)` links. `update_id` is null for links from the dump."""
        return _drop_link_tombstones(self.table.read())

    def graph(self) -> tuple[DataFrame, DataFrame]:
        """Return all titles as vertices and their links as edges."""
        rows = self.table.read()
        return rows.filter("coalesce(pos, 0) = 0").selectExpr(
            "src AS id"
        ), _drop_link_tombstones(rows)


class EdgeStore:
    """An edge table maintained from a feed of `put` and `drop` changes.

    Each row records the change that produced it. A dropped `(src, dst)` pair keeps a tombstone row, so that
    an older, late-arriving `put` cannot restore it.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.table = VersionedTable(spark, f"{base_dir}/edges", keys=("src", "dst"))
        self.rejected = VersionedTable(
            spark, f"{base_dir}/rejected", keys=("change_id",)
        )

    def load(self, edges: DataFrame) -> None:
        """Initialize the table from `edges` if it does not exist."""
        metadata_defaults = [
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "CAST(NULL AS bigint) AS change_id",
            "false AS dropped",
        ]
        self.table.replace(
            edges.selectExpr(*EDGE_COLUMNS, *metadata_defaults), version=0
        )

    def merge(self, changes: DataFrame, version: int | None = None) -> MergeResult:
        """Upsert the latest change per `(src, dst)`, unless a newer one is stored. Invalid change kinds go to `rejected`."""
        self.rejected.upsert(
            changes.filter(~_is_valid_change()).distinct(), version=version
        )
        rows = get_latest_changes(changes).selectExpr(
            *EDGE_COLUMNS, "changed_at", "change_id", "change_kind = 'drop' AS dropped"
        )
        return MergeResult(
            *map(
                _drop_edge_tombstones,
                upsert_if_newer(
                    self.table, rows, "struct(changed_at, change_id)", version
                ),
            )
        )

    def edges(self) -> DataFrame:
        """Return the current `(src, dst, weight, created_at)` edges."""
        return _drop_edge_tombstones(self.table.read())


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest `put` or `drop` per `(src, dst)`, with `changed_at` copied to `created_at`."""
    latest = keep_last(
        changes.filter(_is_valid_change()), ["src", "dst"], ["changed_at", "change_id"]
    )
    return latest.withColumn("created_at", col("changed_at"))


def apply_changes(edges: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the output of `get_latest_changes`: a `drop` deletes all rows of its pair, and a `put` replaces them with one."""
    unchanged_edges = edges.join(latest_changes, ["src", "dst"], "left_anti").select(
        EDGE_COLUMNS
    )
    return unchanged_edges.union(
        latest_changes.filter("change_kind = 'put'").select(EDGE_COLUMNS)
    )


def _is_valid_change() -> Column:
    return col("change_kind").isin("put", "drop").eqNullSafe(True)


def _explode_links(articles: DataFrame) -> DataFrame:
    return articles.selectExpr(
        "title AS src",
        "posexplode_outer(targets) AS (pos, dst)",
        "update_id",
        "edited_at",
    )


def _drop_link_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("pos IS NOT NULL").select("src", "pos", "dst", "update_id")


def _drop_edge_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter("NOT dropped").select(EDGE_COLUMNS)
