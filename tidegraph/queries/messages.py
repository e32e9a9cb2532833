"""Queries that create, combine and deliver messages, plus data quality checks to run before a vertex program."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sort_array, struct

from tidegraph.algorithms.programs import TOP_THREE_COMBINER
from tidegraph.operators import grouping
from tidegraph.operators.checks import any_row, every_row, run_checks
from tidegraph.operators.combiners import COLLECT, MIN, MOMENTS, SUM, AggregateCombiner
from tidegraph.operators.graph import init_vertices
from tidegraph.operators.messaging import deliver, route_outbox, send_along_edges
from tidegraph.plans.lineage import stage
from tidegraph.plans.skew import salted_join
from tidegraph.queries.fragments import VERTEX_COUNT_SUBQUERY
from tidegraph.sources.tables import read_graph, read_table

INT32_MAX = 2**31 - 1


def vertex_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each vertex as active, with a rank of 1/N and a null distance."""
    ids = _vertices(spark, data_dir).select("id")
    return init_vertices(
        ids, rank=1 / max(ids.count(), 1), dist=lit(None).cast("bigint")
    )


VERTEX_INIT_SQL = f"SELECT id, 1 / {VERTEX_COUNT_SUBQUERY} AS rank, NULL::BIGINT AS dist, true AS active FROM graph_vertices"


def edge_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages of one superstep in which active vertices send score plus weight along each out-edge."""
    return send_along_edges(
        *read_graph(spark, data_dir), msg=col("score") + col("weight"), where="active"
    )


EDGE_SCATTER_SQL = "SELECT dst, score + weight AS msg FROM graph_vertices JOIN graph_edges ON src = id WHERE active"


def outbox_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route a reply with each vertex's score to every sender that messaged it, even if no edge connects them."""
    vertices = _vertices(spark, data_dir)
    senders = (
        _read_messages(spark, data_dir)
        .filter("sender IS NOT NULL")
        .selectExpr("dst AS id", "sender")
        .distinct()
    )
    # Use one outbox row per reply so that a hot vertex does not produce an oversized row or a skewed task.
    with_scores = salted_join(
        stage(senders), vertices.select("id", "score"), ["id"], "sender", "inner"
    )
    replies = stage(
        route_outbox(
            with_scores.selectExpr(
                "id", "array(struct(sender AS dst, score AS msg)) AS outbox"
            )
        )
    )
    routed = salted_join(
        replies, vertices.selectExpr("id AS dst", "true AS known"), ["dst"], "src"
    )
    return routed.selectExpr("dst", "src", "msg", "known IS TRUE AS deliverable")


OUTBOX_ROUTE_SQL = """
SELECT DISTINCT sender AS dst, id AS src, score AS msg, sender IN (SELECT id FROM graph_vertices) AS deliverable
FROM vertex_messages m JOIN graph_vertices ON m.dst = id WHERE sender IS NOT NULL"""


def message_deliver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with the sum and minimum of its messages, or the defaults if it has none."""
    combiner = AggregateCombiner(
        lambda msg: struct(
            F.sum(msg).alias("inbox_sum"), F.min(msg).alias("inbox_min")
        ),
        default=(0, None),
    )
    delivered = deliver(
        _vertices(spark, data_dir), _read_messages(spark, data_dir), combiner
    )
    return delivered.selectExpr("id", "score", "inbox_size AS messages", "inbox.*")


MESSAGE_DELIVER_SQL = """
SELECT id, score, count(dst) AS messages, (CASE WHEN count(dst) = 0 THEN 0 ELSE sum(msg) END)::BIGINT AS inbox_sum,
    min(msg) AS inbox_min
FROM graph_vertices LEFT JOIN vertex_messages ON dst = id GROUP BY id, score"""


def combine_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the messages for each destination."""
    return SUM.combine(_read_messages(spark, data_dir)).selectExpr("id AS dst", "inbox")


COMBINE_SUM_SQL = (
    "SELECT dst, sum(msg)::BIGINT AS inbox FROM vertex_messages GROUP BY dst"
)


def combine_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum message for each destination."""
    return MIN.combine(_read_messages(spark, data_dir)).selectExpr("id AS dst", "inbox")


COMBINE_MIN_SQL = "SELECT dst, min(msg) AS inbox FROM vertex_messages GROUP BY dst"


def combine_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the non-null payloads sent to each vertex into a sorted array."""
    delivered = deliver(
        _vertices(spark, data_dir),
        _read_messages(spark, data_dir).filter("msg IS NOT NULL"),
        COLLECT,
    )
    return delivered.select("id", sort_array("inbox").alias("inbox"))


COMBINE_COLLECT_SQL = """
SELECT id, coalesce(list(msg ORDER BY msg) FILTER (msg IS NOT NULL), []) AS inbox
FROM graph_vertices LEFT JOIN vertex_messages ON dst = id GROUP BY id"""


def combine_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message count, mean and variance per destination. The inbox type differs from the message type."""
    return MOMENTS.combine(_read_messages(spark, data_dir)).selectExpr(
        "id AS dst", "inbox.*"
    )


COMBINE_CUSTOM_SQL = """
SELECT dst, count(msg) AS n, avg(msg) AS mean,
    (count(msg) * sum(msg::HUGEINT * msg) - sum(msg) * sum(msg))::DOUBLE / pow(count(msg), 2) AS variance
FROM vertex_messages GROUP BY dst"""


def combine_python_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest distinct payloads per destination, using a pure-Python combiner."""
    inboxes = TOP_THREE_COMBINER.combine(_read_messages(spark, data_dir))
    return inboxes.selectExpr(
        "id AS dst",
        "get(inbox, 0) AS top1",
        "get(inbox, 1) AS top2",
        "get(inbox, 2) AS top3",
    )


COMBINE_PYTHON_FOLD_SQL = """
SELECT dst, best[1] AS top1, best[2] AS top2, best[3] AS top3
FROM (SELECT dst, list_reverse_sort(list_distinct(list(msg))) AS best FROM vertex_messages GROUP BY dst)"""


def tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union topic labels and messages, tagging each row with the side it came from."""
    return _union_labels_and_messages(spark, data_dir).select(
        "id", "is_left", "left.label_id", "left.topic", "right.msg_id", "right.msg"
    )


TAGGED_UNION_SQL = """
SELECT id, true AS is_left, label_id, topic, NULL::BIGINT AS msg_id, NULL::BIGINT AS msg FROM vertex_topics
UNION ALL SELECT dst, false, NULL, NULL, msg_id, msg FROM vertex_messages"""


def asymmetric_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first label and the message count and sum for each id that has a label or a message."""
    sum_combiner = AggregateCombiner(
        lambda record: coalesce(F.sum(record["msg"]), lit(0)), default=0
    )
    grouped = grouping.group_asymmetric(
        _union_labels_and_messages(spark, data_dir), sum_combiner, order_by=["label_id"]
    )
    return grouped.selectExpr(
        "id",
        "left.label_id",
        "left.topic",
        "inbox_size AS messages",
        "inbox AS msg_sum",
    )


ASYMMETRIC_GROUP_SQL = """
SELECT id, label_id, topic, coalesce(messages, 0) AS messages, coalesce(total, 0)::BIGINT AS msg_sum
FROM (SELECT * FROM vertex_topics QUALIFY label_id = min(label_id) OVER (PARTITION BY id))
FULL JOIN (SELECT dst AS id, count(*) AS messages, sum(msg) AS total FROM vertex_messages GROUP BY dst) USING (id)"""


def rows_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether any vertex, edge or message is a special case that a run must handle. Scans each table once."""
    vertices, edges = read_graph(spark, data_dir)
    exceeds_int32 = col("weight") > INT32_MAX
    edge_checks = run_checks(
        edges,
        negative_weight=any_row(col("weight") < 0),
        huge_weight=any_row(exceeds_int32),
        loop_among_huge=any_row(exceeds_int32 & (col("src") == col("dst"))),
    )
    message_checks = run_checks(
        _read_messages(spark, data_dir), huge_message=any_row(col("msg") > INT32_MAX)
    )
    return (
        run_checks(vertices, active_vertex=any_row(col("active")))
        .union(edge_checks)
        .union(message_checks)
    )


ROWS_EXIST_SQL = f"""
SELECT 'active_vertex' AS check_name, EXISTS (FROM graph_vertices WHERE active) AS holds
UNION ALL SELECT 'negative_weight', EXISTS (FROM graph_edges WHERE weight < 0)
UNION ALL SELECT 'huge_weight', EXISTS (FROM graph_edges WHERE weight > {INT32_MAX})
UNION ALL SELECT 'loop_among_huge', EXISTS (FROM graph_edges WHERE weight > {INT32_MAX} AND src = dst)
UNION ALL SELECT 'huge_message', EXISTS (FROM vertex_messages WHERE msg > {INT32_MAX})"""


def rows_forall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all vertices and edges satisfy the constraints that a run may rely on."""
    vertices, edges = read_graph(spark, data_dir)
    fits_int32 = col("weight") <= INT32_MAX
    weight_checks = run_checks(
        edges,
        weights_fit=every_row(fits_int32),
        given_weights_fit=every_row(fits_int32, among=col("weight").isNotNull()),
        huge_are_loops=every_row(col("src") == col("dst"), among=~fits_int32),
    )
    endpoints = edges.selectExpr(
        "stack(2, true, src, false, dst) AS (is_source, id)"
    ).distinct()
    endpoint_checks = run_checks(
        endpoints.join(vertices.selectExpr("id", "true AS known"), "id", "left"),
        sources_known=every_row(col("known"), among=col("is_source")),
        targets_known=every_row(col("known"), among=~col("is_source")),
    )
    return (
        run_checks(vertices, all_halted=every_row(~col("active")))
        .union(endpoint_checks)
        .union(weight_checks)
    )


ROWS_FORALL_SQL = f"""
SELECT 'all_halted' AS check_name, NOT EXISTS (FROM graph_vertices WHERE active) AS holds
UNION ALL SELECT 'sources_known', NOT EXISTS (FROM graph_edges ANTI JOIN graph_vertices ON id = src)
UNION ALL SELECT 'targets_known', NOT EXISTS (FROM graph_edges ANTI JOIN graph_vertices ON id = dst)
UNION ALL SELECT 'weights_fit', NOT EXISTS (FROM graph_edges WHERE weight IS NULL OR weight > {INT32_MAX})
UNION ALL SELECT 'given_weights_fit', NOT EXISTS (FROM graph_edges WHERE weight > {INT32_MAX})
UNION ALL SELECT 'huge_are_loops', NOT EXISTS (FROM graph_edges WHERE weight > {INT32_MAX} AND src <> dst)"""


def _vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_vertices")


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vertex_messages")


def _union_labels_and_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "vertex_topics").select(
        "id", "label_id", "topic"
    )
    return grouping.tagged_union(
        labels,
        _read_messages(spark, data_dir).select("dst", "msg_id", "msg"),
        "id",
        "dst",
    )
