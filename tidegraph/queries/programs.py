"""Queries that run user-defined vertex programs on the stored graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidegraph.algorithms.programs import (
    MUTUAL_LINKS_PROGRAM,
    MUTUAL_LINKS_MESSAGE_SCHEMA,
    max_value_program,
    token_sharing_program,
)
from tidegraph.operators.combiners import MAX, SUM
from tidegraph.operators.edge_index import EdgeIndex, edge_index
from tidegraph.operators.graph import adjacency, init_vertices
from tidegraph.operators.messaging import attach_inboxes, no_messages
from tidegraph.operators.pages import Pages
from tidegraph.operators.vertex_program import (
    RunOptions,
    resume_vertex_program,
    run_vertex_program,
)
from tidegraph.plans.layout import choose_partition_count
from tidegraph.plans.lineage import new_checkpoint_path
from tidegraph.queries.fragments import (
    VALID_EDGES_CTE,
    OUT_DEGREES_CTE,
    build_iteration_ctes,
)
from tidegraph.sources.tables import read_graph, read_table


def vertex_program_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the token-sharing program for supersteps 0 to 10 and return each vertex's token count."""
    vertices, edges = read_graph(spark, data_dir)
    with edge_index(edges.select("src", "dst")) as index:
        initial_state = _init_token_state(vertices, index)
        messages = _read_token_messages(spark, data_dir)
        result = run_vertex_program(
            initial_state,
            messages,
            token_sharing_program(index),
            SUM,
            RunOptions(halt="fixed", steps_per_job=6),
        )
    return result.vertices.select("id", "zone_name", "tokens", "active")


def vertex_program_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run token sharing for supersteps 4 to 7, then resume from the checkpoint through superstep 10."""
    vertices, edges = read_graph(spark, data_dir)
    checkpoint_dir = new_checkpoint_path(spark, "supersteps")
    with edge_index(edges.select("src", "dst")) as index:
        initial_state = _init_token_state(vertices.select("id", "score"), index)
        messages = _read_token_messages(spark, data_dir)
        options = RunOptions(
            halt="fixed", last_superstep=7, steps_per_job=6, progress_dir=checkpoint_dir
        )
        run_vertex_program(
            initial_state,
            messages,
            token_sharing_program(index, growing_reserve=True),
            SUM,
            options,
            first_superstep=4,
        )
    with edge_index(edges.select("src", "dst")) as index:
        options = RunOptions(
            halt="fixed",
            last_superstep=10,
            steps_per_job=6,
            progress_dir=checkpoint_dir,
        )
        result = resume_vertex_program(
            spark, token_sharing_program(index, growing_reserve=True), SUM, options
        )
    return attach_inboxes(result.vertices, result.pending, SUM).selectExpr(
        "id", "tokens", "inbox AS pending"
    )


def _build_token_ctes(first_superstep: int, reserve_expr: str) -> str:
    """Build the token-sharing CTEs up to `s11`, where `s<n>` is the input state of superstep n."""
    step_template = f"""
    WITH shared AS MATERIALIZED (
        SELECT id, degree, tokens + pending AS held, greatest(held // (degree + {reserve_expr}), 0) AS share FROM {{before}})
    SELECT id, degree, held - share * degree AS tokens, coalesce(received, 0)::BIGINT AS pending,
        share > 0 AND degree > 0 AS active
    FROM shared LEFT JOIN (
        SELECT dst AS id, sum(share) AS received FROM shared JOIN graph_edges ON src = shared.id GROUP BY dst
    ) USING (id)"""
    return f"""{OUT_DEGREES_CTE},
    s{first_superstep} AS (
        SELECT id, degree, coalesce(score, 0) AS tokens, coalesce(sum(msg), 0)::BIGINT AS pending
        FROM graph_vertices JOIN out_degrees USING (id) LEFT JOIN vertex_messages ON dst = id
        GROUP BY id, degree, score),
    {build_iteration_ctes(step_template, range(first_superstep + 1, 12))}"""


VERTEX_PROGRAM_FIXED_SQL = f"""
WITH {_build_token_ctes(0, "1")} SELECT id, zone_name, tokens, s11.active FROM s11 JOIN graph_vertices USING (id)"""

VERTEX_PROGRAM_RESUME_SQL = (
    f"WITH {_build_token_ctes(4, '{n} - 1')} SELECT id, tokens, pending FROM s11"
)


def vertex_program_until_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum value propagated to each vertex and the number of supersteps until all vertices halt."""
    vertices, edges = read_graph(spark, data_dir)
    initial_state = vertices.selectExpr(
        "id", "score AS best", "CAST(NULL AS int) AS last_rise", "active"
    )
    # Upper bound: a value visits each vertex at most once, and the last vertex to update halts two supersteps later.
    options = RunOptions(halt="vote", last_superstep=vertices.count() + 2)
    with edge_index(edges.select("src", "dst").distinct()) as index:
        result = run_vertex_program(
            initial_state,
            read_table(spark, data_dir, "vertex_messages"),
            max_value_program(index),
            MAX,
            options,
        )
    return result.vertices.select(
        "id", "best", "last_rise", lit(result.next_superstep).alias("supersteps")
    )


def vertex_program_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a pure-Python vertex program that keeps only mutual links, and summarize the result per vertex."""
    vertices, edges = read_graph(spark, data_dir)
    initial_state = adjacency(
        vertices.select("id"), edges.select("src", "dst", "weight")
    ).drop("out_degree")
    initial_state = init_vertices(initial_state, received=lit(0).cast("bigint"))
    options = RunOptions(
        partitions=choose_partition_count(spark, max(edges.count(), vertices.count()))
    )
    result = run_vertex_program(
        initial_state,
        no_messages(initial_state, MUTUAL_LINKS_MESSAGE_SCHEMA),
        MUTUAL_LINKS_PROGRAM,
        Pages(),
        options,
    )
    return result.vertices.selectExpr(
        "id",
        "bigint(size(out_edges)) AS out_degree",
        "aggregate(out_edges, 0L, (total, edge) -> total + coalesce(edge.weight, 0)) AS out_weight",
        "received",
    )


VERTEX_PROGRAM_PYTHON_SQL = f"""
WITH {VALID_EDGES_CTE}, pairs AS (SELECT src, dst, min(weight) AS weight FROM known WHERE src <> dst GROUP BY src, dst),
mutual AS (SELECT a.*, count(*) OVER (PARTITION BY a.dst) AS partner_degree
    FROM pairs a JOIN pairs b ON a.src = b.dst AND a.dst = b.src)
SELECT id, count(dst) AS out_degree, coalesce(sum(weight), 0)::BIGINT AS out_weight,
    coalesce(sum(partner_degree), 0)::BIGINT AS received
FROM graph_vertices LEFT JOIN mutual ON src = id GROUP BY id"""


def _init_token_state(vertices: DataFrame, index: EdgeIndex) -> DataFrame:
    state = vertices.withColumnRenamed("score", "tokens").join(
        index.degrees, "id", "left"
    )
    return state.fillna(0, ["tokens", "degree"])


def _read_token_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "vertex_messages")
        .select("dst", "msg")
        .fillna({"msg": 0})
    )
