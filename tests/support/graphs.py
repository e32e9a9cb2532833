"""Small test graphs with known expected results."""

from tests.support.tables import frame

# Seven vertices: g has no incoming edges and f has no outgoing edges.
SAMPLE_VERTICES = "abcdefg"
SAMPLE_EDGES = [
    ("a", "b", 14),
    ("a", "c", 9),
    ("a", "d", 7),
    ("b", "c", 2),
    ("b", "e", 9),
    ("c", "d", 10),
    ("c", "f", 11),
    ("d", "f", 15),
    ("e", "f", 6),
    ("g", "a", 1),
]


def graph_frames(spark, ids, edges):
    """Build vertex and edge DataFrames with string or integer ids. Edge weights default to 1."""
    id_type = "string" if isinstance(ids[0], str) else "bigint"
    vertices = frame(spark, [(vertex,) for vertex in ids], f"id {id_type}")
    return vertices, frame(
        spark,
        [(*edge, 1)[:3] for edge in edges],
        f"src {id_type}, dst {id_type}, weight bigint",
    )


def cliques(spark, count, size):
    """Build vertex and edge DataFrames for `count` disjoint cliques of `size` consecutive ids, with unit weights."""
    start_expr = f"id - id % {size}"
    edges = spark.range(count * size).selectExpr(
        "id AS src", f"explode(sequence({start_expr}, {start_expr} + {size - 1})) dst"
    )
    return spark.range(count * size), edges.filter("src != dst").selectExpr(
        "*", "1L AS weight"
    )
