"""DuckDB SQL fragments shared by the `*_SQL` statements in the query modules."""

VALID_EDGES_CTE = """known AS MATERIALIZED (
    SELECT * FROM graph_edges
    WHERE src IN (SELECT id FROM graph_vertices) AND dst IN (SELECT id FROM graph_vertices))"""

SIMPLE_EDGES_CTE = f"{VALID_EDGES_CTE}, arcs AS MATERIALIZED (SELECT DISTINCT src, dst FROM known WHERE src <> dst)"

UNDIRECTED_EDGES_CTE = f"{SIMPLE_EDGES_CTE}, neighbours AS MATERIALIZED (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs)"

START_VERTICES_CTE = "starts AS (SELECT DISTINCT id FROM start_vertices WHERE id IN (SELECT id FROM graph_vertices))"

OUT_DEGREES_CTE = """out_degrees AS MATERIALIZED (
    SELECT v.id, count(e.src) AS degree FROM graph_vertices v LEFT JOIN graph_edges e ON e.src = v.id GROUP BY v.id)"""

VERTEX_COUNT_SUBQUERY = "(SELECT count(*) FROM graph_vertices)"


def build_iteration_ctes(template: str, iterations: range) -> str:
    """Build one CTE `s<n>` per iteration. In `template`, `{n}` is the iteration and `{before}` the previous CTE."""
    return ",\n".join(
        f"s{n} AS MATERIALIZED ({template.format(n=n, before=f's{n - 1}')})"
        for n in iterations
    )
