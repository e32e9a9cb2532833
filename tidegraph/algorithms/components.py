"""Undirected connectivity by graph contraction. The number of iterations does not grow with path length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from tidegraph.functions.chance import random_bits
from tidegraph.operators.graph import Graph, symmetrize_edges, canonicalize_edges
from tidegraph.plans.lineage import LoopState, scratch_scope, stage
from tidegraph.plans.numbering import number_rows


def connected_components(graph: Graph) -> DataFrame:
    """Return `(id, component, size)` for every vertex, ignoring direction. `component` is the minimum member id."""
    return label_groups(graph, component_roots(graph.edges()), "component")


def component_roots(edges: DataFrame) -> DataFrame:
    """Return `(id, root)` for every edge endpoint, ignoring self-loops. Connected vertices share a root.

    Uses randomised contraction (based on Bögeholz, Brand and Todor, 2020): every vertex points to its
    neighbour with the minimum hash and is merged into the vertex a few pointers ahead. Each iteration
    removes a constant fraction of the vertices in expectation, even on a long chain, and processes
    only the contracted graph.
    """
    loop, levels = LoopState(), []
    edges, metrics = loop.advance(
        edges.select("src", "dst").filter("src != dst"), staged=True
    )
    while metrics["rows"]:
        min_hash_neighbour = min_by("dst", random_bits(len(levels), "dst")).alias("dst")
        with scratch_scope() as retain:
            levels.append(
                retain(
                    _jump_pointers(
                        stage(
                            symmetrize_edges(edges)
                            .groupBy("src")
                            .agg(min_hash_neighbour)
                        )
                    ).drop("arrived")
                )
            )
        edges, metrics = loop.advance(
            canonicalize_edges(relabel_edges(edges, levels[-1])).distinct(), staged=True
        )

    roots = levels.pop() if levels else edges.toDF("id", "root")
    for level in reversed(levels):
        joined = level.join(roots.toDF("root", "final"), "root", "left")
        roots = joined.selectExpr("id", "coalesce(final, root) AS root")
    return roots


def get_group_min_ids(roots: DataFrame) -> DataFrame:
    """Map `(id, root)` to `(id, least, size)`, the minimum id and the size of the group sharing that root."""
    roots = stage(roots)
    groups = stage(
        roots.groupBy("root").agg(F.min("id").alias("least"), count("*").alias("size"))
    )
    return roots.join(groups, "root").drop("root")


def label_groups(graph: Graph, roots: DataFrame, label_col: str) -> DataFrame:
    """Return decoded `(id, <label_col>, size)` for every vertex, given encoded `(id, root)` rows.

    Vertices missing from `roots` form singleton groups.
    """
    members = graph.decode(get_group_min_ids(roots), "least").withColumnRenamed(
        "least", label_col
    )
    return graph.for_all_vertices(members, **{label_col: col("id"), "size": 1})


def relabel_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their roots from a materialised `(id, root)` table."""
    for endpoint in ("src", "dst"):
        joined = edges.join(roots.toDF(endpoint, "_root"), endpoint)
        edges = joined.selectExpr(
            *(
                f"_root AS {endpoint}" if name == endpoint else name
                for name in edges.columns
            )
        )
    return edges


def minimum_spanning_forest(graph: Graph) -> DataFrame:
    """Return the `(a, b, weight)` edges of the minimum spanning forest, breaking ties by `a`, then `b`.

    Uses Borůvka's algorithm: every component selects and contracts its minimum-weight outgoing edge,
    which at least halves the number of components per iteration.
    """
    weighted_edges = canonicalize_edges(
        graph.edges("weight").filter("weight IS NOT NULL")
    )
    pairs = weighted_edges.groupBy("src", "dst").agg(F.min("weight").alias("weight"))
    pairs, edge_count = number_rows(pairs, ["weight", "src", "dst"], "place")
    edges = pairs.drop("weight")
    contraction_loop = LoopState()
    pointer_loop = LoopState()
    selected = [pairs.select("place").limit(0)]
    while edge_count:
        min_edge_aggs = [
            F.min("place").alias("place"),
            min_by("dst", "place").alias("root"),
        ]
        min_edges = stage(
            symmetrize_edges(edges).groupBy(expr("src AS id")).agg(*min_edge_aggs)
        )
        selected.append(min_edges.select("place"))
        contracted = canonicalize_edges(
            relabel_edges(
                edges, _resolve_roots(min_edges.select("id", "root"), pointer_loop)
            )
        )
        deduplicated = contracted.groupBy("src", "dst").agg(
            F.min("place").alias("place")
        )
        edges, metrics = contraction_loop.advance(deduplicated, staged=True)
        edge_count = metrics["rows"]
    forest = pairs.join(reduce(DataFrame.union, selected), "place", "left_semi")
    return graph.decode(forest.selectExpr("src AS a", "dst AS b", "weight"), "a", "b")


def _resolve_roots(pointers: DataFrame, loop: LoopState) -> DataFrame:
    """Follow every pointer chain to its root and return `(id, root)`."""
    while True:
        advanced, metrics = loop.advance(
            _jump_pointers(pointers), staged=True, travelling="count_if(NOT arrived)"
        )
        pointers = advanced.drop("arrived")
        if not metrics["travelling"]:
            return pointers


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Follow four hops in a materialised two-column pointer table and return `(id, root, arrived)`.

    Every chain ends in a 2-cycle. Vertices that reach it are flagged `arrived` and take the smaller
    of its two ids as their root.
    """
    paths = pointers.toDF("id", "hop1")
    for hop in (1, 2, 3):
        paths = paths.join(pointers.toDF(f"hop{hop}", f"hop{hop + 1}"), f"hop{hop}")
    return paths.selectExpr(
        "id",
        "if(hop4 = hop2, least(hop3, hop4), hop4) AS root",
        "hop4 = hop2 AS arrived",
    )
