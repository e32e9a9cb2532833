"""Graph analytics on Spark DataFrames, built on vertex programs that run in supersteps."""

import sys

from pyspark import cloudpickle

from tidegraph.algorithms.pagerank import pagerank
from tidegraph.operators.combiners import (
    COLLECT,
    MAX,
    MIN,
    SUM,
    AggregateCombiner,
    FoldCombiner,
)
from tidegraph.operators.edge_index import edge_index
from tidegraph.operators.graph import Graph, adjacency, init_vertices
from tidegraph.operators.messaging import (
    deliver,
    no_messages,
    route_outbox,
    send_along_edges,
)
from tidegraph.operators.pages import PageReader, Pages, SpreadPages
from tidegraph.operators.python_program import python_program
from tidegraph.operators.vertex_program import (
    RunOptions,
    VertexProgram,
    resume_vertex_program,
    run_vertex_program,
)
from tidegraph.plans.lineage import scratch_scope

__all__ = [
    "COLLECT",
    "MAX",
    "MIN",
    "SUM",
    "AggregateCombiner",
    "FoldCombiner",
    "Graph",
    "PageReader",
    "Pages",
    "RunOptions",
    "SpreadPages",
    "VertexProgram",
    "adjacency",
    "deliver",
    "edge_index",
    "init_vertices",
    "no_messages",
    "pagerank",
    "python_program",
    "resume_vertex_program",
    "route_outbox",
    "run_vertex_program",
    "scratch_scope",
    "send_along_edges",
]

# Pickle the few helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
