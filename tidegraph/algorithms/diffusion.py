"""Graph diffusion algorithms that propagate multiple values per vertex in the same supersteps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from tidegraph.algorithms.pagerank import DAMPING, RESET_PROBABILITY
from tidegraph.functions.expressions import named
from tidegraph.operators.channels import Channels
from tidegraph.operators.edge_index import edge_index
from tidegraph.operators.graph import Graph
from tidegraph.plans.lineage import checkpoint, repeat, stage


def personalized_pagerank(
    graph: Graph, seeds: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return the positive `(start_id, id, score)` rows of a random walk that restarts only at `start_id`.

    Duplicate edges, self-loops and edges to unknown ids all count when a score is split across out-edges.
    """
    edges = graph.encode(
        graph.encode(graph.raw_edges.select("src", "dst"), "src"), "dst", how="left"
    )
    edges = stage(edges.groupBy("src", "dst").count())
    degrees = stage(edges.groupBy("src").agg(F.sum("count").alias("degree")))
    share_expr = f"{DAMPING}D * count / degree AS share"
    transitions = (
        edges.filter("dst IS NOT NULL")
        .join(degrees, "src")
        .selectExpr("src", "dst", share_expr)
    )
    sources = graph.encode(seeds.selectExpr("id", "id AS channel").distinct(), "id")
    scores = _diffuse_scores(
        transitions, sources, refill=RESET_PROBABILITY, iterations=iterations
    )
    return graph.decode(scores.selectExpr("channel AS start_id", "id", "score"), "id")


def propagate_topics(graph: Graph, seeds: DataFrame, iterations: int = 10) -> DataFrame:
    """Run label propagation (Zhu and Ghahramani, 2002) and return the positive `(id, topic, score)` rows.

    `seeds` holds one `topic` per labelled `id`. Seed vertices are clamped to a score of 1 for their
    topic, while all other vertices take the mean of their neighbours' scores in each iteration.
    """
    seeds = stage(graph.encode(seeds.selectExpr("id", "topic AS channel"), "id"))
    edges_to_unlabelled = graph.neighbours().join(
        seeds.selectExpr("id AS dst"), "dst", "left_anti"
    )
    channels = Channels(seeds)
    sums = named(**{slot: f"sum({slot})" for slot in channels.slots})
    # Grouping by vertex alone keeps the sums co-partitioned with the edges for the next superstep.
    keys = ["id", "block"] if channels.count > len(channels.slots) else ["id"]
    with edge_index(edges_to_unlabelled, message_width=channels.message_width) as index:
        degrees = checkpoint(
            index.edges.groupBy(expr("dst AS id")).agg(expr("count(*) AS degree"))
        )
        seed_scores = checkpoint(
            channels.start(own="1D", other="0D")
            .repartition("id")
            .groupBy(*keys)
            .agg(*sums)
        )

        def update_scores(previous: DataFrame) -> DataFrame:
            # Divide at the receiver so that all messages from a sender are identical and compress well.
            received = (
                index.expand(previous)
                .withColumn("id", col("dst"))
                .groupBy(*keys)
                .agg(*sums)
                .join(degrees, "id")
            )
            return seed_scores.union(
                received.selectExpr(
                    *keys, *(f"{slot} / degree" for slot in channels.slots)
                )
            )

        scores = repeat(update_scores, seed_scores, iterations)
    scores = scores if "block" in keys else scores.withColumn("block", lit(0))
    scores = channels.unpack(scores, "score").filter("score > 0")
    return graph.decode(scores.selectExpr("id", "channel AS topic", "score"), "id")


def smooth_vectors(
    graph: Graph, vectors: DataFrame, size: int, iterations: int = 2
) -> DataFrame:
    """Iteratively average each vertex's vector with those of its neighbours and return `(id, vector)`.

    A `vector` is valid only if it holds exactly `size` finite numbers. Vertices without a valid vector
    are excluded from the means, so their vectors are imputed from their neighbours.
    """
    dim_cols = [f"x{dim}" for dim in range(size)]
    valid_vectors = vectors.filter(
        f"size(vector) = {size} AND forall(vector, x -> abs(x) < double('inf'))"
    )
    state = graph.encode(
        valid_vectors.selectExpr(
            "id", *(f"double(vector[{dim}]) AS x{dim}" for dim in range(size))
        ),
        "id",
    )
    means = [expr(f"avg({name}) AS {name}") for name in dim_cols]
    with edge_index(
        graph.neighbours().union(graph.vertices().select("id", "id")),
        message_width=size,
    ) as index:
        state = repeat(
            lambda previous: index.expand(previous)
            .groupBy(expr("dst AS id"))
            .agg(*means),
            state,
            iterations,
        )
    return graph.decode(state.select("id", array(*dim_cols).alias("vector")), "id")


def _diffuse_scores(
    edges: DataFrame, sources: DataFrame, refill: float, iterations: int
) -> DataFrame:
    """Iterate `score = sum(share * sender's score)` and return the positive `(id, channel, score)` rows.

    Each `(id, channel)` in `sources` starts at 1 and receives the restart mass `refill` in every iteration.
    """
    channels = Channels(sources)
    initial_scores = channels.start(own="1D", other="0D")
    restart_scores = initial_scores.selectExpr(
        "id", "block", *(f"{refill}D * {slot} AS {slot}" for slot in channels.slots)
    )
    sums = named(**{slot: f"sum({slot})" for slot in channels.slots})
    with edge_index(edges, message_width=channels.message_width) as index:

        def update_scores(previous: DataFrame) -> DataFrame:
            messages = index.expand(previous).selectExpr(
                "dst", "block", *(f"share * {slot}" for slot in channels.slots)
            )
            return restart_scores.union(messages).groupBy("id", "block").agg(*sums)

        scores = repeat(update_scores, initial_scores, iterations)
    return channels.unpack(scores, "score").filter("score > 0")
