"""Machine learning on graphs: vertex classification, edge weight prediction and embeddings."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, exp, expr, lit, posexplode

from tidegraph.algorithms.diffusion import smooth_vectors, propagate_topics
from tidegraph.functions.chance import random_bits
from tidegraph.operators.edge_index import edge_index
from tidegraph.operators.graph import Graph
from tidegraph.operators.waves import VertexBatch, wave_loop
from tidegraph.plans.lineage import checkpoint, stage, stage_with_metrics
from tidegraph.plans.numbering import number_rows

# Classifier settings: label propagation hops, and the baseline score for topics that did not reach a vertex.
LABEL_HOPS = 4
UNSEEN_TOPIC_SCORE = 0.01

# Regularisation: shrinks a vertex's weight effect towards 0 as if it had this many extra average edges.
PRIOR_EDGES = 0.5


def classify_vertices(
    graph: Graph, vectors: DataFrame, labels: DataFrame, size: int
) -> DataFrame:
    """Train on `labels(id, topic)` and return `(id, predicted)` for every vertex.

    Multiplies the scores of two models: a logistic regression on each vertex's `vector` of length `size`,
    averaged with those of its neighbours, and a few hops of label propagation. `predicted` is null only
    if there are no labels.
    """
    graph = graph.with_edges(stage(graph.edges()))
    smoothed = graph.dictionary.select("id").join(
        smooth_vectors(graph, vectors, size, iterations=1), "id", "left"
    )
    mean_exprs = {f"x{dim}": f"coalesce(avg(vector[{dim}]), 0)" for dim in range(size)}
    examples, metrics = stage_with_metrics(
        smoothed.join(labels, "id", "left"), **mean_exprs
    )
    topics, topic_count = number_rows(
        examples.select("topic").dropna().distinct(), ["topic"], "label"
    )
    if topic_count < 2:
        only_topic = topics.first()["topic"] if topic_count else None
        return examples.select(
            "id", coalesce("topic", lit(only_topic)).alias("predicted")
        )

    mean_vector = lit([metrics[name] for name in mean_exprs])
    examples = examples.withColumn(
        "features", array_to_vector(coalesce("vector", mean_vector))
    )
    model = LogisticRegression(family="multinomial", regParam=0.01, maxIter=15).fit(
        examples.join(topics, "topic")
    )
    probabilities = model.transform(examples).select(
        "id", posexplode(vector_to_array(col("probability"))).alias("label", "chance")
    )
    # The model holds a row of coefficients per topic, so the topics are few enough to broadcast.
    model_scores = probabilities.join(broadcast(topics), "label")
    propagated_scores = propagate_topics(graph, labels, LABEL_HOPS)
    all_scores = model_scores.unionByName(
        propagated_scores, allowMissingColumns=True
    ).repartition("id")
    topic_scores = all_scores.groupBy("id", "topic").agg(
        F.max("chance").alias("chance"), F.max("score").alias("score")
    )
    combined_score = f"chance * (coalesce(score, 0) + {UNSEEN_TOPIC_SCORE})"
    return topic_scores.groupBy("id").agg(
        expr(f"max(struct({combined_score}, topic)).topic AS predicted")
    )


def predict_weights(
    training: DataFrame, pairs: DataFrame, iterations: int = 3
) -> DataFrame:
    """Add a `predicted` weight to `(src, dst)` pairs, fitted on `training` edges with a positive `weight`.

    A weight is modelled as the product of a global factor, a source factor and a target factor. The
    factors are fitted alternately on a log scale; unseen vertices have factor 1. The edges are
    partitioned once by each endpoint, so an iteration shuffles only partial sums.
    """
    samples, metrics = stage_with_metrics(
        training.groupBy("src", "dst").agg(expr("avg(ln(weight)) AS level")),
        mean="coalesce(avg(level), 0)",
    )
    samples = samples.withColumn("level", col("level") - metrics["mean"])
    effect_agg = expr(f"sum(level - effect) / (count(*) + {PRIOR_EDGES}D) AS effect")
    with edge_index(samples) as forward_index:
        reverse_index = forward_index.reversed()
        latest_effects = forward_index.per_source(effect="0D")
        effects = dict.fromkeys(("src", "dst"), latest_effects.limit(0))
        for endpoint, index in [
            ("dst", forward_index),
            ("src", reverse_index),
        ] * iterations:
            latest_effects = effects[endpoint] = checkpoint(
                index.expand(latest_effects).groupBy(expr("dst AS id")).agg(effect_agg)
            )
        effects = {endpoint: stage(df) for endpoint, df in effects.items()}

    scored = pairs
    for endpoint, df in effects.items():
        scored = scored.join(df.toDF(endpoint, f"{endpoint}_effect"), endpoint, "left")
    log_weight = (
        expr("coalesce(src_effect, 0) + coalesce(dst_effect, 0)") + metrics["mean"]
    )
    return scored.select(*pairs.columns, exp(log_weight).alias("predicted"))


def embed_vertices(
    graph: Graph, size: int = 32, iterations: int = 5, seed: int = 0
) -> DataFrame:
    """Return `(id, embedding)` with a unit vector for every vertex that has a neighbour.

    Vertices that are likely to be linked get similar embeddings. Uses iterated random projection (Chen
    et al., 2019): vertices start with random vectors and repeatedly add those of their neighbours.
    Normalising after each step keeps high-degree vertices from dominating.
    """
    dim_cols = [f"x{dim}" for dim in range(size)]
    norm_expr = f"sqrt({' + '.join(f'{name} * {name}' for name in dim_cols)}) AS length"
    sums = [expr(f"sum({name} / length) AS {name}") for name in dim_cols]
    neighbours = stage(graph.neighbours())
    self_loops = neighbours.selectExpr("src", "src AS dst").distinct()
    with wave_loop(
        neighbours.union(self_loops), graph.size, message_width=size // 4
    ) as loop:
        seeded = loop.index.degrees.select("id", random_bits(seed, "id").alias("bits"))
        state = seeded.selectExpr(
            "id", *(f"double(xxhash64(bits, {dim})) AS x{dim}" for dim in range(size))
        )

        def sum_neighbour_vectors(previous: DataFrame, batch: VertexBatch) -> DataFrame:
            vectors = loop.index.expand(previous.selectExpr("*", norm_expr)).filter(
                batch.holds("dst")
            )
            return vectors.groupBy(expr("dst AS id")).agg(*sums)

        for _ in range(iterations):
            state, _ = loop.advance(
                partial(sum_neighbour_vectors, state), loop.index.count
            )
    state = state.selectExpr("*", norm_expr)
    embedding_expr = f"array({', '.join(f'float({name} / length)' for name in dim_cols)}) AS embedding"
    return graph.decode(state.selectExpr("id", embedding_expr), "id")
