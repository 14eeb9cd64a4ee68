"""Estimate degrees of separation in graphs with too many node pairs to enumerate."""

from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, xxhash64

from footfall.operators.graph.components import Graph, with_group_sizes
from footfall.operators.graph.structure import to_directed_edges, compute_degrees
from footfall.operators.graph.waves import WORD_BITS, spread_waves
from footfall.plans.ordering import with_group_row_number
from footfall.plans.staging import materialize, materialize_alone, scratch_scope

# Number of standard errors that must fit within the error tolerance.
_STANDARD_ERRORS = 5


def estimate_pairs_within_distance(
    graph: Graph, max_error: float = 0.1, n_samples: int = 16
) -> DataFrame:
    """``(distance, n_pairs)``: about how many pairs of nodes are at most 1, 2, ... edges apart.

    Every component is dealt into samples of 64 nodes, and ``n_samples`` of those are searched from.
    Their spread gives the standard error, and more are taken until every figure is very likely
    within the share ``max_error`` of the truth. The first figure is exact, and so is the part of
    any component whose samples were all used.

    The last distance is the greatest that some root has to another node. It is never beyond the
    diameter, and with 1,024 roots a hundredth of the pairs lies further once in 30,000 runs.
    """
    if n_samples < 2 or max_error < 0:
        raise ValueError(
            "an error takes at least two samples to judge, and cannot be negative"
        )
    spark = graph.edges.sparkSession
    assignments = materialize_alone(spark, lambda: _assign_samples(graph))
    n_edges = graph.edges.count()
    component_sizes = graph.nodes.groupBy("component").count()
    n_connected = (
        component_sizes.selectExpr("sum(count / 2 * (count - 1))").first()[0] or 0
    )
    while True:
        with scratch_scope(spark):
            counts = _estimate_pairs_per_sample(graph.edges, assignments, n_samples)
        counts[:1] = 0
        exact, estimated = counts.cumsum(axis=0).transpose(1, 0, 2)
        n_pairs = np.minimum(
            n_edges + exact.sum(axis=1) + estimated.sum(axis=1), n_connected
        )
        std_errors = np.sqrt(n_samples * estimated.var(axis=1, ddof=1))
        is_exact = assignments.filter(f"n_dealt > {n_samples}").isEmpty()
        if is_exact or (_STANDARD_ERRORS * std_errors < max_error * n_pairs).all():
            rows = list(enumerate(map(round, n_pairs.tolist()), start=1))
            return spark.createDataFrame(rows, "distance int, n_pairs bigint")
        n_samples *= 4


def _assign_samples(graph: Graph) -> DataFrame:
    """Assign nodes to stratified samples, returning ``(node, n_dealt, number)``.

    A component has ``n_dealt`` samples, each occupying one bitset word. Neighbourhood size
    correlates with the sum of a node's neighbours' degrees, so nodes are split into 64 strata by
    that sum and each sample draws one node per stratum.
    """
    volumes = (
        to_directed_edges(graph.edges)
        .join(
            materialize(compute_degrees(graph.edges)).toDF("other", "degree"), "other"
        )
        .groupBy("component", "node")
        .agg(F.sum("degree").alias("volume"))
    )
    ranked = with_group_row_number(volumes, ["component"], [desc("volume"), "node"])
    strata = (
        with_group_sizes(ranked)
        .withColumn("n_dealt", ceil(col("size") / WORD_BITS))
        .selectExpr(
            "component", "node", "n_dealt", "(position - 1) div n_dealt AS stratum"
        )
    )
    permuted = with_group_row_number(
        strata, ["component", "stratum"], [xxhash64("node"), "node"]
    )
    # Offset by a hash so the incomplete last stratum is not always missing from the same samples.
    sample_expr = "pmod(position + hash(component, stratum), n_dealt)"
    return permuted.selectExpr(
        "node", "n_dealt", f"{sample_expr} * {WORD_BITS} + stratum AS number"
    )


def _estimate_pairs_per_sample(
    edges: DataFrame, assignments: DataFrame, n_samples: int
) -> np.ndarray:
    """Return scaled pair counts, indexed by ``[distance - 1, is_estimated, sample]``."""
    scale_factors = assignments.selectExpr(
        "node", f"greatest(n_dealt / {n_samples}, 1) AS scale"
    )
    roots = assignments.filter(f"number < {n_samples * WORD_BITS}")
    counts = []
    for frontier in islice(spread_waves(edges, roots), 1, None):
        counts.append(np.zeros((2, n_samples)))
        totals = (
            frontier.join(scale_factors, "node")
            .selectExpr("*", "posexplode(words) AS (place, word)")
            .filter("word != 0")
            .groupBy(expr("int(scale > 1)"), expr("batch * size(words) + place"))
            .agg(expr("sum(bit_count(word) * scale) / 2"))
        )
        for is_estimated, sample, n_pairs in totals.collect():
            counts[-1][is_estimated, sample] = n_pairs
    return np.reshape(counts, (-1, 2, n_samples))
