"""Iterative graph algorithms on edge tables. Each runs to convergence, truncating lineage after every pass."""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, least, lit, posexplode, when, zeroifnull

from tidegate.functions.workers import register_pickle_by_value
from tidegate.operators.joins import broadcast_if_small
from tidegate.sources.storage import materialize, release_materialized

register_pickle_by_value(__name__)

_HOPS_PER_PASS = 10
# Ridge regularization keeps the extrapolation weights finite when successive deltas are nearly collinear.
_RIDGE = 1e-14


def _find_local_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in `edges` and the minimum node ID of each one's connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (np.ptp(root[endpoints], axis=1) > 0).any():
        np.minimum.at(root, root[endpoints].max(axis=1), root[endpoints].min(axis=1))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _contract_stars(edges: DataFrame, graph_keys: Sequence[str]) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from `node` to a smaller `other`."""
    node_key = [*graph_keys, "node"]

    def select_edges(df: DataFrame, node_col: str, other_col: str) -> DataFrame:
        return df.select(
            *graph_keys, F.col(node_col).alias("node"), F.col(other_col).alias("other")
        )

    bidirectional = edges.union(select_edges(edges, "other", "node"))
    min_neighbours = bidirectional.groupBy(*node_key).agg(
        least(F.min("other"), "node").alias("least")
    )
    large_star = select_edges(
        bidirectional.where("other > node").join(min_neighbours, node_key),
        "other",
        "least",
    )
    min_neighbours = large_star.groupBy(*node_key).agg(F.min("other").alias("least"))
    sibling_edges = select_edges(
        large_star.join(min_neighbours, node_key).where("other != least"),
        "other",
        "least",
    )
    return select_edges(min_neighbours, "node", "least").union(sibling_edges).distinct()


def _is_star_forest(edges: DataFrame, graph_keys: Sequence[str]) -> bool:
    """Return whether every node with an outgoing edge appears in no other edge."""
    endpoints = edges.select(
        *graph_keys, posexplode(array("node", "other")).alias("end", "node")
    )
    is_internal = (F.min("end") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy(*graph_keys, "node")
        .agg(is_internal.alias("inner"))
        .where("inner")
        .isEmpty()
    )


def connected_components(
    edges: DataFrame, block: Sequence[Column], graph_keys: Sequence[str] = ()
) -> DataFrame:
    """Map each `node` to the minimum node ID of its `component`. The minimum nodes themselves are omitted.

    `edges` has long columns `node` and `other`, with one graph per value of `graph_keys`. `block` groups
    edges into neighbourhoods of bounded size, which are contracted first. Components that span blocks are merged
    with the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond".
    """

    def contract_block(group: pd.DataFrame) -> pd.DataFrame:
        nodes, roots = _find_local_components(group[["node", "other"]].to_numpy())
        key_values = {name: group[name].iloc[0] for name in graph_keys}
        return pd.DataFrame({**key_values, "node": nodes, "other": roots})[
            nodes != roots
        ]

    schema = edges.select(*graph_keys, "node", "other").schema
    contracted = materialize(
        edges.groupBy(*graph_keys, *block).applyInPandas(contract_block, schema)
    )
    while not _is_star_forest(contracted, graph_keys):
        previous = contracted
        contracted = materialize(_contract_stars(contracted, graph_keys))
        release_materialized(previous)
    return contracted.withColumnRenamed("other", "component")


def _run_power_iterations(estimate: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one pass, returning each `node` with its initial visit estimate, `after_0`, and one column per iteration."""
    is_self_loop = F.col("source") == F.col("target")
    for iteration in range(_HOPS_PER_PASS):
        previous_estimates = (
            F.max(when(is_self_loop, F.col(name))).alias(name)
            for name in estimate.columns[1:]
        )
        next_estimate = 1 + F.sum(F.col("share") * F.col(f"after_{iteration}"))
        contributions = estimate.withColumnRenamed("node", "source").join(
            transitions, "source"
        )
        estimate = contributions.groupBy(F.col("target").alias("node")).agg(
            *previous_estimates, next_estimate.alias(f"after_{iteration + 1}")
        )
    return estimate


def _extrapolate_estimate(iterates: DataFrame) -> tuple[Column, float]:
    """Return the best estimate from a pass and its L1 residual relative to total visits.

    Uses reduced rank extrapolation: the estimates are weighted to minimize their combined delta. If that
    does not reduce the residual, the last estimate is used, so a pass is never worse than plain power iteration.
    """
    estimates = [F.col(name) for name in iterates.columns[1:]]
    deltas = [after - before for before, after in pairwise(estimates)]
    rows, cols = np.triu_indices(len(deltas))
    gram = np.empty((len(deltas), len(deltas)))
    dot_products = iterates.agg(
        *(zeroifnull(F.sum(deltas[row] * deltas[col])) for row, col in zip(rows, cols))
    )
    gram[rows, cols] = gram[cols, rows] = dot_products.first()
    if not gram[-1, -1]:
        return estimates[-1], 0.0
    weights = np.linalg.solve(
        gram / gram.trace() + _RIDGE * np.eye(len(deltas)), np.ones(len(deltas))
    )

    def weighted_average(columns: list[Column]) -> Column:
        return sum(
            column * float(weight)
            for column, weight in zip(columns, weights / weights.sum())
        )

    candidates = [
        (estimates[-1], deltas[-1]),
        (weighted_average(estimates[1:]), weighted_average(deltas)),
    ]
    total, *residuals = iterates.agg(
        F.sum(F.abs(estimates[-1])), *(F.sum(F.abs(delta)) for _, delta in candidates)
    ).first()
    return candidates[np.argmin(residuals)][0], min(residuals) / total


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over weighted edges (`source`, `target`, `weight`).

    Teleportation is uniform, so the scores are the expected visits between two teleports, normalized
    to sum to 1. Each iteration is one join and one aggregation, and multiplies the error by at most
    `damping`. That bounds the iterations needed to reach `tolerance`; extrapolation usually saves most of them.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    probability = damping * F.col("weight") / F.col("leaving")
    transitions = edges.join(out_weights, "source").select(
        "source", "target", probability.alias("share")
    )
    # A zero-weight self-loop preserves each node and its previous estimates across an iteration.
    transitions = broadcast_if_small(
        materialize(transitions.union(nodes.select("node", "node", lit(0.0))))
    )

    convergence_threshold = tolerance * (1 - damping) / 2
    visits = nodes.select("node", lit(1.0).alias("after_0"))
    to_release = []
    for _ in range(
        math.ceil(math.log(convergence_threshold, damping) / _HOPS_PER_PASS)
    ):
        iterates = materialize(_run_power_iterations(visits, transitions))
        release_materialized(*to_release)
        to_release = [iterates]
        estimate, residual = _extrapolate_estimate(iterates)
        visits = iterates.select("node", estimate.alias("after_0"))
        if residual <= convergence_threshold:
            break
    return visits.select(
        "node",
        (F.col("after_0") / visits.agg(F.sum("after_0")).scalar()).alias("score"),
    )


def find_shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Find the minimum `cost` from each row of `origins` (`origin`, `avoiding`) to every reachable `node`.

    Paths follow edges (`source`, `target`, `cost`), whose costs must be non-negative, and never enter the
    `avoiding` node, which may be null. Each iteration extends only the paths improved by the previous one.
    """
    paths = origins.withColumns(
        {"node": F.col("origin"), "cost": lit(0.0), "improved": lit(True)}
    )
    out_edges = edges.select(
        F.col("source").alias("node"), "target", F.col("cost").alias("step")
    )
    to_release = []
    while True:
        extended = (
            paths.where("improved")
            .join(out_edges, "node")
            .where(~F.col("target").eqNullSafe(F.col("avoiding")))
            .withColumns(
                {"node": F.col("target"), "cost": F.col("cost") + F.col("step")}
            )
            .select(*paths.columns)
        )
        previous_cost = F.min(when(~F.col("improved"), F.col("cost")))
        paths = materialize(
            paths.withColumn("improved", lit(False))
            .unionByName(extended)
            .groupBy("origin", "avoiding", "node")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(previous_cost)).alias("improved"),
            )
        )
        release_materialized(*to_release)
        to_release = [paths]
        if paths.where("improved").isEmpty():
            return paths.where("node != origin").drop("improved")
