"""Iterative graph algorithms built on joins and partial aggregates. No task collects all of a hub's neighbours."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from clickloom.operators.expansion import ROWS_PER_TASK
from clickloom.operators.joins import join_summary
from clickloom.sources.scratch import IterationState, materialize

STEPS_PER_CHECK = 6

# Rescaling perturbs every node's residual, so limit it to the first few convergence checks.
_RESCALED_CHECKS = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never increases, and path lengths shrink geometrically.
    """
    state = IterationState()
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    current_edges = state.advance(
        oriented_edges.filter(col("node") != col("root")).distinct()
    )
    while not _is_forest_of_stars(current_edges):
        current_edges = state.advance(_small_star(_large_star(current_edges)))
    return current_edges


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from weighted edges (``source``, ``target``, ``weight``).

    Solves ``mass = 1 + damping * inflow(mass)``, whose solution is proportional to the scores even with dangling
    nodes. A node's ``residual`` is the right-hand side minus its mass, and the largest residual bounds the relative
    error of every mass. Only nodes whose residual is too large for ``tolerance`` absorb and propagate it, so converged
    regions of the graph send no messages. Smaller residuals accumulate until they are large enough; none is dropped.
    """
    out_stats = materialize(
        edges.groupBy("source").agg(
            F.sum("weight").alias("outgoing"), F.count("*").alias("links")
        )
    )
    # Splitting a hub's edges across tasks adds a second shuffle of the nodes per step, so only do it if a hub exists.
    has_hub = not out_stats.filter(col("links") > ROWS_PER_TASK).isEmpty()
    normalized_edges = join_summary(edges, out_stats, "source").select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
    )
    # A self-loop with a null share keeps each node in the state and carries its mass and residual forward.
    self_loops = nodes.select("node", col("node").alias("target"))
    transitions = materialize(
        normalized_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    # Spark infers this filter for every step but the last. Making it explicit lets all steps reuse the edge shuffle.
    transitions = transitions.filter(col("target").isNotNull())
    mass = col("mass")
    residual = col("residual")
    is_self_loop = col("share").isNull()
    # A score is a mass divided by the total mass, so allow for error in both.
    max_residual = tolerance / (2 + tolerance)
    # Nodes stay active until well below the threshold, so that a small inflow does not push them back over it.
    is_unconverged = F.abs(residual) > max_residual
    is_active = F.abs(residual) > max_residual / 2
    delta = when(is_active, residual).otherwise(0)
    message_cols = (
        col("target").alias("node"),
        when(is_self_loop, mass + delta).otherwise(0).alias("mass"),
        when(is_self_loop, residual - delta)
        .otherwise(col("share") * delta)
        .alias("residual"),
    )
    sums = F.sum(mass).alias("mass"), F.sum(residual).alias("residual")

    state = IterationState()
    masses = transitions.filter(is_self_loop).select(
        "node", lit(0.0).alias("mass"), lit(1.0).alias("residual")
    )
    for check_index in count():
        active_nodes = masses.filter(is_active)
        for _ in range(STEPS_PER_CHECK):
            # Build the hash table on the nodes to avoid broadcasting the much larger edge table or sorting it per step.
            senders = active_nodes.hint("shuffle_hash")
            joined = (
                join_summary(transitions, senders, "node")
                if has_hub
                else transitions.join(senders, "node")
            )
            active_nodes = (
                joined.filter(is_self_loop | is_active)
                .select(*message_cols)
                .groupBy("node")
                .agg(*sums)
            )
        masses = state.advance(
            masses.filter(~is_active)
            .unionByName(active_nodes)
            .groupBy("node")
            .agg(*sums)
        )
        totals = masses.agg(
            F.count("*").alias("nodes"),
            count_if(is_unconverged).alias("unsettled"),
            *sums,
        ).first()
        if not totals.unsettled:
            return masses.select(
                "node",
                ((mass + residual) / (lit(totals.mass) + totals.residual)).alias(
                    "score"
                ),
            )
        if check_index < _RESCALED_CHECKS:
            # The total mass is the slowest to converge, so rescale it to its estimated steady state.
            factor = totals.nodes / (totals.nodes - totals.residual)
            masses = masses.withColumns(
                {"mass": mass * factor, "residual": 1 + (residual - 1) * factor}
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its lower endpoint to that endpoint's smallest neighbour, if smaller."""
    min_roots = edges.groupBy(col("node").alias("root")).agg(
        F.min(edges["root"]).alias("lowest")
    )
    return join_summary(edges, min_roots, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    src = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        join_summary(edges, min_roots, "node")
        .select(src.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id").groupBy("id")
    node_flags = endpoints.agg(
        (bool_or(col("role") == "node") & (F.count("*") > 1)).alias("unsettled")
    )
    return node_flags.filter("unsettled").isEmpty()
