from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from clickloom.operators.graphs import connected_components, page_rank
from clickloom.sources.frames import create_small_df
from tests.events import recorded
from tests.support import collect_sorted_rows


def test_connected_components_handles_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(800, 850)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    components_df = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    )
    expected = (
        dict.fromkeys(range(101, 160), 100)
        | dict.fromkeys([*range(801, 850), 900], 800)
        | {2: 1, 3: 1}
    )
    assert collect_sorted_rows(components_df) == sorted(expected.items())


def test_page_rank_matches_exact_solution_with_dangling_nodes_and_rank_sinks(spark):
    rng, num_nodes = random.Random(2), 30
    weights = np.zeros((num_nodes, num_nodes))
    for _ in range(60):
        weights[rng.randrange(20), rng.randrange(27)] += rng.randrange(1, 9)
    weights[26, 27] = weights[27, 26] = 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / out_weights.clip(1), 1 / num_nodes
    )
    expected = np.linalg.solve(
        np.identity(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    edges = create_small_df(spark, edges, "source bigint, target bigint, weight bigint")
    scores = [
        score
        for _, score in collect_sorted_rows(
            page_rank(spark.range(num_nodes).toDF("node"), edges)
        )
    ]
    assert scores == pytest.approx(expected, rel=5e-4)
    assert sum(scores) == pytest.approx(1)


@pytest.mark.parametrize("hub_links", [0, 100])
def test_page_rank_skips_converged_nodes_while_rank_sink_converges(
    spark, monkeypatch, hub_links
):
    monkeypatch.setattr(
        "clickloom.operators.graphs.ROWS_PER_TASK", hub_links, raising=False
    )
    num_nodes = 4000
    edges = [(node, node + 1, 1) for node in range(4, num_nodes, 2)] + [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 1),
        (3, 0, 1),
    ]
    edges = create_small_df(spark, edges, "source bigint, target bigint, weight bigint")
    with recorded(spark) as metrics:
        scores = [
            score
            for _, score in collect_sorted_rows(
                page_rank(spark.range(num_nodes).toDF("node"), edges)
            )
        ]
    sink_rank = (1 + 3 * 0.85) / (1 - 0.85**2)
    unnormalized_ranks = np.array(
        [sink_rank, 1 + 0.85 * sink_rank, 1, 1, *[1, 1.85] * (num_nodes // 2 - 2)]
    )
    assert scores == pytest.approx(
        unnormalized_ranks / unnormalized_ranks.sum(), rel=5e-4
    )
    assert metrics.shuffled_rows < 80 * num_nodes
