from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pytest
from clickloom.plans.pages.depth import page_flow_depth
from clickloom.plans.pages.payment import page_payment_probability
from tests.support import make_action, run_query, collect_sorted_rows


def make_page_views(
    session_id: str, pages: Sequence[int], pause: int = 1
) -> list[dict]:
    return [
        make_action(session_id, step * pause, page=page)
        for step, page in enumerate(pages)
    ]


def test_repeated_page_breaks_contiguous_match_but_not_subsequence_match(spark, tables):
    actions = (
        make_page_views("direct", [9, 1, 2, 3])
        + make_page_views("reload", [1, 2, 2, 2, 2, 3], pause=0)
        + make_page_views("backwards", [3, 2, 1])
    )
    source = tables(user_visit_action=actions)
    assert collect_sorted_rows(page_flow_depth(spark, source, [1, 2, 3])) == [
        (1, 3, 3),
        (2, 2, 2),
        (3, 1, 2),
    ]
    assert collect_sorted_rows(page_flow_depth(spark, source, [1, 2, 2, 3])) == [
        (1, 3, 3),
        (2, 2, 2),
        (3, 1, 1),
        (4, 0, 1),
    ]


def test_page_flow_depth_supports_long_flows(spark, tables):
    source = tables(
        user_visit_action=make_page_views("all", range(70), pause=60)
        + make_page_views("detour", [*range(60), 99, 60])
    )
    depths = collect_sorted_rows(page_flow_depth(spark, source, range(70)))
    assert (depths[59], depths[60], depths[69]) == ((60, 2, 2), (61, 1, 2), (70, 1, 1))


def compute_expected_probabilities(source: str) -> list[tuple]:
    """Count page transitions up to each session's first payment and solve the absorbing Markov chain."""
    sessions = defaultdict(list)
    actions_sql = "SELECT session_id, ts, page_id, coalesce(pay_product_ids, '') <> '' FROM session_actions"
    for session_id, _, page, is_payment in sorted(run_query(source, actions_sql)):
        if not sessions[session_id] or not sessions[session_id][-1][1]:
            sessions[session_id].append((page, is_payment))
    pages = sorted({page for actions in sessions.values() for page, _ in actions})
    counts = np.zeros(len(pages))
    payments = np.zeros(len(pages))
    transitions = np.zeros((len(pages), len(pages)))
    for actions in sessions.values():
        page_indices = [pages.index(page) for page, _ in actions]
        np.add.at(counts, page_indices, 1)
        payments[page_indices[-1]] += actions[-1][1]
        for transition in pairwise(page_indices):
            transitions[transition] += 1
    probabilities = np.linalg.solve(np.diag(counts) - transitions, payments)
    return list(
        zip(
            pages,
            counts,
            (pytest.approx(p, rel=1e-4) for p in probabilities),
            strict=True,
        )
    )


@pytest.mark.parametrize("source", ["odd_source", "sample_source"])
def test_payment_probabilities_match_reference_solution(spark, request, source):
    source = request.getfixturevalue(source)
    assert collect_sorted_rows(
        page_payment_probability(spark, source)
    ) == compute_expected_probabilities(source)


def test_payment_probability_handles_cycles_and_self_loops_and_is_zero_for_dead_ends(
    spark, tables
):
    actions = (
        make_page_views("buys", [1, 2, 1, 3])
        + make_page_views("leaves", [1, 2, 4, 5])
        + make_page_views("kiosk", [0] * 5000 + [1])
    )
    actions[3]["pay_product_ids"] = "7"
    source = tables(user_visit_action=actions)
    actual_rows = collect_sorted_rows(page_payment_probability(spark, source))
    assert actual_rows == compute_expected_probabilities(source)
    assert actual_rows[-2:] == [(4, 1, 0), (5, 1, 0)]
