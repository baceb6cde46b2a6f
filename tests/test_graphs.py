"""Compare graph algorithms and sequential pattern mining against brute-force results."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from daybook import Snapshot
from daybook.analytics import navigation, patterns, queries
from daybook.operators import fixed_point
from daybook.operators.components import connected_components
from daybook.operators.fixed_point import BLOCK_NODES_SETTING, solve
from daybook.plain_sql import plain_sql
from tests.support import (
    assert_matches_sql,
    at,
    connect_duckdb,
    event,
    events,
    sort_rows,
    collect_rows,
)


def count_transitions(data_dir, state_expr, condition="true"):
    """Return the sorted states, their visit counts and the dense matrix of transition counts."""
    steps = connect_duckdb(data_dir).sql(f"""
        SELECT DISTINCT device_id, created_at, id, {state_expr} AS place FROM event_target
        WHERE device_id <> '' AND created_at IS NOT NULL AND place IS NOT NULL AND {condition} ORDER BY ALL
    """).fetchall()
    visit_counts = Counter(step[3] for step in steps)
    state_index = {state: n for n, state in enumerate(sorted(visit_counts))}
    transitions = np.zeros((len(state_index), len(state_index)))
    for step, next_step in itertools.pairwise(steps):
        if step[0] == next_step[0] and next_step[1] - step[1] <= timedelta(minutes=30):
            transitions[state_index[step[3]], state_index[next_step[3]]] += 1
    return (
        list(state_index),
        np.array([visit_counts[state] for state in state_index]),
        transitions,
    )


@pytest.mark.parametrize(
    ("snapshot", "block_nodes"), [("odd_dir", 2), ("data_dir", 1024)]
)
def test_page_rank_matches_stationary_distribution(
    spark, request, setting, snapshot, block_nodes
):
    setting(BLOCK_NODES_SETTING, block_nodes)
    snapshot_dir = request.getfixturevalue(snapshot)
    pages, _, transitions = count_transitions(
        snapshot_dir, "meta_page_path", "event_type = 'page_view'"
    )
    np.fill_diagonal(transitions, 0)
    out_degree = transitions.sum(axis=1, keepdims=True)
    num_pages = len(pages)
    transition_probs = np.where(
        out_degree > 0, transitions / np.maximum(out_degree, 1), 1 / num_pages
    )
    scores = np.linalg.solve(
        np.eye(num_pages) - 0.85 * transition_probs.T,
        np.full(num_pages, 0.15 / num_pages),
    )
    expected = zip(
        pages,
        transitions.sum(axis=0),
        transitions.sum(axis=1),
        (pytest.approx(s, rel=1e-8) for s in scores),
    )
    assert collect_rows(queries.page_navigation_rank(spark, snapshot_dir)) == list(
        expected
    )


@pytest.mark.parametrize(
    ("snapshot", "block_nodes"), [("odd_dir", 2), ("data_dir", 1024)]
)
def test_reach_probability_matches_absorbing_markov_chain(
    spark, request, setting, snapshot, block_nodes
):
    setting(BLOCK_NODES_SETTING, block_nodes)
    snapshot_dir = request.getfixturevalue(snapshot)
    state_expr = (
        "if(event_type = 'purchase', 'purchase', coalesce(meta_page_path, ep_screen))"
    )
    states, visit_counts, transitions = count_transitions(snapshot_dir, state_expr)
    is_goal = np.array(states) == "purchase"
    transitions[is_goal] = 0
    probabilities = np.linalg.solve(
        np.eye(len(states)) - transitions / visit_counts[:, None], is_goal
    )
    expected = zip(
        states,
        visit_counts,
        (pytest.approx(probability, abs=1e-9) for probability in probabilities),
    )
    assert collect_rows(
        queries.purchase_reach_probability(spark, snapshot_dir)
    ) == list(expected)


@pytest.mark.parametrize("block_nodes", [1024, 1])
def test_reach_probability_converges_with_long_loop_before_goal(
    spark, setting, block_nodes
):
    setting(BLOCK_NODES_SETTING, block_nodes)
    loop_events = [
        event(str(n), at(seconds=n), ep_screen="ab"[n % 2]) for n in range(2_000)
    ]
    events_df = events(
        spark,
        *loop_events,
        event("p", at(seconds=2_000), event_type="purchase"),
        event("x", at(9), ep_screen="x"),
    )
    probabilities = dict(
        collect_rows(
            navigation.compute_reach_probability(events_df), "place", "probability"
        )
    )
    assert probabilities == pytest.approx(
        {"a": 1, "b": 1, "purchase": 1, "x": 0}, abs=1e-9
    )


def test_multi_block_solver_matches_direct_solution_across_restarts(
    spark, setting, monkeypatch
):
    setting(BLOCK_NODES_SETTING, 8)
    monkeypatch.setattr(fixed_point, "_FIRST_RESTART", 4)
    rng = np.random.default_rng(3)
    base = rng.random(12)
    weights = rng.random((12, 12)) * (rng.random((12, 12)) < 0.3) / 6
    nodes_df = spark.createDataFrame(
        [(str(n), float(b)) for n, b in enumerate(base)], "node STRING, base DOUBLE"
    )
    edges = [
        (str(src), str(dst), float(weight))
        for (src, dst), weight in np.ndenumerate(weights)
        if weight
    ]
    solution_df = solve(
        nodes_df,
        spark.createDataFrame(edges, "node STRING, neighbour STRING, weight DOUBLE"),
    )
    expected = np.linalg.solve(np.eye(12) - weights, base)
    assert dict(collect_rows(solution_df)) == pytest.approx(
        {str(n): value for n, value in enumerate(expected)}, abs=1e-9
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [f"chain{n:03}" for n in range(300)]
    random.Random(4).shuffle(chain)
    star = [f"star{n:03}" for n in range(200)]
    edges = [
        *itertools.pairwise(chain),
        *((star[-1], leaf) for leaf in star * 2),
        ("", ""),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, [""])
        for node in component
    ]
    assert collect_rows(
        connected_components(spark.createDataFrame(edges, "a STRING, b STRING"))
    ) == sort_rows(expected)


def test_long_session_reduction_preserves_all_patterns(spark, odd_dir):
    patterns_df = patterns.find_frequent_subsequences(
        Snapshot(spark, odd_dir).events, long_session=10
    )
    assert (
        assert_matches_sql(
            patterns_df, plain_sql(queries.frequent_event_subsequences), odd_dir
        )
        > 0
    )


def test_pattern_at_exactly_minimum_support_is_frequent(spark):
    open_events = [
        event("a", at(), ep_session_id=n, event_type="open") for n in range(60)
    ]
    later_events = [
        event("b", at(seconds=1), ep_session_id=n, event_type="later") for n in range(3)
    ]
    tied_events = [
        event("c", at(), ep_session_id=n, event_type="tied") for n in range(10, 60)
    ]
    patterns_df = patterns.find_frequent_subsequences(
        events(spark, *open_events, *later_events, *tied_events)
    )
    assert collect_rows(patterns_df) == [(["open", "later"], 3, 0.05)]


@pytest.mark.parametrize("long_session", [2, 1_000])
def test_support_denominator_includes_long_sessions_without_frequent_types(
    spark, long_session
):
    def make_session(session_id, *event_types):
        return [
            event(
                str(n), at(seconds=n), ep_session_id=session_id, event_type=event_type
            )
            for n, event_type in enumerate(event_types)
        ]

    sequences = (
        [("a", "b")] * 5
        + [("b", "a")] * 4
        + [("a",)] * 71
        + [(f"rare{n}",) * 3 for n in range(20)]
    )
    events_df = events(
        spark,
        *(
            row
            for session_id, event_types in enumerate(sequences)
            for row in make_session(session_id, *event_types)
        ),
    )
    patterns_df = patterns.find_frequent_subsequences(
        events_df, max_length=2, long_session=long_session
    )
    assert collect_rows(patterns_df) == [(["a", "b"], 5, 0.05)]
