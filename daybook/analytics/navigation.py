"""Page and screen navigation analysis for signed-in and anonymous visitors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.filters import HAS_DEVICE_AND_TIME
from daybook.functions.times import is_within
from daybook.operators.fixed_point import solve
from daybook.operators.spans import SESSION_GAP
from daybook.operators.timeline import Timeline
from daybook.session import materialize


def entries_and_exits(events: DataFrame) -> DataFrame:
    """Count hits, entries, exits and bounces per web page."""
    hits = _get_visit_steps(events, F.col("meta_page_path"))
    return hits.groupBy(F.col("place").alias("meta_page_path")).agg(
        F.expr("count(*) AS hit_count"),
        F.expr("count_if(is_entry) AS entry_count"),
        F.expr("count_if(next_place IS NULL) AS exit_count"),
        F.expr("count_if(is_entry AND next_place IS NULL) AS bounce_count"),
    )


def compute_page_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over the viewed pages, weighting each edge by its transition count."""
    transitions = _count_transitions(
        events.filter("event_type = 'page_view'"), F.col("meta_page_path")
    )
    weighted = transitions.withColumn(
        "weight", F.expr("IF(place != next_place, count, 0)")
    )
    endpoints = weighted.selectExpr(
        "stack(2, place, 0L, weight, next_place, weight, 0L) AS (node, inward, outward)"
    )
    pages = materialize(
        endpoints.dropna()
        .groupBy("node")
        .agg(F.sum("inward").alias("in_weight"), F.sum("outward").alias("out_weight"))
    )
    links = weighted.filter("weight > 0").join(
        pages.withColumnRenamed("node", "place"), "place"
    )
    edges = links.selectExpr(
        "next_place AS node",
        "place AS neighbour",
        f"{damping}D * weight / out_weight AS weight",
    )
    # Teleportation is uniform, including from dangling nodes, so it only scales the solution.
    # It is enough to give every page a base score of 1 and normalise at the end.
    raw_scores = solve(pages.selectExpr("node", "1 AS base"), edges)
    total_score = raw_scores.agg(F.sum("value")).scalar()
    return pages.join(raw_scores, "node").select(
        F.col("node").alias("meta_page_path"),
        "in_weight",
        "out_weight",
        (F.col("value") / total_score).alias("score"),
    )


def compute_reach_probability(events: DataFrame, goal: str = "purchase") -> DataFrame:
    """Compute the Markov chain probability of reaching `goal` from each page or screen before the visit ends."""
    state = F.when(F.col("event_type") == goal, goal).otherwise(
        F.coalesce("meta_page_path", "ep_screen")
    )
    transitions = _count_transitions(events, state)
    # Self-loops only delay absorption, so exclude them and renormalise the remaining transitions.
    state_counts = materialize(
        transitions.groupBy("place").agg(
            F.expr("sum(count) AS step_count"),
            F.expr("sum(IF(place = next_place, 0, count)) AS departures"),
        )
    )
    outgoing = transitions.filter(
        (F.col("place") != goal) & F.expr("place != next_place")
    ).join(state_counts, "place")
    edges = outgoing.selectExpr(
        "place AS node", "next_place AS neighbour", "count / departures AS weight"
    )
    probabilities = solve(
        state_counts.select(
            F.col("place").alias("node"), (F.col("place") == goal).alias("base")
        ),
        edges,
    )
    return state_counts.join(
        probabilities.withColumnRenamed("node", "place"), "place"
    ).selectExpr("place", "step_count", "least(value, 1D) AS probability")


def _get_visit_steps(events: DataFrame, state: Column) -> DataFrame:
    """Return `place` (the non-null `state`), `is_entry` and the visit's `next_place` per distinct device event."""
    valid_events = (
        events.filter(HAS_DEVICE_AND_TIME)
        .withColumn("place", state)
        .filter("place IS NOT NULL")
    )
    steps = Timeline(
        valid_events, ["device_id"], ["created_at", "id", "place"]
    ).neighbours(
        previous_at=F.lag("created_at"),
        next_at=F.lead("created_at"),
        following=F.lead("place"),
    )
    return steps.select(
        "place",
        (~is_within("previous_at", "created_at", SESSION_GAP)).alias("is_entry"),
        F.when(
            is_within("created_at", "next_at", SESSION_GAP), F.col("following")
        ).alias("next_place"),
    )


def _count_transitions(events: DataFrame, state: Column) -> DataFrame:
    """Count transitions from `place` to `next_place`. A null `next_place` marks the end of a visit."""
    return materialize(
        _get_visit_steps(events, state).groupBy("place", "next_place").count()
    )
