"""Sequential pattern mining: frequent event type subsequences in app sessions, with gaps allowed."""

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.filters import HAS_APP_SESSION_AND_TIME
from daybook.operators.frames import with_count_below
from daybook.session import materialize

# Sessions with more rows than this are pruned before being collected into a single array.
LONG_SESSION_ROWS = 1_000


def find_frequent_subsequences(
    events: DataFrame,
    min_support: float = 0.05,
    max_length: int = 5,
    long_session: int = LONG_SESSION_ROWS,
) -> DataFrame:
    """Find subsequences of two to `max_length` event types that occur in at least `min_support` of sessions.

    Timestamps must be strictly increasing, so simultaneous events cannot be successive steps of a pattern.
    """
    session_events = events.filter(
        f"{HAS_APP_SESSION_AND_TIME} AND event_type IS NOT NULL"
    )
    session_events = session_events.select("ep_session_id", "created_at", "event_type")
    session_sizes = materialize(session_events.groupBy("ep_session_id").count())
    session_count, max_session_size = session_sizes.selectExpr(
        "count(*)", "max(count)"
    ).first()
    if not session_count:
        return events.sparkSession.createDataFrame(
            [], "pattern ARRAY<STRING>, session_count BIGINT, support DOUBLE"
        )
    min_count = math.ceil(Fraction(str(min_support)) * session_count)
    if max_session_size > long_session:
        long_session_ids = materialize(
            session_sizes.filter(F.col("count") > long_session).drop("count")
        )
        type_counts = session_events.groupBy("event_type").agg(
            F.count_distinct("ep_session_id").alias("count")
        )
        frequent_types = materialize(type_counts.filter(F.col("count") >= min_count))
        long_session_events = session_events.join(
            long_session_ids, "ep_session_id", "left_semi"
        ).join(frequent_types, "event_type", "left_semi")
        session_events = session_events.join(
            long_session_ids, "ep_session_id", "left_anti"
        ).unionByName(_find_earliest_matches(long_session_events, max_length))

    itemsets = (
        session_events.repartition("ep_session_id")
        .groupBy("ep_session_id", "created_at")
        .agg(F.collect_set("event_type").alias("types"))
    )
    sequences = itemsets.groupBy("ep_session_id").agg(
        F.expr("sort_array(collect_list(struct(created_at, types))).types AS sequence")
    )
    # Long sessions with no frequent type are dropped, so PrefixSpan's support is relative to the remaining ones.
    sequences = materialize(sequences.select("sequence"))
    # PrefixSpan takes the ceiling of a float product; subtracting 0.5 makes it round to exactly `min_count`.
    adjusted_support = (min_count - 0.5) / max(sequences.count(), min_count)
    patterns = PrefixSpan(
        minSupport=adjusted_support, maxPatternLength=max_length
    ).findFrequentSequentialPatterns(sequences)
    patterns = patterns.filter(F.col("freq") >= min_count)
    return patterns.filter(
        "size(sequence) >= 2 AND size(sequence) = size(flatten(sequence))"
    ).selectExpr(
        "flatten(sequence) AS pattern",
        "freq AS session_count",
        f"freq / {session_count} AS support",
    )


def _find_earliest_matches(events: DataFrame, max_length: int) -> DataFrame:
    """Prune each session to the events needed to match its patterns of up to `max_length` steps.

    A session contains a pattern if and only if greedy earliest matching succeeds. The first step can
    only use a type's first occurrence, and each later step a type's first occurrence after an already
    retained event. The output size depends on the number of event types, not on the session length.
    """
    events = materialize(events.distinct())

    def get_first_occurrences(df: DataFrame, *extra_keys: str) -> DataFrame:
        first_occurrences = df.groupBy("ep_session_id", "event_type", *extra_keys).agg(
            F.min("created_at").alias("created_at")
        )
        return first_occurrences.drop(*extra_keys)

    matches = get_first_occurrences(events)
    for _ in range(max_length - 1):
        boundaries = materialize(
            matches.groupBy("ep_session_id").agg(
                F.expr("sort_array(collect_set(created_at)) AS times")
            )
        )
        (max_boundary_count,) = boundaries.selectExpr(
            "nvl(max(size(times)), 0)"
        ).first()
        segmented_events = with_count_below(
            events.join(boundaries, "ep_session_id"),
            "stretch",
            "times",
            "< created_at",
            max_boundary_count,
        )
        matches = get_first_occurrences(segmented_events, "stretch")
    return matches
