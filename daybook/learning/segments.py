"""Segment users by product usage with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import cached, materialize

# Each feature is the fraction of a user's events that match its SQL predicate.
_SHARE_CONDITIONS = {
    "web_share": "event_source = 'WEB'",
    "quote_share": "event_type IN ('quote_start', 'question_answer', 'quote_view', 'checkout_start', 'purchase')",
    "claim_share": "event_type IN ('claim_start', 'claim_photo', 'claim_submit')",
}

# Users are binned into a grid with this many steps per feature, giving fewer than 150,000 cells.
_GRID_STEPS = 64


def segment_users(
    events: DataFrame, num_segments: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return each user's web, quote and claim event shares, and the `segment` of the nearest centroid.

    k-means is fitted on the weighted cells of a fixed grid rather than on individual users, so the cost
    of an iteration does not depend on the user count, and the input rows and their order are deterministic.
    """
    deduped_events = (
        events.filter("user_id IS NOT NULL")
        .select("user_id", "id", "event_source", "event_type")
        .distinct()
    )
    share_exprs = (
        F.expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in _SHARE_CONDITIONS.items()
    )
    user_features = materialize(deduped_events.groupBy("user_id").agg(*share_exprs))
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {mean}D, 2)"
            for name, mean in zip(_SHARE_CONDITIONS, centroid)
        )
        for centroid in _fit_centroids(user_features, num_segments, num_runs)
    )
    nearest_centroid_sql = (
        f"array_position(array({distances_sql}), array_min(array({distances_sql})))"
    )
    return user_features.selectExpr("*", f"int({nearest_centroid_sql}) - 1 AS segment")


def _fit_centroids(
    user_features: DataFrame, num_segments: int, num_runs: int
) -> list[list[float]]:
    """Run k-means `num_runs` times and return the sorted centroids of the lowest-cost model."""
    binned = user_features.selectExpr(
        *(
            f"round({name} * {_GRID_STEPS}) / {_GRID_STEPS} AS {name}"
            for name in _SHARE_CONDITIONS
        )
    )
    grid = (
        binned.groupBy(*_SHARE_CONDITIONS)
        .count()
        .repartition(1)
        .sortWithinPartitions(*_SHARE_CONDITIONS)
    )
    with cached(
        VectorAssembler(
            inputCols=list(_SHARE_CONDITIONS), outputCol="features"
        ).transform(grid)
    ) as cells:
        if cells.isEmpty():
            return [[0.0] * len(_SHARE_CONDITIONS)]
        kmeans = KMeans(k=num_segments, weightCol="count", maxIter=100, tol=1e-3)
        models = [kmeans.setSeed(seed).fit(cells) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
