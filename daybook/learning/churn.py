"""Score recently active users by churn risk."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.rows import literal
from daybook.functions.times import MICROS_PER_SECOND, micros_between
from daybook.learning.logistic import fit_predict_probability
from daybook.operators.calendar import with_day
from daybook.session import materialize

_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Aggregates over a user's active days; `age` is the time since that day's last event, in days.
_FEATURES = {
    "days_silent": "min(age)",
    "log_days_silent": "log1p(min(age))",
    "log_active_days": "ln(count(*))",
    "log_recent_activity": "log1p(sum(exp(-age / 7)))",
    "log_active_span": "log1p(max(age) - min(age))",
    "uses_app": "double(bool_or(used_app))",
}


def predict_churn(
    events: DataFrame,
    cutoff: date,
    lookback: timedelta = timedelta(days=28),
    horizon: timedelta = timedelta(days=14),
) -> DataFrame:
    """Predict the churn probability of each user active in the `lookback` window before `cutoff`.

    Churn means no events during the following `horizon`. The training set is built one horizon earlier,
    so all its labels are known by the cutoff. `churned` is the actual outcome, used only for evaluation.
    """
    training_df = materialize(
        _build_user_features(events, cutoff - horizon, lookback, horizon)
    )
    scored = fit_predict_probability(
        _build_user_features(events, cutoff, lookback, horizon),
        training_df,
        list(_FEATURES),
    )
    return scored.selectExpr(
        "user_id", "label AS churned", "probability AS churn_probability"
    )


def _build_user_features(
    events: DataFrame, cutoff: date, lookback: timedelta, horizon: timedelta
) -> DataFrame:
    """Build features and a churn `label` for users active in the `lookback` window before `cutoff`."""
    user_events = with_day(events).filter("user_id IS NOT NULL")

    def filter_date_range(start: date, end: date) -> DataFrame:
        return user_events.filter(f"day >= {literal(start)} AND day < {literal(end)}")

    cutoff_timestamp = f"CAST({literal(cutoff)} AS TIMESTAMP_NTZ)"
    active_days = (
        filter_date_range(cutoff - lookback, cutoff)
        .groupBy("user_id", "day")
        .agg(
            (
                micros_between("max(created_at)", cutoff_timestamp) / _MICROS_PER_DAY
            ).alias("age"),
            F.expr("bool_or(event_source = 'APP') AS used_app"),
        )
    )
    user_features = active_days.groupBy("user_id").agg(
        *(F.expr(expression).alias(name) for name, expression in _FEATURES.items())
    )
    retained_users = (
        filter_date_range(cutoff, cutoff + horizon)
        .selectExpr("user_id", "false AS label")
        .distinct()
    )
    return user_features.join(retained_users, "user_id", "left").fillna({"label": True})
