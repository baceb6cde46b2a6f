"""Link anonymous devices to known users by probabilistic matching.

A device fingerprint is an IP address, alone or combined with a browser, day or hour. Each fingerprint
votes for the single user with the most devices sharing it. A fingerprint shared by a million devices
therefore yields a million weak votes rather than a trillion candidate pairs.

Vote weights are learned from signed-in devices using leave-one-out features: each device's own
contribution is removed from every vote, so it is scored as if it were anonymous.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.times import floor_time
from daybook.learning.logistic import fit_predict_probability
from daybook.operators.frames import join_skewed_lookup
from daybook.session import materialize

# The SQL expression that each kind of fingerprint combines with the IP address.
_FINGERPRINT_DETAILS = {
    "address": "''",
    "browser": "coalesce(meta_browser_user_agent, device_type)",
    "day": "string(date(created_at))",
    "hour": "string(hour_start)",
}
_FINGERPRINT_KEY = ["kind", "ip_address", "detail"]
_FEATURES = [
    f"{kind}_{metric}"
    for kind in _FINGERPRINT_DETAILS
    for metric in ("strongest", "total")
]


def link_devices(events: DataFrame) -> DataFrame:
    """Return the most likely `user_id` and its `probability` for each device that never signed in.

    Both are null if the device shares no fingerprint with a known user's device. Probabilities are
    calibrated on signed-in devices, so they are overestimated for visitors without an account.
    """
    device_events = events.filter("device_id != ''")
    owners = materialize(_get_device_owners(device_events))
    candidates = materialize(
        _build_candidate_features(
            materialize(_extract_fingerprints(device_events).join(owners, "device_id"))
        )
    )
    training_df = candidates.filter("owner IS NOT NULL").withColumn(
        "label", F.expr("user_id = owner")
    )
    scored = fit_predict_probability(
        candidates.filter("owner IS NULL"), training_df, _FEATURES
    )
    best_matches = scored.groupBy("device_id").agg(
        F.expr("min(struct(-probability AS rank, user_id)) AS best")
    )
    return (
        owners.filter("owner IS NULL")
        .join(best_matches, "device_id", "left")
        .selectExpr("device_id", "best.user_id", "-best.rank AS probability")
    )


def _get_device_owners(events: DataFrame) -> DataFrame:
    """Return each device's most frequent user, or null if it has none."""
    return (
        events.groupBy("device_id", "user_id")
        .count()
        .groupBy("device_id")
        .agg(
            F.expr(
                "(min(struct(-count, user_id)) FILTER (WHERE user_id != '')).user_id AS owner"
            )
        )
    )


def _extract_fingerprints(events: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{kind}', {detail}" for kind, detail in _FINGERPRINT_DETAILS.items()
    )
    events_with_ip = events.filter("ip_address != ''").withColumn(
        "hour_start", floor_time("created_at", timedelta(hours=1))
    )
    fingerprints = events_with_ip.selectExpr(
        "device_id",
        "ip_address",
        f"stack({len(_FINGERPRINT_DETAILS)}, {stack_args}) AS (kind, detail)",
    )
    return fingerprints.filter("detail IS NOT NULL").distinct()


def _build_candidate_features(fingerprints: DataFrame) -> DataFrame:
    """Aggregate vote strength by fingerprint kind for each candidate (device, user) pair.

    A vote's strength is the fraction of other devices with that fingerprint that belong to the user.
    """
    device_counts = fingerprints.groupBy(*_FINGERPRINT_KEY, "owner").count()
    owner_rank = F.row_number().over(
        Window.partitionBy(_FINGERPRINT_KEY).orderBy(F.desc("count"), "owner")
    )
    # The top two owners are enough to find the top owner after leaving out any single device.
    top_owners = (
        device_counts.filter("owner IS NOT NULL")
        .withColumn("place", owner_rank)
        .filter("place <= 2")
    )
    fingerprint_stats = (
        top_owners.groupBy(_FINGERPRINT_KEY)
        .agg(F.expr("collect_list(struct(owner, count)) AS leaders"))
        .join(
            device_counts.groupBy(_FINGERPRINT_KEY)
            .agg(F.sum("count").alias("devices"))
            .filter("devices > 1"),
            _FINGERPRINT_KEY,
        )
    )
    leave_one_out = "struct(int(leader.owner <=> owner) - leader.count AS rank, leader.owner AS user_id)"
    votes = join_skewed_lookup(
        fingerprints, fingerprint_stats, _FINGERPRINT_KEY
    ).withColumn(
        "vote", F.expr(f"array_min(transform(leaders, leader -> {leave_one_out}))")
    )
    vote_strengths = votes.filter("vote.rank < 0").selectExpr(
        "device_id",
        "owner",
        "kind",
        "vote.user_id",
        "-vote.rank / (devices - 1) AS strength",
    )
    features = []
    for kind in _FINGERPRINT_DETAILS:
        kind_strength = f"IF(kind = '{kind}', strength, 0)"
        features += [
            f"max({kind_strength}) AS {kind}_strongest",
            f"log1p(sum({kind_strength})) AS {kind}_total",
        ]
    return vote_strengths.groupBy("device_id", "owner", "user_id").agg(
        *map(F.expr, features)
    )
