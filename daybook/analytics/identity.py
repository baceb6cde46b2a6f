"""Identity resolution: link co-occurring user ids, devices and emails into one identity per person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import normalise_email, null_if_empty
from daybook.operators.components import connected_components
from daybook.operators.sequence import event_sequence
from daybook.session import materialize


def identities(events: DataFrame) -> DataFrame:
    """Map each user, device and email `node` to its `identity`, the minimum node id in its connected component."""
    components = _find_connected_components(
        events,
        [*_user_and_device_nodes(), _node_id("email", normalise_email("user_email"))],
    )
    return components.selectExpr(
        "node", "least_node AS identity", "size AS identity_size"
    )


def build_stitched_sequence(events: DataFrame) -> DataFrame:
    """Build the event sequence per identity, stitching user and device ids to include anonymous events."""
    nodes = _user_and_device_nodes()
    node_events = events.select(F.coalesce(*nodes).alias("node"), "created_at", "id")
    resolved_events = node_events.join(
        _find_connected_components(events, nodes), "node"
    ).selectExpr("least_node AS identity", "created_at", "id")
    return event_sequence(materialize(resolved_events), owner="identity")


def _node_id(node_type: str, value: Column) -> Column:
    return F.concat(F.lit(f"{node_type}:"), value)


def _user_and_device_nodes() -> list[Column]:
    return [
        _node_id("user", null_if_empty("user_id")),
        _node_id("device", null_if_empty("device_id")),
    ]


def _find_connected_components(events: DataFrame, nodes: list[Column]) -> DataFrame:
    """Find components by linking each row's nodes to its first non-null one, equivalent to linking all pairs."""
    edges = events.select(
        F.coalesce(*nodes).alias("a"), F.explode(F.array(*nodes)).alias("b")
    )
    return connected_components(edges.filter("b IS NOT NULL"))
