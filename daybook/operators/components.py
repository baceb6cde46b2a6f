"""Connected components by randomised contraction.

In each pass, every node merges into the lowest-hash node among itself and its neighbours. This removes a
constant fraction of the connected nodes regardless of graph shape, so long chains take a logarithmic
number of passes and each pass processes less data than the previous one (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.frames import join_skewed_lookup
from daybook.session import materialize


def connected_components(all_edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (a, b) with its component's `least_node` and `size`.

    Represent an isolated node as a self-loop.
    """
    all_edges = materialize(_to_undirected_edges(all_edges))
    labelled = (
        all_edges.selectExpr("explode(array(a, b)) AS node")
        .distinct()
        .selectExpr("node", "node AS label")
    )

    mappings = []
    edges = all_edges.filter("a != b")
    while not edges.isEmpty():
        mapping = materialize(_find_min_rank_neighbours(edges, salt=len(mappings)))
        edges = materialize(
            _to_undirected_edges(
                _relabel(_relabel(edges, "a", mapping), "b", mapping).filter("a != b")
            )
        )
        mappings.append(mapping)

    # Compose the mappings in reverse, so the small tables from later passes join the large ones only once.
    if mappings:
        final_mapping = mappings.pop()
        for mapping in reversed(mappings):
            final_mapping = _relabel(mapping, "label", final_mapping)
        labelled = materialize(_relabel(labelled, "label", final_mapping))

    components = labelled.groupBy("label").agg(
        F.min("node").alias("least_node"), F.count("*").alias("size")
    )
    return join_skewed_lookup(labelled, components, ["label"]).drop("label")


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _find_min_rank_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    min_endpoint_sql = (
        f"least({_node_rank_sql('a', salt)}, {_node_rank_sql('b', salt)})"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).name AS label"))


def _node_rank_sql(node_column: str, salt: int) -> str:
    return f"struct(xxhash64({salt}, {node_column}) AS rank, {node_column} AS name)"


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their labels from `mapping`, leaving unmatched nodes unchanged."""
    lookup = mapping.selectExpr(f"node AS {column}", "label AS merged")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("merged", column))
        .drop("merged")
    )
