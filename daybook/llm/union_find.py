"""Connected components using union-find on bounded partitions of edges.

Each task runs union-find on one partition. Every node then merges into the top-priority root that any
partition assigned it, and the edges between merged nodes form a smaller graph. This repeats until the graph
fits in one partition. Roots are chosen by hash, so each pass removes a constant fraction of the nodes,
even from a long chain.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import splitmix64
from daybook.operators.frames import join_skewed_lookup
from daybook.session import MaterializeFn

LINKS_PER_BLOCK = 1_000_000


def find_connected_components(
    edges: DataFrame, hold: MaterializeFn, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return each `node` that `edges` (a, b) connect to another, with its component's minimum id as `label`."""
    edges = hold(edges.select("a", "b").filter("a != b"))
    mappings = []
    while (num_partitions := -(-edges.count() // links_per_block)) > 1:
        forest = hold(
            _union_within_partitions(
                edges.repartition(num_partitions, "a", "b"), salt=len(mappings) + 1
            )
        )
        node_roots = forest.groupBy("node").agg(
            F.min_by("label", "priority").alias("root")
        )
        root_labels = node_roots.groupBy("root").agg(F.min("node").alias("label"))
        mappings.append(
            hold(join_skewed_lookup(node_roots, root_labels, ["root"]).drop("root"))
        )
        edges = forest.selectExpr("node AS a", "label AS b")
        edges = hold(
            relabel(relabel(edges, "a", mappings[-1]), "b", mappings[-1])
            .filter("a != b")
            .distinct()
        )

    labels = hold(
        _union_within_partitions(edges.coalesce(1), salt=None).drop("priority")
    )
    for mapping in reversed(mappings):
        labels = hold(relabel(mapping, "label", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the ids in `column` with their labels, leaving unmatched ids unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "label AS new_label")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("new_label", column))
        .select(df.columns)
    )


def find_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum index in each node's component, using vectorised unions and path compression."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        a, b = parents[a], parents[b]
        a, b = a[a != b], b[a != b]
    return parents


def _union_within_partitions(edges: DataFrame, salt: int | None) -> DataFrame:
    """Label each `node` with its partition-local root: the id with the lowest hash, or the lowest id if unsalted."""

    def run_union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], axis=1)
            for batch in batches
        ]
        if pairs:
            nodes = np.concatenate(pairs).ravel()
            keys = (
                nodes
                if salt is None
                else splitmix64(nodes.view(np.uint64) + (salt << 56)).view(np.int64)
            )
            priorities, first, inverse = np.unique(
                keys, return_index=True, return_inverse=True
            )
            roots = find_roots(len(priorities), inverse[0::2], inverse[1::2])
            yield pa.record_batch(
                {
                    "node": nodes[first],
                    "label": nodes[first[roots]],
                    "priority": priorities[roots],
                }
            )

    return edges.mapInArrow(
        run_union_find, "node BIGINT, label BIGINT, priority BIGINT"
    )
