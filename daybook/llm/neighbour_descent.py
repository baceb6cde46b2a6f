"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, WWW 2011).

1. Deduplicate identical vectors into nodes. Sort the nodes by random tree codes to seed the neighbour lists.
2. In each iteration, join a sample of every node's forward and reverse neighbours with their lists, and
   keep the most similar of these candidates.
3. Double the capacity of any saturated list (every entry is a link), since it may be missing further links.
4. On convergence, estimate recall by comparing a sample of nodes with all others. The sample grows until it
   contains enough linked nodes, or all nodes. While recall is too low, add more trees and resume the descent.
5. Take the entries at or above the similarity threshold as the links.

Neighbour lists are shuffled as ids and scored in tiles of bounded size; a tile fetches each vector once.
Cost scales with nodes plus links, so it is quadratic for a fully linked cluster of distinct vectors.
Sparser links need a larger audit: if almost no node has one, the audit compares all pairs within a label.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm import vectors
from daybook.llm.batches import lengths_to_offsets
from daybook.llm.union_find import find_connected_components, relabel
from daybook.operators.frames import join_skewed_lookup
from daybook.session import MaterializeFn, materialize, scratch_tables

_NEIGHBOUR_LIST_SCHEMA = "node BIGINT, block BIGINT, neighbours ARRAY<BIGINT>"
_BLOCK_NODES_LOG2 = 11
# A block is split into tiles when its candidate lists exceed this length.
_TILE_LIST_LENGTH = 256
_AUDIT_BATCH_SIZE = 2048
# Upper bound on the floating-point difference between two ways of computing a cosine.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourDescent:
    """Links vectors with the same label whose cosine similarity is at least `threshold`.

    Neighbour lists start with `neighbours` entries, chosen from the `reach` nearest positions in each of
    `trees` sort orders. Each iteration expands `sampled` neighbours per node, and the descent converges
    when the fraction of new links is at most `tolerance`. The recall audit probes about `audit_size`
    nodes at a time, until `audit_linked` probes have true links or all nodes have been probed.
    """

    threshold: float = 0.93
    neighbours: int = 8
    trees: int = 8
    reach: int = 128
    sampled: int = 4
    tolerance: float = 1e-4
    audit_size: int = 1000
    min_recall: float = 0.98
    audit_linked: int = 500

    def groups(self, embeddings: DataFrame) -> DataFrame:
        """Return the link count and connected component of each id in `embeddings` (vec_id, embedding, label).

        The columns are `vec_id`, `n_links` (number of other directly linked vectors), `component_id` (the
        minimum reachable id), `kept` (whether `vec_id` equals `component_id`) and the run's `audited_recall`.
        Recall is null if the audit compared all distinct vectors and found no links.

        A vector has no links if it is null, empty or zero, has a null or non-finite component, or has a
        null label or id. Vectors of different lengths are not compared. For duplicate ids, the maximum
        valid row is used. Other columns are ignored; empty input gives empty output.
        """
        with scratch_tables(embeddings.sparkSession) as hold:
            rows = hold(_deduplicate_by_id(embeddings))
            nodes = hold(_build_nodes(rows))
            graph, recall = self._converged_graph(nodes, hold)

            members = rows.join(nodes, ["space", "vector"]).select("vec_id", "node")
            valid_rows = join_skewed_lookup(
                members, _assign_components(graph, nodes, hold), ["node"]
            ).drop("node")
            result = valid_rows.union(
                rows.filter("space IS NULL").selectExpr("vec_id", "0L", "vec_id")
            )
            result = result.withColumn("kept", F.expr("vec_id <=> component_id"))
            return materialize(
                result.withColumn("audited_recall", F.lit(recall).cast("double"))
            )

    def _converged_graph(
        self, nodes: DataFrame, hold: MaterializeFn
    ) -> tuple[DataFrame, float | None]:
        """Run NN-descent to convergence and return the graph and its audited recall.

        Each `node` has its `block` and its `neighbours`, most similar first; the first `n_links` are links.
        """
        graph = nodes.selectExpr("node", "block", "array(node) AS neighbours").limit(0)
        for forest_index in itertools.count():
            seeds = self._seeds(
                nodes, range(forest_index * self.trees, (forest_index + 1) * self.trees)
            )
            graph = hold(self._refined(graph, seeds, nodes))
            link_count = _count_links(graph)
            for iteration in itertools.count():
                graph = hold(
                    self._refined(
                        graph, self._neighbours_of_neighbours(graph, iteration), nodes
                    )
                )
                previous_count = link_count
                link_count = _count_links(graph)
                if link_count - previous_count <= self.tolerance * link_count:
                    break
            recall = self._audit(graph, nodes, forest_index)
            if recall is None or recall >= self.min_recall:
                return graph, recall

    def _seeds(self, nodes: DataFrame, trees: range) -> DataFrame:
        """Seed neighbour lists with a range sort, which spreads a large label or dense cluster over many tasks."""

        def seed_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                run_ids = batch["run"].dictionary_encode().indices.to_numpy()
                unit_rows = vectors.to_unit_rows(batch["vector"])
                pairs = vectors.find_windowed_neighbours(
                    unit_rows,
                    run_ids,
                    self.reach,
                    self.neighbours,
                    self.threshold - _ROUNDING_TOLERANCE,
                )
                sources, targets = map(np.concatenate, zip(*pairs))
                neighbour_lists = vectors.group_into_lists(
                    sources, batch["node"].to_numpy()[targets], len(batch)
                )
                yield pa.record_batch(
                    {
                        "node": batch["node"],
                        "block": batch["block"],
                        "neighbours": neighbour_lists,
                    }
                )

        tree_rows = nodes.select(
            "*", F.posexplode(_tree_codes_column(trees)).alias("tree", "code")
        )
        tree_rows = tree_rows.orderBy(
            "tree", "space", "code", F.xxhash64("node", "tree", F.lit(trees.start))
        )
        tree_rows = tree_rows.select(
            "node", "block", "vector", F.concat_ws("/", "tree", "space").alias("run")
        )
        return tree_rows.mapInArrow(seed_partition, _NEIGHBOUR_LIST_SCHEMA)

    def _neighbours_of_neighbours(self, graph: DataFrame, iteration: int) -> DataFrame:
        """Generate candidates from the lists of each node's sampled neighbours, preferring links.

        The sample of a high-degree node is truncated before the shuffle.
        """
        edges = graph.selectExpr(
            "node AS a", "n_links", "posexplode(neighbours) AS (place, b)"
        )
        edges = edges.selectExpr(
            "stack(2, a, b, b, a) AS (node, via)", "place < n_links AS is_link"
        )
        window = Window.partitionBy("node").orderBy(
            F.desc("is_link"), F.xxhash64("node", "via", F.lit(iteration))
        )
        sampled_edges = edges.withColumn("turn", F.dense_rank().over(window)).filter(
            F.col("turn") <= self.sampled
        )
        neighbour_lists = graph.selectExpr(
            "node AS via", "array_append(neighbours, node) AS neighbours"
        )
        return (
            sampled_edges.select("node", "via")
            .distinct()
            .join(neighbour_lists, "via")
            .select("node", "neighbours")
        )

    def _refined(
        self, graph: DataFrame, new_candidates: DataFrame, nodes: DataFrame
    ) -> DataFrame:
        """Merge each node's neighbours with its new candidates and keep the most similar."""
        all_lists = graph.select("node", "block", "neighbours").unionByName(
            new_candidates, allowMissingColumns=True
        )
        merged = F.array_except(
            F.flatten(F.collect_list("neighbours")), F.array("node")
        )
        candidates = all_lists.groupBy("node").agg(
            F.max("block").alias("block"), merged.alias("candidates")
        )
        n_shards = F.pow(
            2,
            F.ceil(
                F.log2(F.greatest(F.size("candidates") / _TILE_LIST_LENGTH, F.lit(1)))
            ),
        ).cast("long")
        tile_key = F.xxhash64("block", n_shards, F.pmod(F.xxhash64("node"), n_shards))
        candidates = candidates.withColumn("tile", tile_key)

        required_ids = candidates.selectExpr(
            "tile AS for_tile", "explode_outer(array_append(candidates, node)) AS id"
        )
        vector_lookup = required_ids.distinct().join(
            nodes.selectExpr("node AS id", "vector"), "id"
        )
        tiles = (
            candidates.toDF(*candidates.columns)
            .groupBy("tile")
            .cogroup(vector_lookup.groupBy("for_tile"))
        )
        return tiles.applyInArrow(
            lambda tile, lookup: self._best_lists(tile, lookup),
            f"{_NEIGHBOUR_LIST_SCHEMA}, n_links INT",
        )

    def _best_lists(self, tile: pa.Table, vector_lookup: pa.Table) -> pa.Table:
        ids = vector_lookup["id"].combine_chunks()
        candidates = tile["candidates"].combine_chunks()
        sources = candidates.value_parent_indices().to_numpy()
        target_ids = candidates.flatten().to_numpy()
        source_rows, target_rows = (
            pc.index_in(node_ids, ids).to_numpy()
            for node_ids in (tile["node"], target_ids)
        )
        unit_rows = vectors.to_unit_rows(vector_lookup["vector"].combine_chunks())
        cosines = vectors.paired_cosines(unit_rows, source_rows[sources], target_rows)

        n_links = np.bincount(sources[cosines >= self.threshold], minlength=len(tile))
        capacity = np.full(len(tile), self.neighbours)
        while (saturated := n_links >= capacity).any():
            capacity[saturated] *= 2
        ranks = (
            np.arange(len(sources))
            - lengths_to_offsets(candidates.value_lengths().to_numpy())[sources]
        )
        top_indices = np.lexsort((target_ids, -cosines, sources))[
            ranks < capacity[sources]
        ]
        neighbour_lists = vectors.group_into_lists(
            sources[top_indices], target_ids[top_indices], len(tile)
        )
        return pa.table(
            {
                "node": tile["node"],
                "block": tile["block"],
                "neighbours": neighbour_lists,
                "n_links": n_links.astype(np.int32),
            }
        )

    def _audit(self, graph: DataFrame, nodes: DataFrame, seed: int) -> float | None:
        """Estimate mean per-node recall from a sample, or return None if no node has any true links.

        The estimate is conservative, since the final result includes a link if either endpoint found it.
        """
        n_buckets = math.ceil(nodes.count() / self.audit_size)
        recalls = []
        for bucket in range(n_buckets):
            recalls += self._found_shares(
                graph,
                nodes,
                F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(n_buckets)) == bucket,
            )
            if len(recalls) >= self.audit_linked:
                break
        return float(np.mean(recalls)) if recalls else None

    def _found_shares(
        self, graph: DataFrame, nodes: DataFrame, is_probe: Column
    ) -> list[float]:
        """Return the recall of each probe that has true links, using a brute-force search over all `nodes`."""
        probes = nodes.filter(is_probe).join(graph.select("node", "n_links"), "node")
        probes = probes.select("node", "space", "vector", "n_links").toArrow()
        ids, spaces, probe_vectors, found_counts = (
            column.combine_chunks() for column in probes.columns
        )

        def count_true_links(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            probe_rows = vectors.to_unit_rows(probe_vectors)
            probe_spaces = pc.index_in(spaces, spaces).to_numpy()
            counts = np.zeros(len(ids), np.int64)
            chunk_size = _AUDIT_BATCH_SIZE
            for chunk in (
                batch.slice(i, chunk_size)
                for batch in batches
                for i in range(0, len(batch), chunk_size)
            ):
                unit_rows = vectors.to_unit_rows(chunk["vector"], probe_rows.shape[1])[
                    :, : probe_rows.shape[1]
                ]
                is_link = (
                    probe_rows @ unit_rows.T >= self.threshold + _ROUNDING_TOLERANCE
                )
                is_link &= (
                    probe_spaces[:, None]
                    == pc.index_in(chunk["space"], spaces).fill_null(-1).to_numpy()
                )
                counts += (
                    is_link & (ids.to_numpy()[:, None] != chunk["node"].to_numpy())
                ).sum(axis=1)
            yield pa.record_batch(
                {"probe": np.flatnonzero(counts), "links": counts[counts > 0]}
            )

        partial_counts = nodes.select("node", "space", "vector").mapInArrow(
            count_true_links, "probe BIGINT, links BIGINT"
        )
        true_counts = partial_counts.groupBy("probe").sum("links").collect()
        return [
            min(found_counts[probe].as_py() / true_count, 1)
            for probe, true_count in true_counts
        ]


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    """Return one row per `vec_id` with its `vector` and comparison `space`; both are null if it has no valid row."""
    is_valid = F.expr("""vec_id IS NOT NULL AND label IS NOT NULL
        AND forall(embedding, component -> abs(component) < double('infinity'))
        AND exists(embedding, component -> component != 0)""")
    space = F.concat_ws("/", F.size("embedding"), F.col("label").cast("string"))
    vector_struct = F.when(
        is_valid, F.struct(space.alias("space"), F.col("embedding").alias("vector"))
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"), vector_struct.alias("placed")
    )
    return (
        rows.groupBy("vec_id")
        .agg(F.max("placed").alias("placed"))
        .select("vec_id", "placed.*")
    )


def _build_nodes(rows: DataFrame) -> DataFrame:
    """Return each distinct vector with its minimum id (`node`), count (`copies`) and `block` of similar vectors."""
    grouped = rows.filter("space IS NOT NULL").groupBy("space", "vector")
    nodes = grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    sorted_nodes = (
        nodes.withColumn("code", _tree_codes_column(range(1))[0])
        .orderBy("space", "code", "node")
        .drop("code")
    )
    return sorted_nodes.withColumn(
        "block", F.shiftright(F.monotonically_increasing_id(), _BLOCK_NODES_LOG2)
    )


def _assign_components(
    graph: DataFrame, nodes: DataFrame, hold: MaterializeFn
) -> DataFrame:
    """Return each `node` with its per-vector `n_links` (including exact duplicates) and its `component_id`."""
    links = graph.selectExpr("node", "explode(slice(neighbours, 1, n_links)) AS other")
    links = hold(
        links.selectExpr(
            "least(node, other) AS a", "greatest(node, other) AS b"
        ).distinct()
    )
    directed_links = links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    linked_copies = directed_links.join(
        nodes.selectExpr("node AS other", "copies"), "other"
    ).select("node", "copies")
    link_counts = linked_copies.union(nodes.selectExpr("node", "copies - 1")).groupBy(
        "node"
    )
    link_counts = link_counts.agg(F.sum("copies").alias("n_links")).withColumn(
        "component_id", F.col("node")
    )
    return relabel(link_counts, "component_id", find_connected_components(links, hold))


def _tree_codes_column(trees: range) -> Column:
    @F.arrow_udf("ARRAY<BIGINT>")
    def tree_codes_udf(batch: pa.Array) -> pa.Array:
        return vectors.compute_tree_codes(batch, trees)

    return tree_codes_udf("vector")


def _count_links(graph: DataFrame) -> int:
    return graph.agg(F.sum("n_links")).first()[0] or 0
