"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Only connected components are needed, so a bucket's candidate pairs are never materialized:

1. Deduplicate documents with identical shingle sets.
2. Verify each bucket member against the member with the lowest id. This resolves nearly every component.
3. In buckets that still span several components, prune members with too few shingles occurring in other
   components. This filter is exact, and eliminates the large buckets caused by a shared passage.
4. Split the remaining members into blocks of bounded size and compare them exhaustively within tasks, which
   return only the edges that merge components. Pairs within a bucket's largest component are skipped.

The resulting components are identical to those from verifying every pair in every bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    HASHING_SLICE_BYTES,
    iter_with_memory_release,
    slice_by_weight,
    text_slices,
)
from daybook.llm.columns import text_or_empty
from daybook.llm.shingles import ShingleSets, compute_band_keys
from daybook.llm.union_find import find_connected_components, relabel, find_roots
from daybook.operators.frames import join_skewed_lookup
from daybook.session import (
    CoalesceFn,
    MaterializeFn,
    make_coalescer,
    limit_batch_bytes,
    materialize,
    scratch_tables,
)

# Fixed weight added to each document's shingle count, so the number of documents per block is also bounded.
_DOCUMENT_WEIGHT = 256
_WEIGHT_PER_TASK = 4_000_000
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class NearDuplicates:
    """Clusters documents whose shingle sets have a Jaccard similarity of at least `threshold_percent`.

    With the default bands, LSH misses a pair with exactly 80 percent similarity about 3 times in a million.
    `block_weight` bounds per-task memory and does not affect the result.
    """

    shingle_words: int = 5
    threshold_percent: int = 80
    bands: int = 32
    band_slots: int = 5
    block_weight: int = 400_000

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `documents` (doc_id, text).

        `component_id` is the lowest id in the connected component, and that document is kept. Rows with
        a null id, a null text or no words match nothing and are kept. Rows that share an id form one node,
        which can match through any of their texts, and get the same component.
        Other columns are ignored, and empty input gives empty output.
        """
        limit_batch_bytes(documents.sparkSession)
        documents = documents.select(
            F.col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        with scratch_tables(documents.sparkSession) as write_scratch:
            sketches = write_scratch(self._sketches(documents))
            total_weight = (
                sketches.agg(F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)).first()[0]
                or 0
            )
            coalesce = make_coalescer(
                documents.sparkSession, total_weight / _WEIGHT_PER_TASK
            )

            def checkpoint(rows: DataFrame) -> DataFrame:
                return write_scratch(coalesce(rows))

            distinct_sketches, duplicate_edges = _deduplicate_sketches(
                sketches, checkpoint
            )
            members = distinct_sketches.selectExpr(
                "first_id AS doc_id", "n_shingles", "explode(buckets) AS bucket"
            )
            buckets = members.groupBy("bucket").agg(
                F.min("doc_id").alias("first_id"), F.count("*").alias("size")
            )
            members = checkpoint(
                join_skewed_lookup(members, buckets.filter("size > 1"), ["bucket"])
            )
            texts = checkpoint(
                documents.join(
                    _select_distinct_ids(members), "doc_id", "left_semi"
                ).distinct()
            )

            other_members = members.filter("doc_id != first_id")
            star_edges = self._verified(
                other_members.selectExpr("first_id AS a", "doc_id AS b").distinct(),
                texts,
                coalesce,
            )
            labels = find_connected_components(
                duplicate_edges.union(star_edges), checkpoint
            )
            unresolved_members = self._unsettled(
                other_members.filter("size > 2"), labels, texts, checkpoint, coalesce
            )
            if not unresolved_members.isEmpty():
                edges = labels.toDF("a", "b").union(
                    self._links_between_groups(unresolved_members, texts)
                )
                labels = find_connected_components(edges, checkpoint)

            result = sketches.selectExpr(
                "doc_id", "n_shingles", "doc_id AS component_id"
            )
            result = relabel(result, "component_id", labels).selectExpr(
                "*", "doc_id <=> component_id AS kept"
            )
            return materialize(coalesce(result))

    def keep_one_of_each(self, documents: DataFrame) -> DataFrame:
        """Drop near-duplicates, returning the rows that `groups` marks as kept with all their columns."""
        return documents.join(
            _select_distinct_ids(self.groups(documents).filter("NOT kept")),
            "doc_id",
            "left_anti",
        )

    def _is_linked(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        return (overlaps > 0) & (
            100 * overlaps >= self.threshold_percent * (summed_sizes - overlaps)
        )

    def _sketches(self, documents: DataFrame) -> DataFrame:
        def compute_sketches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_slices(batches, HASHING_SLICE_BYTES):
                shingle_sets = ShingleSets.of(chunk["text"], self.shingle_words)
                band_keys = compute_band_keys(
                    shingle_sets.super_minhash(self.bands * self.band_slots), self.bands
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_shingles": shingle_sets.sizes,
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, shingle_sets.each()),
                            pa.binary(),
                        ),
                        "buckets": pa.ListArray.from_arrays(
                            np.arange(len(chunk) + 1) * self.bands, band_keys.ravel()
                        ),
                    }
                )

        return documents.mapInArrow(
            compute_sketches,
            "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>",
        )

    def _verified(
        self, pairs: DataFrame, texts: DataFrame, coalesce: CoalesceFn
    ) -> DataFrame:
        """Return the pairs (a, b) whose exact Jaccard similarity meets the threshold."""

        def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in iter_with_memory_release(batches):
                sizes = pc.add(
                    pc.binary_length(batch["a_text"]), pc.binary_length(batch["b_text"])
                )
                for chunk in (
                    batch[rows]
                    for rows in slice_by_weight(sizes.to_numpy(), HASHING_SLICE_BYTES)
                ):
                    a, b = (
                        ShingleSets.of(chunk[text_col], self.shingle_words)
                        for text_col in ("a_text", "b_text")
                    )
                    yield chunk.select(["a", "b"]).filter(
                        self._is_linked(a.paired_overlaps(b), a.sizes + b.sizes)
                    )

        text_pairs = pairs.join(texts.toDF("a", "a_text"), "a").join(
            texts.toDF("b", "b_text"), "b"
        )
        return coalesce(text_pairs).mapInArrow(verify_pairs, "a BIGINT, b BIGINT")

    def _unsettled(
        self,
        members: DataFrame,
        labels: DataFrame,
        texts: DataFrame,
        hold: MaterializeFn,
        coalesce: CoalesceFn,
    ) -> DataFrame:
        """Return the members, with their component `label`, that could still match another component in their bucket."""

        def compute_shingles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in text_slices(batches, HASHING_SLICE_BYTES):
                shingle_sets = ShingleSets.of(chunk["text"], self.shingle_words)
                shingles = pa.ListArray.from_arrays(
                    shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "label": chunk["label"],
                        "shingles": shingles,
                    }
                )

        members = relabel(
            members.selectExpr("bucket", "doc_id", "n_shingles", "doc_id AS label"),
            "label",
            labels,
        )
        members = hold(
            join_skewed_lookup(
                members, _find_multi_group_keys(members, "bucket"), ["bucket"]
            )
        )
        if members.isEmpty():
            return members
        shingles = (
            coalesce(texts.join(members.select("doc_id", "label").distinct(), "doc_id"))
            .mapInArrow(
                compute_shingles, "doc_id BIGINT, label BIGINT, shingles ARRAY<BIGINT>"
            )
            .selectExpr(
                "doc_id",
                "label",
                "size(shingles) AS size",
                "explode(shingles) AS shingle",
            )
        )
        shared_shingles = join_skewed_lookup(
            shingles, _find_multi_group_keys(shingles, "shingle"), ["shingle"]
        )
        candidates = (
            shared_shingles.groupBy("doc_id", "size")
            .count()
            .filter(f"100 * count >= {self.threshold_percent}L * size")
        )
        return hold(members.join(candidates, "doc_id", "left_semi"))

    def _links_between_groups(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return enough edges (a, b) between labels to merge all components with a similar pair in the same bucket."""

        def compare_blocks(tile: pa.Table) -> pa.Table:
            shingle_sets = ShingleSets.of(
                tile["text"].combine_chunks(), self.shingle_words
            )
            left = np.flatnonzero(pc.equal(tile["block"], tile["left_block"]))
            right = np.flatnonzero(pc.equal(tile["block"], tile["right_block"]))
            is_similar = self._is_linked(
                shingle_sets.overlap_matrix(left, right),
                shingle_sets.sizes[left, None] + shingle_sets.sizes[right],
            )
            labels, label_indices = np.unique(tile["label"], return_inverse=True)
            rows, columns = np.nonzero(is_similar)
            return pa.table(
                {
                    "a": labels,
                    "b": labels[
                        find_roots(
                            len(labels),
                            label_indices[left[rows]],
                            label_indices[right[columns]],
                        )
                    ],
                }
            )

        tiles = self._tiles(members).join(texts, "doc_id")
        return tiles.groupBy("bucket", "left_block", "right_block").applyInArrow(
            compare_blocks, "a BIGINT, b BIGINT"
        )

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Hash-partition each bucket into blocks and replicate each member to every block pair (tile) that needs it.

        The last blocks are reserved for the bucket's largest component by weight and are never paired together.
        Buckets with identical members are deduplicated.
        """
        components = members.groupBy("bucket", "label").agg(
            F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
            F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
        )
        buckets = components.groupBy("bucket").agg(
            F.max(F.struct("weight", "label")).alias("heaviest"),
            F.sum("weight").alias("weight"),
            F.bit_xor("roster").alias("roster"),
        )
        layout = F.struct(
            "bucket",
            F.col("heaviest.label").alias("heaviest"),
            F.ceil(
                (F.col("weight") - F.col("heaviest.weight")) / self.block_weight
            ).alias("light_blocks"),
            F.ceil(F.col("heaviest.weight") / self.block_weight).alias("heavy_blocks"),
        )
        layouts = (
            buckets.filter("weight > heaviest.weight")
            .groupBy("roster")
            .agg(F.min(layout).alias("layout"))
        )
        block_assignments = join_skewed_lookup(
            members, layouts.select("layout.*"), ["bucket"]
        ).selectExpr(
            "bucket",
            "doc_id",
            "label",
            """CASE WHEN label = heaviest THEN light_blocks + pmod(xxhash64(doc_id), heavy_blocks)
                    ELSE pmod(xxhash64(doc_id), light_blocks) END AS block""",
            "explode(sequence(0, light_blocks + IF(label = heaviest, 0, heavy_blocks) - 1)) AS partner",
        )
        block_pair_exprs = (
            "least(block, partner) AS left_block",
            "greatest(block, partner) AS right_block",
        )
        return block_assignments.selectExpr(
            "bucket", *block_pair_exprs, "block", "doc_id", "label"
        )


def _deduplicate_sketches(
    sketches: DataFrame, hold: MaterializeFn
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sketches with their `first_id`, and the edges (a, b) from each `first_id` to its duplicates."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    grouped = valid_sketches.groupBy("digest", "n_shingles", "buckets")
    distinct_sketches = hold(
        grouped.agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    duplicates = join_skewed_lookup(
        valid_sketches,
        distinct_sketches.filter("copies > 1").select("digest", "first_id"),
        ["digest"],
    )
    return distinct_sketches, duplicates.selectExpr("first_id AS a", "doc_id AS b")


def _select_distinct_ids(rows: DataFrame) -> DataFrame:
    """Return distinct ids for filtering documents, broadcast when small enough to avoid shuffling the texts."""
    ids = rows.select("doc_id").distinct()
    return F.broadcast(ids) if ids.count() <= _MAX_BROADCAST_IDS else ids


def _find_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg((F.min("label") != F.max("label")).alias("several"))
        .filter("several")
        .select(key)
    )
