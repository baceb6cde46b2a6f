import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm import near_duplicates, queries
from daybook.llm.batches import splitmix64
from daybook.llm.near_duplicates import NearDuplicates
from daybook.llm.shingles import ShingleSets
from daybook.llm.union_find import find_connected_components
from daybook.session import scratch_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    brute_force_components,
    read_sample_rows,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_rows


def brute_force(texts, shingle_size):
    def extract_shingles(text):
        tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets = {
        doc_id: set(map(hash, extract_shingles(text))) for doc_id, text in texts.items()
    }
    edges = (
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2)
        if set_a and 9 * len(set_a & set_b) >= 4 * (len(set_a) + len(set_b))
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in brute_force_components(texts, edges).items()
    }


def test_signatures_match_reference_without_early_stopping():
    rng, num_slots = random.Random(0), 16
    shingle_sets = ShingleSets.of(
        pa.array(
            [" ".join(random_words(rng, count)) for count in (1, 2, 5, 0, 30, 200)]
        ),
        1,
    )
    for hashes, signature in zip(
        shingle_sets.each(), shingle_sets.super_minhash(num_slots)
    ):
        expected = [2**64 - 1] * num_slots
        for seed in hashes:
            permutation = list(range(num_slots))
            draws = splitmix64(
                seed + np.arange(1, num_slots + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
            )
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + ((draw >> 32) * (num_slots - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
                )
        assert signature.tolist() == expected


def test_signatures_estimate_similarity_with_less_variance_than_independent_hashes():
    rng = random.Random(1)
    word_lists = [random_words(rng, 40) for _ in range(400)]
    a, b = (
        ShingleSets.of(
            pa.array([" ".join(words[start : start + 30]) for words in word_lists]), 1
        )
        for start in (0, 10)
    )
    estimates = (a.super_minhash(160) == b.super_minhash(160)).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.01)
        and estimates.var() < 0.65 * 0.25 / 160
    )


def test_skewed_buckets_chains_and_threshold_boundary_match_brute_force(spark):
    rng = random.Random(2)
    base = random_words(rng, 70)
    shared_prefix = random_words(rng, 80)
    chain_words = random_words(rng, 400)
    boundary_words = random_words(rng, 104)
    texts = [
        base[:i] + random_words(rng, 1) + base[i + 1 :]
        for i in rng.choices(range(6, 64), k=45)
    ]
    texts += [
        shared_prefix + random_words(rng, rng.randrange(8, 60)) for _ in range(80)
    ]
    texts += [chain_words[i : i + 100] for i in range(0, 300, 10)]
    texts += [
        boundary_words,
        boundary_words[:84],
        boundary_words[21:],
        *[base[:3]] * 60,
        long_doc := random_words(rng, 60_000),
        long_doc[5_000:],
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS * 2]
    rng.shuffle(texts)

    input_df = with_conflicting_columns(
        make_documents(spark, texts), "label", "bucket", "a", "kept", "n_shingles"
    )
    result_df = NearDuplicates(block_weight=4_000).groups(input_df)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force(dict(enumerate(texts)), 5)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    input_df = make_documents(
        spark, ["x", "x", "y", "Y", "x", "z"], [2, 2, 2, 1, None, -7]
    )
    assert collect_rows(
        NearDuplicates().groups(input_df), "doc_id", "component_id", "kept"
    ) == [
        (-7, -7, True),
        (1, 1, True),
        *[(2, 1, False)] * 3,
        (None, None, True),
    ]
    assert NearDuplicates().groups(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("most_ids", "join"), [(2, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_broadcasts_ids_only_within_limit(
    spark, setting, monkeypatch, capsys, most_ids, join
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(near_duplicates, "_MAX_BROADCAST_IDS", most_ids)
    deduplicated_df = NearDuplicates().keep_one_of_each(
        make_documents(spark, ["x", "X", "y"])
    )
    deduplicated_df.explain()
    assert join in capsys.readouterr().out and collect_rows(deduplicated_df) == [
        (0, "x"),
        (2, "y"),
    ]


def test_union_find_merges_components_across_blocks(spark):
    ids = random.Random(3).sample(range(-(2**61), 2**61), 600)
    edges = [*itertools.pairwise(ids[:400]), *((ids[400], leaf) for leaf in ids[400:])]
    with scratch_tables(spark) as materialize:
        edges_df = spark.createDataFrame(
            pa.table(list(map(list, zip(*edges))), ["a", "b"])
        )
        assert collect_by_id(
            find_connected_components(edges_df, materialize, links_per_block=100),
            "label",
        ) == brute_force_components(ids, edges)


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    result_df = queries.near_duplicate_documents(spark, data_dir)
    assert collect_by_id(
        result_df, "n_shingles", "component_id", "kept"
    ) == brute_force(texts, 4)
