import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.neighbour_descent import NeighbourDescent
from tests.llm.support import (
    collect_by_id,
    brute_force_components,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def embeddings(spark, rows):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(
        spark.createDataFrame(table), "node", "space", "vector", "n_links"
    )


def brute_force(rows):
    valid_rows = [row for row in rows if row[1] is not None and row[2] is not None]
    ids, vectors, labels = map(np.array, zip(*valid_rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = brute_force_components(
        (row[0] for row in rows), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    return {
        vec_id: (degrees.get(vec_id, 0), component_id, vec_id == component_id)
        for vec_id, component_id in components.items()
    }


def test_dense_cluster_duplicates_pairs_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(600, 32))
    chain = np.pad(
        [[math.cos(angle), math.sin(angle)] for angle in np.arange(12) * 0.3],
        ((0, 0), (0, 30)),
    )
    cluster = base_vectors[0] + 0.1 * rng.normal(size=(400, 32))
    near_duplicates = base_vectors[1:60] + 0.2 * rng.normal(size=(59, 32))
    vectors = np.concatenate(
        [
            base_vectors,
            cluster,
            near_duplicates,
            chain,
            np.repeat(base_vectors[1:2], 300, axis=0),
        ]
    ).tolist()
    labels = (rng.random(len(vectors)) < 0.1).astype(int).tolist()
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, labels))

    result_df = NeighbourDescent(reach=32).groups(embeddings(spark, rows))
    assert collect_by_id(result_df, "n_links", "component_id", "kept") == brute_force(
        rows
    )
    assert result_df.first().audited_recall == 1


def test_failed_audit_adds_trees_until_min_recall_is_reached(spark, monkeypatch):
    rng = np.random.default_rng(1)
    audited_recalls = []
    original_audit = NeighbourDescent._audit
    base_vectors = rng.normal(size=(200, 32))
    vectors = np.concatenate(
        [base_vectors, base_vectors + 0.3 * rng.normal(size=base_vectors.shape)]
    ).tolist()
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    monkeypatch.setattr(
        NeighbourDescent,
        "_audit",
        lambda *args: audited_recalls.append(original_audit(*args))
        or audited_recalls[-1],
    )

    actual = collect_by_id(
        NeighbourDescent(trees=1, reach=4, min_recall=0.7, tolerance=0.2).groups(
            embeddings(spark, rows)
        ),
        "n_links",
    )
    expected = brute_force(rows)
    recall = sum(actual.values()) / sum(degree for degree, _, _ in expected.values())
    assert (
        audited_recalls[0]
        < 0.7
        <= audited_recalls[-1]
        <= recall
        < audited_recalls[-1] + 0.05
    )
    assert all(actual[vec_id] <= degree for vec_id, (degree, _, _) in expected.items())


def test_audit_sample_grows_to_detect_rare_pair_missed_by_initial_trees(
    spark, monkeypatch
):
    vectors = np.random.default_rng(2).normal(size=(200, 32))
    pair = [3, 4]
    original_seeds = NeighbourDescent._seeds
    vectors[pair[1]] = vectors[pair[0]] + 0.01
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]

    def exclude_pair_from_initial_seeds(self, nodes, trees):
        excluded_ids = F.lit(pair if trees.start == 0 else []).cast("array<bigint>")
        return original_seeds(self, nodes, trees).withColumn(
            "neighbours", F.array_except("neighbours", excluded_ids)
        )

    monkeypatch.setattr(NeighbourDescent, "_seeds", exclude_pair_from_initial_seeds)
    result_df = NeighbourDescent(audit_size=50).groups(embeddings(spark, rows))
    assert collect_by_id(result_df, "n_links", "component_id", "kept") == brute_force(
        rows
    )
    assert result_df.first().audited_recall == 1


def test_audited_recall_is_null_without_edges(spark):
    result_df = NeighbourDescent().groups(
        embeddings(spark, [(0, [1.0, 0.0], 0), (1, [0.0, 1.0], 0)])
    )
    assert collect_by_id(result_df, "n_links", "audited_recall") == {
        0: (0, None),
        1: (0, None),
    }
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_invalid_and_mismatched_vectors_have_no_edges(spark):
    def make_unit_vector(cosine):
        return [cosine, math.copysign(math.sqrt(1 - cosine**2), cosine - 0.93)]

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        (0, [1.0, 0.0], 1),
        (0, [1.0, 0.0], 1),
        (1, [1e300, 0.0], 1),
        (2, [1e-300, 0.0], 1),
        (3, make_unit_vector(0.930000001), 1),
    ]
    singletons = [
        (make_unit_vector(0.929999999), 1),
        ([1.0, 0.0], 2),
        ([1.0, 0.0, 0.0], 1),
        *[([1.0, 0.0], None)] * 2,
    ]
    singletons += [(vector, 1) for vector in invalid_vectors]
    rows += [
        (None, [1.0, 0.0], 1),
        *((vec_id, *singleton) for vec_id, singleton in enumerate(singletons, start=4)),
    ]
    assert collect_by_id(
        NeighbourDescent().groups(embeddings(spark, rows)), "n_links", "component_id"
    ) == {
        **dict.fromkeys(range(4), (3, 0)),
        **{vec_id: (0, vec_id) for vec_id, _, _ in rows[5:]},
    }
    assert NeighbourDescent().groups(embeddings(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_sample_rows(data_dir, "embeddings")
    ]
    result_df = queries.near_duplicate_embeddings(spark, data_dir)
    assert collect_by_id(result_df, "n_links", "component_id", "kept") == brute_force(
        rows
    )
