"""Solve x = base + W x on a weighted graph, as needed for random walks over pages and screens.

Fixed-point iteration advances one hop per iteration, so a cycle with a low exit probability takes
millions. This module uses GMRES instead (Saad and Schultz, 1986), where such a cycle costs about one
extra iteration. Nodes are hash-partitioned into blocks of bounded size; each iteration solves every
block exactly within its task (block Jacobi preconditioning) and then propagates the values along
cross-block edges. Only a few inner products per iteration are collected to the driver.
"""

import itertools
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.operators.frames import join_skewed_lookup
from daybook.session import MaterializeFn, cached, materialize, scratch_tables

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Session config: approximate number of nodes per block, each solved as a dense matrix in one task.
BLOCK_NODES_SETTING = "spark.daybook.graphBlockNodes"
DEFAULT_BLOCK_NODES = 1024

_EDGES_PER_SHARD = 1_000_000
_FIRST_RESTART = 30


def solve(nodes: DataFrame, edges: DataFrame, tolerance: float = 1e-13) -> DataFrame:
    """Compute the `value` of each row in `nodes` (node, base), given `edges` (node, neighbour, weight).

    A node's value is its base plus the weighted sum of its neighbours' values. Weights must be
    non-negative and lose mass along every cycle. Iteration stops once the residual norm is at most
    `tolerance` times the norm of the base vector.
    """
    spark = nodes.sparkSession
    num_blocks = (
        nodes.count()
        // int(spark.conf.get(BLOCK_NODES_SETTING, str(DEFAULT_BLOCK_NODES)))
        + 1
    )

    def get_block_id(node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(num_blocks))

    with scratch_tables(spark) as hold:
        edges = hold(edges.withColumn("edge_block", get_block_id("node")))
        is_intra_block = F.col("edge_block") == get_block_id("neighbour")
        # Salt the join: shard a high-degree node's edges and replicate its value to each shard.
        shard_counts = (
            edges.filter(~is_intra_block)
            .groupBy("neighbour")
            .agg(F.ceil(F.count("*") / _EDGES_PER_SHARD).alias("shards"))
        )
        cross_edges = join_skewed_lookup(
            edges.filter(~is_intra_block), shard_counts, ["neighbour"]
        )
        cross_edges = cross_edges.selectExpr(
            "node", "neighbour", "weight", "pmod(xxhash64(node, 1), shards) AS shard"
        )
        state = nodes.select(
            "node",
            get_block_id("node").alias("block"),
            F.col("base").cast("double").alias("residual"),
        )
        state = hold(
            state.join(shard_counts.toDF("node", "shards"), "node", "left").withColumn(
                "value", F.lit(0.0)
            )
        )

        residual_norm = (
            state.agg(F.sqrt(F.sum(F.col("residual") ** 2))).first()[0] or 0.0
        )
        target_norm, steps = tolerance * residual_norm, _FIRST_RESTART
        with cached(cross_edges.repartition("neighbour", "shard")) as cross_edges:
            while residual_norm > target_norm:
                state, new_norm = _run_gmres_cycle(
                    state,
                    edges.filter(is_intra_block),
                    cross_edges,
                    residual_norm,
                    target_norm,
                    steps,
                    hold,
                )
                # Restarted GMRES can stagnate but full GMRES cannot, so lengthen the cycle if progress is slow.
                residual_norm, steps = new_norm, steps * (
                    2 if new_norm > residual_norm / 2 else 1
                )
        return materialize(state.select("node", "value"))


def _run_gmres_cycle(
    state: DataFrame,
    intra_edges: DataFrame,
    cross_edges: DataFrame,
    size: float,
    target_norm: float,
    steps: int,
    hold: MaterializeFn,
) -> tuple[DataFrame, float]:
    """Run up to `steps` iterations from a residual of norm `size`. Return the new state and residual norm."""
    rows = state.withColumns(
        {
            "basis": F.array(F.col("residual") / size),
            "moves": F.array().cast("array<double>"),
        }
    )
    hessenberg = np.zeros((steps + 1, steps))
    with scratch_tables(state.sparkSession) as materialize_step:
        for step in itertools.count(1):
            with cached(_with_block_solution(rows, intra_edges)) as preconditioned:
                rows, projections, norm = _orthogonalise_inflow(
                    materialize_step(_with_inflow(preconditioned, cross_edges)), step
                )
            # (I - W) times the latest `move` equals the latest basis vector minus the inflow.
            hessenberg[: step + 1, step - 1] = -np.append(projections, norm)
            hessenberg[step - 1, step - 1] += 1
            rows = rows.withColumn(
                "basis", F.array_append("basis", F.col("inflow") / (norm or 1))
            ).drop("inflow")

            q, r = np.linalg.qr(hessenberg[: step + 1, :step], mode="complete")
            *rhs, signed_residual = size * q[0]
            if abs(signed_residual) <= target_norm or step == steps:
                updated = rows.withColumns(
                    {
                        "value": F.col("value")
                        + _linear_combination("moves", np.linalg.solve(r[:step], rhs)),
                        "residual": _linear_combination(
                            "basis", signed_residual * q[:, -1]
                        ),
                    }
                )
                return hold(updated.select(state.columns)), float(abs(signed_residual))


def _with_block_solution(rows: DataFrame, intra_edges: DataFrame) -> DataFrame:
    """Solve against the latest basis vector using only intra-block edges, and append the result to `moves`."""

    def solve_block(block: pa.Table, edges: pa.Table) -> pa.Table:
        matrix = np.eye(len(block))
        indices = tuple(
            pc.index_in(edges[node_col], block["node"]).to_numpy()
            for node_col in ("node", "neighbour")
        )
        np.subtract.at(matrix, indices, edges["weight"].to_numpy())
        return block.append_column(
            "move", [np.linalg.solve(matrix, block["newest"].to_numpy())]
        )

    blocks = rows.withColumn("newest", F.element_at("basis", -1))
    cogrouped = blocks.groupBy("block").cogroup(intra_edges.groupBy("edge_block"))
    solved = cogrouped.applyInArrow(
        solve_block, ", ".join([*map(" ".join, blocks.dtypes), "move DOUBLE"])
    )
    return solved.withColumn("moves", F.array_append("moves", F.col("move")))


def _with_inflow(rows: DataFrame, cross_edges: DataFrame) -> DataFrame:
    """Add `inflow`: the weighted sum of the latest `move` over each node's cross-block neighbours."""
    messages = rows.selectExpr(
        "node AS neighbour", "move", "explode(sequence(0, shards - 1)) AS shard"
    )
    inflow = (
        cross_edges.join(messages, ["neighbour", "shard"])
        .groupBy("node")
        .agg(F.expr("sum(weight * move) AS inflow"))
    )
    return (
        rows.join(inflow, "node", "left")
        .drop("newest", "move")
        .withColumn("inflow", F.zeroifnull("inflow"))
    )


def _orthogonalise_inflow(
    rows: DataFrame, count: int
) -> tuple[DataFrame, np.ndarray, float]:
    """Orthogonalise `inflow` against `count` basis vectors. Return the rows, projections and remaining norm.

    Gram-Schmidt loses orthogonality to rounding when the remainder is small, and only then needs a second pass.
    """
    vectors = [*(F.col("basis")[i] for i in range(count)), F.col("inflow")]
    total_projections = np.zeros(count)
    for _ in range(2):
        *projections, norm_sq = rows.agg(
            *(F.sum(vector * F.col("inflow")) for vector in vectors)
        ).first()
        rows = rows.withColumn(
            "inflow", F.col("inflow") - _linear_combination("basis", projections)
        )
        total_projections = total_projections + projections
        remaining_norm_sq = max(norm_sq - float(np.dot(projections, projections)), 0.0)
        if remaining_norm_sq >= norm_sq / 4:
            break
    return rows, total_projections, remaining_norm_sq**0.5


def _linear_combination(vectors_col: str, coeffs: np.ndarray) -> Column:
    terms = F.zip_with(
        vectors_col,
        F.lit([float(coeff) for coeff in coeffs]),
        lambda x, coeff: x * coeff,
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
