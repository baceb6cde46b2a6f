"""Double-precision array operations for nearest-neighbour search on one batch or tile of vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from daybook.llm.batches import lengths_to_offsets

_CODE_BITS = 63
_COMPONENTS_PER_BATCH = 1 << 18


def to_unit_rows(vectors: pa.ListArray, min_width: int = 1) -> np.ndarray:
    """Convert finite, non-zero vectors to a matrix of L2-normalised rows, zero-padded to at least `min_width`."""
    lengths = vectors.value_lengths().to_numpy()
    rows = np.zeros((len(vectors), lengths.max(initial=min_width)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compute_tree_codes(vectors: pa.ListArray, trees: range) -> pa.ListArray:
    """Encode each vector's path through each random-hyperplane tree. Sorting by code gives the tree's leaf order."""
    rows = to_unit_rows(vectors)
    planes = (
        np.random.default_rng(tree).standard_normal((rows.shape[1], _CODE_BITS))
        for tree in trees
    )
    codes = np.stack(
        [(rows @ plane > 0) @ (1 << np.arange(_CODE_BITS)) for plane in planes], axis=1
    )
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * len(trees), codes.ravel()
    )


def find_windowed_neighbours(
    rows: np.ndarray, run_ids: np.ndarray, radius: int, top_k: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs for each row's `top_k` matches and any meeting `threshold`, among nearby rows in its run."""
    for start in range(0, len(rows), radius):
        queries = np.arange(start, min(start + radius, len(rows)))
        candidates = np.arange(
            max(start - radius, 0), min(start + 2 * radius, len(rows))
        )
        comparable = (run_ids[queries, None] == run_ids[candidates]) & (
            queries[:, None] != candidates
        )
        cosines = np.where(comparable, rows[queries] @ rows[candidates].T, -np.inf)
        kth_index = max(len(candidates) - top_k, 0)
        cutoffs = np.minimum(
            np.partition(cosines, kth_index, axis=1)[:, kth_index], threshold
        )
        query_indexes, candidate_indexes = np.nonzero(
            comparable & (cosines >= cutoffs[:, None])
        )
        yield queries[query_indexes], candidates[candidate_indexes]


def paired_cosines(rows: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the cosine similarity of each pair of unit rows indexed by `a` and `b`."""
    cosines = np.empty(len(a))
    batch_size = max(_COMPONENTS_PER_BATCH // rows.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum("ij,ij->i", rows[a[batch]], rows[b[batch]])
    return cosines


def group_into_lists(
    list_indexes: np.ndarray, values: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group `values` into `num_lists` lists. The values must already be sorted by list index."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(list_indexes, minlength=num_lists)), values
    )
