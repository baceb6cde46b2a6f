"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each task tokenises its documents and packs them in blocks of a fixed number of sequences. Blocks are
large enough to need almost no padding, so no tokens are shuffled and a failed task can simply be retried.
"""

import heapq
import itertools
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    flatten_values,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from daybook.llm.columns import text_or_empty
from daybook.llm.tokenizing import TextEncoder
from daybook.session import limit_batch_bytes

_PIECE_SCHEMA = "doc_id BIGINT, start BIGINT, length BIGINT, token_ids BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
    block_sequences: int = 1024,
) -> DataFrame:
    """Tokenise `documents` (doc_id, text), split them into pieces and assign the pieces to sequences.

    Returns one row per piece: `doc_id`, `start` in its document, `length`, the packed `token_ids`,
    `doc_tokens`, `sequence_id` (unique, but not consecutive) and `offset` in that sequence. Every
    document ends with `end_id`, and every token belongs to exactly one piece. Documents are split at
    multiples of `capacity`, and otherwise only where they overflow a sequence. For `by_word`, see
    `TextEncoder`.

    A null or empty text encodes to just `end_id`. Each row is a separate document, even if it is a
    duplicate or has a null id. Other columns are ignored; empty input gives empty output.
    """
    # Workers reuse broadcast values across tasks, so the cache of encoded words persists too.
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, [] if by_word else None)
    )
    end_token = pa.scalar(np.array(end_id, TOKEN_ID_DTYPE).tobytes(), pa.large_binary())

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(*tokenizer_broadcast.value)
        for chunk in text_slices(batches):
            ids = pc.binary_join_element_wise(
                encoder.encode(chunk["text"]), end_token, pa.scalar(b"", end_token.type)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "token_ids": ids})

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for block in _iter_blocks(
            tokenise_batches(batches),
            block_sequences * capacity * TOKEN_ID_DTYPE.itemsize,
        ):
            pieces = _pack_block(block, capacity, next_sequence_id)
            next_sequence_id = pc.max(pieces["sequence_id"]).as_py() + 1
            yield pieces

    limit_batch_bytes(documents.sparkSession)
    return documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `piece_offsets` and the packed `token_ids`.

    The ids are padded to `capacity`, unless their count is a power of two.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padded_ids = F.rpad(
        ids,
        (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    offsets = F.col("pieces.offset").alias("piece_offsets")
    return sequences.select(
        "sequence_id", "n_tokens", offsets, padded_ids.alias("token_ids")
    )


def pack_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack documents by length. Return the piece bounds in the concatenated documents and each piece's window.

    Differencing starts with the fewest windows that could hold the tokens. If any window exceeds
    capacity, the overflow is split into a separate piece and packing is retried with one more window.
    Without small pieces, documents of just over half a window would need a window each.
    """
    offsets = lengths_to_offsets(lengths)
    n_pieces = -(-lengths // capacity)
    bounds = np.append(
        np.repeat(offsets[:-1], n_pieces)
        + concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity,
        offsets[-1],
    )
    for n_windows in itertools.count(-(-int((lengths % capacity).sum()) // capacity)):
        sizes = np.diff(bounds)
        partial_indices = np.flatnonzero(sizes < capacity)
        windows = n_windows + np.arange(len(sizes))
        windows[partial_indices] = partition_by_differencing(
            sizes[partial_indices].tolist(), n_windows
        )
        overflow = np.bincount(windows, sizes).astype(np.int64) - capacity
        if overflow.max() <= 0:
            return bounds, np.unique(windows, return_inverse=True)[1]
        bounds = np.union1d(bounds, _find_overflow_splits(bounds, windows, capacity))


def partition_by_differencing(sizes: list[int], n_windows: int) -> np.ndarray:
    """Partition items into `n_windows` windows of nearly equal load and return each item's window index.

    Every item starts as its own partial partition. The two with the largest load difference are merged,
    pairing the heaviest window of one with the lightest of the other, until one is left. Each partial
    partition is a heap of its non-empty windows, so the cost of a merge scales with the smaller side.
    """
    partitions = [(-size, item, [(size, [item])]) for item, size in enumerate(sizes)]
    max_loads = list(sizes)
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, larger), (_, other_id, smaller) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort()
        for i in reversed(range(len(larger) + len(smaller) - n_windows)):
            load, items = heapq.heappop(larger)
            items += smaller[i][1]
            smaller[i] = load + smaller[i][0], items
        max_loads[partition_id] = max(
            max_loads[partition_id], max_loads[other_id], max(smaller)[0]
        )
        for window in smaller:
            heapq.heappush(larger, window)
        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(
            partitions, (min_load - max_loads[partition_id], partition_id, larger)
        )

    windows = np.empty(len(sizes), np.int64)
    for window, (_, items) in enumerate(partitions[0][2] if partitions else []):
        windows[items] = window
    return windows


def _offsets_in_windows(sizes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return each piece's start offset within its window, placing the longest pieces first."""
    order = np.lexsort((-sizes, windows))
    window_starts = lengths_to_offsets(np.bincount(windows, sizes))
    offsets = np.empty_like(sizes)
    offsets[order] = (
        lengths_to_offsets(sizes[order])[:-1] - window_starts[windows[order]]
    )
    return offsets


def _find_overflow_splits(
    bounds: np.ndarray, windows: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the split points at which pieces cross their window's capacity."""
    sizes = np.diff(bounds)
    remaining_capacity = capacity - _offsets_in_windows(sizes, windows)
    return (bounds[:-1] + remaining_capacity)[
        (remaining_capacity > 0) & (remaining_capacity < sizes)
    ]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_block(
    block: pa.RecordBatch, capacity: int, first_sequence_id: int
) -> pa.RecordBatch:
    ids, offsets = flatten_values(block["token_ids"], TOKEN_ID_DTYPE)
    lengths = np.diff(offsets)
    bounds, windows = pack_windows(lengths, capacity)
    doc_indices = np.searchsorted(offsets, bounds[:-1], side="right") - 1
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_indices),
            "start": bounds[:-1] - offsets[doc_indices],
            "length": np.diff(bounds),
            "token_ids": to_binary_array(ids, bounds).cast(pa.binary()),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": first_sequence_id + windows,
            "offset": _offsets_in_windows(np.diff(bounds), windows),
        }
    )
