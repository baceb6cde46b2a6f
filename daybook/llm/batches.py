"""Helpers for processing Arrow batches in Spark tasks. Nested lists are stored as flat arrays with offsets."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are many times larger than the input text, so Spark's batches are sliced to this size.
SLICE_BYTES = 2 << 20
# Slice size for hashing every subword or shingle, which uses about 50 bytes per byte of text.
HASHING_SLICE_BYTES = 512 << 10
_ROW_OVERHEAD_BYTES = 256

TOKEN_ID_DTYPE = np.dtype("<u4")


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split rows into consecutive slices whose total weight exceeds `target_weight` by at most one row."""
    slice_ids = lengths_to_offsets(weights)[:-1] // target_weight
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(weights)]
    return map(slice, bounds, bounds[1:])


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into consecutive slices of about `slice_bytes` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return slice_by_weight(sizes + _ROW_OVERHEAD_BYTES, slice_bytes)


def each_slice(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Iterate over a task's batches, splitting each with `slice_by_bytes`."""
    return (
        batch[row_slice]
        for batch in iter_with_memory_release(batches)
        for row_slice in slice_by_bytes(batch, slice_bytes)
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows with `slice_by_bytes` on `text`. Each batch's last slice is prepended to the next batch."""
    remainder = []
    for batch in iter_with_memory_release(batches):
        combined = pa.concat_batches([*remainder, batch])
        *full_slices, last_slice = (
            combined[row_slice]
            for row_slice in slice_by_bytes(combined["text"], slice_bytes)
        )
        yield from full_slices
        remainder = [last_slice]
    yield from remainder


def iter_with_memory_release(batches: Iterable) -> Iterator:
    """Yield a task's batches, releasing unused memory to the OS before the first and after the last.

    Workers are reused across tasks, and Arrow and NumPy have separate allocators that retain freed memory.
    Without this, a worker's memory would grow to the sum of the peaks that different operators reach in each.
    """
    _release_memory()
    yield from batches
    _release_memory()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_values(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a flat `dtype` array and row offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    flat = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from flat values and row offsets. Inverse of `flatten_values`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, so per-word computation runs only once, on `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one list of strings per text, dropping empty strings."""
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(word_lists.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    def joined(self, word_values: pa.Array) -> pa.Array:
        """Concatenate the values of each text's words, given one binary value per distinct word."""
        flat, offsets = flatten_values(word_values.take(self.codes), np.uint8)
        return to_binary_array(flat, offsets[self.offsets])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
