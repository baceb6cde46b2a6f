"""Word shingle sets, intersection sizes and SuperMinHash signatures for batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from daybook.llm.batches import Words, splitmix64, lengths_to_offsets, concat_ranges

_EMPTY_SLOT = np.iinfo(np.uint64).max
# State increment of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MATRIX_COLUMNS = 1024


class ShingleSets(NamedTuple):
    """Each text's distinct shingles, as sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "ShingleSets":
        """Build shingle sets, lowercasing ASCII letters and splitting on ASCII whitespace.

        A text with at least one but fewer than `shingle_words` words produces a single shingle.
        """
        words = Words.split(pc.ascii_lower(texts))
        distinct_words = words.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )

        # Zero-pad each text so that shingles do not cross text boundaries.
        word_counts = np.diff(words.offsets)
        starts = lengths_to_offsets(word_counts + shingle_words)
        padded = np.zeros(starts[-1] + shingle_words, np.uint64)
        padded[concat_ranges(starts[:-1], word_counts)] = word_hashes[words.codes]
        rolling_hashes = np.zeros(starts[-1], np.uint64)
        for word_offset in range(shingle_words):
            rolling_hashes *= _GOLDEN_GAMMA
            rolling_hashes += padded[word_offset : word_offset + starts[-1]]

        sizes = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        hashes = rolling_hashes[concat_ranges(starts[:-1], sizes)]
        offsets = lengths_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][sizes > 0]] = True
        return cls(
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The size of each set."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per set."""
        return [
            self.hashes[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def paired_overlaps(self, others: "ShingleSets") -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in `others`."""
        pairs = zip(self.each(), others.each())
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ],
            np.int64,
        )

    def overlap_matrix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute intersection sizes between different sets at indices `left` and `right` using matrix products."""
        _, shingle_ids, doc_freqs = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        rows = self.owners[is_shared]
        columns = lengths_to_offsets(doc_freqs > 1)[shingle_ids[is_shared]]
        chunks, columns = np.divmod(columns, _MATRIX_COLUMNS)
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for chunk in range(chunks.max(initial=-1) + 1):
            in_chunk = chunks == chunk
            incidence_matrix = np.zeros(
                (len(self.sizes), columns[in_chunk].max() + 1), np.float32
            )
            incidence_matrix[rows[in_chunk], columns[in_chunk]] = 1
            overlaps += (incidence_matrix[left] @ incidence_matrix[right].T).astype(
                np.int64
            )
        return overlaps

    def super_minhash(self, n_slots: int) -> np.ndarray:
        """Compute one signature per set (Ertl, "SuperMinHash", 2017).

        Each shingle seeds a Fisher-Yates shuffle of the slots and gives the slot at rank j a candidate
        value of j plus a random fraction. Stratifying the values by rank lowers the variance. A set
        stops early once every slot is filled, since later ranks cannot produce a smaller value: a large
        set needs one random draw per shingle rather than one per shingle and slot.
        """
        signatures = np.full((len(self.sizes), n_slots), _EMPTY_SLOT)
        rng_states, set_indices = self.hashes, self.owners
        permutations = row_offsets = None
        for rank in range(n_slots):
            rng_states = rng_states + _GOLDEN_GAMMA
            draws = splitmix64(rng_states)
            swap_indices = rank + ((draws >> 32) * (n_slots - rank) >> 32).view(
                np.int64
            )
            target_slots = (
                permutations[row_offsets + swap_indices] if rank else swap_indices
            )
            np.minimum.at(
                signatures.ravel(),
                set_indices * n_slots + target_slots,
                draws & 0xFFFFFFFF | rank << 32,
            )

            active = np.flatnonzero(
                (signatures.max(axis=1) == _EMPTY_SLOT)[set_indices]
            )
            if not len(active):
                break
            rng_states = rng_states[active]
            set_indices = set_indices[active]
            swap_indices = swap_indices[active]
            if rank:
                row_offsets = row_offsets[active]
            else:
                # Only small sets are still active, so only their shingles need a stored permutation.
                permutations = np.tile(
                    np.arange(n_slots, dtype=np.min_scalar_type(n_slots)), len(active)
                )
                row_offsets = np.arange(len(active)) * n_slots
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        return signatures


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature, seeding by band index so that keys differ between bands."""
    banded = signatures.reshape(
        len(signatures), n_bands, signatures.shape[1] // n_bands
    )
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for slot in range(banded.shape[2]):
        keys = splitmix64(keys + banded[:, :, slot])
    return keys.view(np.int64)
