"""Byte-level BPE encoding and decoding in a single stage, without a shuffle.

Each task pre-tokenizes its texts with a regex and encodes the distinct pieces in bulk: pieces of similar
length form the rows of a padded matrix, and each step merges the leftmost lowest-rank pair in every row.
Token ids are stored as packed little-endian unsigned 32-bit integers, ready to be memory-mapped.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from daybook.llm.batches import (
    TOKEN_ID_DTYPE,
    Words,
    to_binary_array,
    each_slice,
    flatten_values,
    splitmix64,
    lengths_to_offsets,
)
from daybook.llm.columns import text_or_empty, with_struct_fields

# Pre-tokenization pattern for GPT-2 style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches a character that is unassigned in Arrow's Unicode tables.
_UNASSIGNED_CHAR_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}\p{Co}]"

MATRIX_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_MERGE = np.iinfo(np.int32).max


class PreTokenizer:
    """Splits texts into the matches of a regex.

    The `regex` module is faster, but its Unicode tables are newer than those of the tokenizer libraries,
    which treat recently added letters as symbols. The few texts containing such characters fall back to
    the `tokenizers` engine, so that their token ids match the ones a model sees downstream.
    """

    def __init__(self, pattern: str):
        self._fast = regex.compile(pattern)
        self._conservative = pre_tokenizers.Split(
            Regex(pattern), "removed", invert=True
        )

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Return one list of matches per text."""
        needs_fallback = pc.match_substring_regex(
            texts, _UNASSIGNED_CHAR_PATTERN
        ).to_pylist()
        return pa.array(
            list(map(self._matches, texts.to_pylist(), needs_fallback)),
            pa.list_(pa.string()),
        )

    def _matches(self, text: str, needs_fallback: bool) -> list[str]:
        if needs_fallback:
            return [piece for piece, _ in self._conservative.pre_tokenize_str(text)]
        return self._fast.findall(text)


class MergeTable:
    """An open-addressing hash table mapping a pair of adjacent token ids to the merged id, which is also its rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = [
            (ranks[token[:split_pos]], ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._mask = (2 << len(merges).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._merged = np.full(self._mask + 1, _NO_MERGE, np.int32)
        keys, slots = self._hash(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._merged[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged id of each (left, right) pair. Both arrays must have the same shape."""
        keys, slots = self._hash(left.ravel(), right.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._merged[slots].reshape(left.shape)

    def _hash(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, splitmix64(keys.view(np.uint64)).view(np.int64) & self._mask


class ByteBpe:
    """A byte-level BPE tokenizer in which a token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self._splitter = PreTokenizer(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeTable(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)],
            pa.large_binary(),
        )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Tokenize the full `text` and add or replace the `token_ids` and `n_tokens` columns.

        Null and empty texts produce no ids. Special tokens are encoded as ordinary text. Rows are encoded
        independently, so duplicates are preserved and empty input produces empty output.
        """

        @F.arrow_udf("token_ids BINARY, n_tokens BIGINT")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in each_slice(batches):
                ids = self._encode_texts(texts)
                token_counts = pc.divide(pc.binary_length(ids), TOKEN_ID_DTYPE.itemsize)
                yield pa.StructArray.from_arrays(
                    [ids, token_counts], ["token_ids", "n_tokens"]
                )

        return with_struct_fields(documents, encode_batches(text_or_empty()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `token_ids` to bytes, adding or replacing `decoded`. Null decodes to empty bytes; unknown ids raise."""
        tokens = self._tokens

        @F.arrow_udf("BINARY")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for token_ids in each_slice(batches):
                yield Words(tokens, *flatten_values(token_ids, TOKEN_ID_DTYPE)).joined(
                    tokens
                )

        return df.withColumn("decoded", decode_batches("token_ids"))

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        pieces = Words.from_lists(self._splitter.pieces(texts))
        return pieces.joined(
            self._encode_pieces(pieces.distinct.cast(pa.large_binary()))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids. Ids are written at the piece's byte offset and compacted at the end."""
        data, offsets = flatten_values(pieces, np.uint8)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        merged = np.full(len(ids), _NO_MERGE, np.int32)

        whole_piece_ids = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_MERGE).to_numpy()
        )
        merged[starts] = whole_piece_ids
        buckets = np.where(
            whole_piece_ids == _NO_MERGE, np.searchsorted(MATRIX_WIDTHS, lengths), -1
        )
        for bucket, width in enumerate(MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            is_byte = np.arange(width) < lengths[rows, None]
            byte_positions = (starts[rows, None] + np.arange(width))[is_byte]
            matrix = np.full(is_byte.shape, _NO_MERGE, np.int32)
            matrix[is_byte] = ids[byte_positions]
            merged[byte_positions] = self._merge_rows(matrix)[is_byte]
        for row in np.flatnonzero(buckets == len(MATRIX_WIDTHS)):
            piece_slice = slice(offsets[row], offsets[row + 1])
            merged[piece_slice] = self._merge_long_piece(ids[piece_slice])

        is_token = merged != _NO_MERGE
        return to_binary_array(
            merged[is_token].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(is_token)[offsets],
        )

    def _merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply merges until none remain. Each step shrinks the matrix by one column and drops finished rows."""
        result = np.full_like(matrix, _NO_MERGE)
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_MERGE)
        ranks = self._pairs.ranks(ids[:, :-1], ids[:, 1:])
        source_rows = np.arange(len(ids))
        while len(ids):
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(ids)), pos]
            can_merge = min_ranks != _NO_MERGE
            result[source_rows[~can_merge], : ids.shape[1] - 2] = ids[~can_merge, 1:-1]
            ids, ranks, source_rows, pos, min_ranks = (
                values[can_merge]
                for values in (ids, ranks, source_rows, pos, min_ranks)
            )

            rows = np.arange(len(ids))
            shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ids[rows, pos] = min_ranks
            ranks[rows, pos - 1] = self._pairs.ranks(ids[rows, pos - 1], min_ranks)
            ranks[rows, pos] = self._pairs.ranks(min_ranks, ids[rows, pos + 1])
        return result

    def _merge_long_piece(self, piece: np.ndarray) -> list[int]:
        """Merge in the same order as `_merge_rows`, using a heap because a matrix row's cost is quadratic in its width."""
        ids = [_NO_MERGE, *piece.tolist(), _NO_MERGE]
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))
        rank_cache: dict[tuple[int, int], int] = {}

        def get_rank(pos: int) -> int:
            pair = ids[pos], ids[next_pos[pos]]
            if pair not in rank_cache:
                rank_cache[pair] = self._pairs.ranks(*np.array(pair)[:, None]).item()
            return rank_cache[pair]

        heap = [(get_rank(pos), pos) for pos in range(1, len(piece))]
        heapq.heapify(heap)
        while heap and heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = rank, _NO_MERGE
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                heapq.heappush(heap, (get_rank(prev_pos[pos]), prev_pos[pos]))
                heapq.heappush(heap, (get_rank(pos), pos))
        return ids[1:-1]
