"""Encode texts as token ids within a Spark task, using a `tokenizers` vocabulary."""

import os
import string
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from daybook.llm.batches import Words, to_binary_array, flatten_values

WORD_CACHE_BYTES = 40 << 20

_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})
_TEXTS_PER_CALL = 512
_IS_LETTER, _IS_STOP = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_letters, ".,;:!?")
)


class TextEncoder:
    """Encodes texts as packed 32-bit token ids, without special tokens, padding or truncation.

    If `word_cache` is provided, each distinct word is encoded once and cached there, which is many times
    faster. Only use the cache with a tokenizer that drops whitespace and never merges across whitespace
    or between a letter and the punctuation after it; otherwise the ids may differ.
    """

    def __init__(
        self, tokenizer_json: str, word_cache: list[pa.RecordBatch] | None = None
    ):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._known = word_cache

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value of packed token ids per text."""
        if self._known is None:
            return self._encode_each(texts)
        words = Words.split(_separate_punctuation(texts))
        cache = pa.Table.from_batches(self._known, _WORD_CACHE_SCHEMA)
        cache_hits = cache.filter(pc.is_in(cache["word"], words.distinct))
        cache_misses = words.distinct.filter(
            pc.invert(pc.is_in(words.distinct, cache_hits["word"]))
        )
        new_entries = pa.record_batch(
            [cache_misses, self._encode_each(cache_misses)], _WORD_CACHE_SCHEMA
        )
        if cache.nbytes + new_entries.nbytes <= WORD_CACHE_BYTES and len(new_entries):
            self._known.append(new_entries)
        lookup = pa.concat_batches([*cache_hits.to_batches(), new_entries])
        return words.joined(
            lookup["ids"].take(pc.index_in(words.distinct, lookup["word"]))
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        batches = (
            texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        packed_ids = [
            array("I", encoding.ids).tobytes()
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(packed_ids, pa.large_binary())


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and trailing punctuation, so `end` and `end.` share a cache entry."""
    data, offsets = flatten_values(texts, np.uint8)
    splits = np.flatnonzero(_IS_STOP[data[1:]]) + 1
    splits = splits[_IS_LETTER[data[splits - 1]]]
    return to_binary_array(
        np.insert(data, splits, ord(" ")), offsets + np.searchsorted(splits, offsets)
    ).view(pa.large_string())
