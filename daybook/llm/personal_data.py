"""Detect and mask personal data (PII) in a single stage over whole texts, without a shuffle.

Strict patterns match well-formed e-mail addresses, IPv4 addresses, card numbers and international phone
numbers. A character tagger also runs on every text and adds what the patterns cannot validate, such as
secret keys, local phone numbers and mistyped card numbers. It never removes a span found by a pattern.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.batches import each_slice
from daybook.llm.char_tagger import OUTSIDE_TAG, CharTagger, Span
from daybook.llm.columns import text_or_empty, with_struct_fields
from daybook.session import limit_batch_bytes

# Shorter runs of tags are noise at a span boundary rather than personal data.
MIN_LEARNED_CHARS = 7

_ENCLOSING_WORD_PATTERN = regex.compile(r"(?<=([A-Za-z0-9]+))[A-Za-z0-9]+")
_FINDINGS_SCHEMA = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, learned: BOOLEAN>>, masked STRING"
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "learned": pa.bool_()}
)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def _is_ipv4_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(luhn_doubled)) % 10 == 0


# The regex and match validator for each kind. A match that fails at the start of a run of characters also
# fails inside it, so the look-behinds do not affect results; they keep matching linear-time on long runs.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    # Putting a digit before the look-behind lets the regex engine skip straight to the next digit.
    "ip": (
        regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4_address,
    ),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def find_personal_data(documents: DataFrame, tagger: CharTagger) -> DataFrame:
    """Add `spans` and `masked` columns, replacing any existing columns with those names.

    `spans` lists (kind, start, end, learned) with code point offsets, sorted by start and then by the order
    of `PATTERNS`. Spans from different patterns may overlap; learned spans never overlap another span.
    `masked` is `text` with each span replaced by its kind, e.g. `[EMAIL]`. Null and empty texts have no spans
    and are unchanged. Rows are processed independently: duplicates are kept and empty input gives empty output.
    """
    limit_batch_bytes(documents.sparkSession)
    return with_struct_fields(documents, _detect_and_mask(tagger)).withColumn(
        "masked", F.coalesce("masked", "text")
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Return each pattern's leftmost non-overlapping matches that pass its validator."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def align_tags_to_words(text: str, tags: np.ndarray) -> np.ndarray:
    """Give each word or number its most frequent tag to avoid partial masking. Ties go to a personal-data tag."""
    tags, word_end = tags.copy(), 0
    for boundary in (np.flatnonzero(np.diff(tags)) + 1).tolist():
        if boundary > word_end and (
            word := _ENCLOSING_WORD_PATTERN.match(text, boundary)
        ):
            word_start, word_end = word.start(1), word.end()
            tag_counts = np.bincount(tags[word_start:word_end])
            tags[word_start:word_end] = np.flatnonzero(tag_counts == tag_counts.max())[
                -1
            ]
    return tags


def _detect_and_mask(tagger: CharTagger) -> Column:
    """Return a struct column of `spans` and `masked`.

    `masked` is null when nothing is found, which avoids serialising most texts back to the JVM.
    """

    def scan_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        candidate_flags = pc.match_substring_regex(batch, "[0-9@]").to_pylist()
        spans_per_text, masked_texts = [], []
        for text, tags, is_candidate in zip(texts, tagger.tag(texts), candidate_flags):
            pattern_spans = find_pattern_spans(text) if is_candidate else []
            spans = [(*span, False) for span in pattern_spans]
            spans += [
                (*span, True)
                for span in _extract_learned_spans(
                    align_tags_to_words(text, tags), tagger.kinds, pattern_spans
                )
            ]
            spans_per_text.append(sorted(spans, key=lambda span: span[1]))
            masked_texts.append(_mask(text, spans_per_text[-1]) if spans else None)
        columns = [
            pa.array(spans_per_text, pa.list_(_SPAN_TYPE)),
            pa.array(masked_texts, pa.string()),
        ]
        return pa.StructArray.from_arrays(columns, ["spans", "masked"])

    @F.arrow_udf(_FINDINGS_SCHEMA)
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(scan_batch, each_slice(batches))

    return scan_udf(text_or_empty())


def _extract_learned_spans(
    tags: np.ndarray, kinds: Sequence[str], pattern_spans: Sequence[Span]
) -> Iterator[Span]:
    for _, start, end in pattern_spans:
        tags[start:end] = OUTSIDE_TAG
    if tags.any():
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(tags)) + 1).tolist(), len(tags)]
        ):
            if tags[start] != OUTSIDE_TAG and end - start >= MIN_LEARNED_CHARS:
                yield Span(kinds[tags[start] - 1], start, end)


def _mask(text: str, spans: Sequence[tuple]) -> str:
    """Replace each span with a `[KIND]` placeholder. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
