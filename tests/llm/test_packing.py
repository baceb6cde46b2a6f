import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from daybook.llm import queries
from daybook.llm.packing import (
    assemble_sequences,
    partition_by_differencing,
    pack_windows,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    read_sample_rows,
    vocabulary_path,
    with_conflicting_columns,
)


def assert_whole_and_gapless(pieces, texts, capacity, vocab_name="word_bpe_49k.json"):
    """Assert that every document is fully packed, without gaps or overflow, and return the padding ratio."""
    tokenizer = Tokenizer.from_file(vocabulary_path(vocab_name))
    tokens_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(token_ids),
        ) and piece.length > 0
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start : piece.start + piece.length], "<u4")
        )
        doc_offsets[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        doc_offsets
        == {doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()}
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sum(sequence_lengths.values()) / (len(sequence_lengths) * capacity)


def test_differencing_matches_known_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(np.bincount(partition_by_differencing(sizes, 2), sizes)) == [14, 16]
    assert sorted(np.bincount(partition_by_differencing(sizes, 3), sizes)) == [
        8,
        11,
        11,
    ]


@pytest.mark.parametrize("count", [1, 2, 7, 40, 90])
def test_differencing_matches_dense_reference(count):
    sizes = random.Random(count).sample(range(1, 10**9), 80)
    partitions = [[0] * (count - 1) + [size] for size in sizes]
    while len(partitions) > 1:
        partitions.sort(key=lambda loads: loads[-1] - loads[0])
        partitions.append(
            sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
        )
    assert (
        sorted(np.bincount(partition_by_differencing(sizes, count), sizes, count))
        == partitions[0]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 100), min_size=1, max_size=60), st.integers(1, 40))
def test_windows_never_exceed_capacity(lengths, capacity):
    bounds, windows = pack_windows(np.array(lengths), capacity)
    assert set(np.cumsum(lengths)) <= set(bounds)
    assert all(0 < load <= capacity for load in np.bincount(windows, np.diff(bounds)))


@pytest.mark.parametrize("length", [700, 1025, 1500, 2047, 2048, 2049])
def test_padding_is_low_for_equal_length_documents(length):
    _, windows = pack_windows(np.full(1000, length), 2048)
    assert (windows.max() + 1) * 2048 < 1.01 * 1000 * length


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packs_edge_case_and_long_texts_across_blocks(spark, name, by_word):
    rng = random.Random(1)
    alphabet = [*"aeJIΣ's .,;:!?'-\n1é̌̇; ", "<|endoftext|>"]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "Long text. " * 20_000, "x" * 20_000]
    input_df = with_conflicting_columns(
        make_documents(spark, texts), "start", "token_ids", "sequence_id"
    )
    pieces_df = pack_documents(
        input_df,
        vocabulary_path(name),
        end_id=1,
        capacity=48,
        by_word=by_word,
        block_sequences=8,
    )
    checksummed_pieces = pieces_df.selectExpr(
        "*", "crc32(token_ids) AS ids_crc32"
    ).collect()
    assert_whole_and_gapless(checksummed_pieces, dict(enumerate(texts)), 48, name)


def test_packs_duplicate_rows_separately_and_pads_sequences(spark):
    def build_sequences(ids):
        input_df = make_documents(spark, [None] * len(ids), ids).coalesce(1)
        pieces_df = pack_documents(
            input_df, vocabulary_path("word_bpe_49k.json"), end_id=1, capacity=6
        )
        sequences = assemble_sequences(pieces_df, pad_id=9, capacity=6).collect()
        return [
            (row.piece_offsets, np.frombuffer(row.token_ids, "<u4").tolist())
            for row in sequences
        ]

    assert build_sequences([5, 5, None]) == [([0, 1, 2], [1, 1, 1, 9, 9, 9])]
    assert build_sequences([5, 6]) == [([0, 1], [1, 1])]
    assert build_sequences([]) == []


def test_query_packs_sample_data_with_low_padding(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    assert (
        assert_whole_and_gapless(
            queries.packed_sequences(spark, data_dir).collect(), texts, 2048
        )
        < 0.02
    )
