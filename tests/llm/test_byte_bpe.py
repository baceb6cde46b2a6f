import base64
import hashlib
import itertools
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from daybook.llm import queries
from daybook.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_sample_rows,
    vocabulary_path,
    with_conflicting_columns,
)


def library_encoder(name):
    lines = map(bytes.split, Path(vocabulary_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    rng = random.Random(0)
    repeated_texts = [
        pattern * repeats
        for pattern in ("a", "ab", " ", "é", "0", "=")
        for repeats in range(1, 300, 7)
    ]
    random_texts = [
        "".join(rng.choices("the ing's\n 09é漢\U0001f600. ", k=rng.randrange(400)))
        for _ in range(200)
    ]
    long_texts = [
        "a" * 100_001,
        "".join(rng.choices("etaoin", k=50_000)),
        "many words " * 300_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        *repeated_texts,
        *random_texts,
        *long_texts,
    ]

    bpe = ByteBpe.from_file(vocabulary_path(name))
    encode = library_encoder(name)
    actual = collect_by_id(
        bpe.decode(bpe.encode(make_documents(spark, texts))),
        "token_ids",
        "n_tokens",
        "decoded",
    )
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == (
            ids := encode(text),
            len(ids) // 4,
            (text or "").encode(),
        ), repr(text)[:80]


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    # The contraction is a separate pre-token after a letter or digit, but not after a symbol.
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = ["'s ".join(block) for block in itertools.batched(characters, 32)]
    bpe = ByteBpe.from_file(vocabulary_path("byte_bpe_50k.tiktoken"))
    encode = library_encoder("byte_bpe_50k.tiktoken")
    actual = collect_by_id(bpe.encode(make_documents(spark, texts)), "token_ids")
    assert [
        hex(ord(text[0]))
        for doc_id, text in enumerate(texts)
        if actual[doc_id] != encode(text)
    ] == []


def test_ties_merge_leftmost_and_exact_vocabulary_match_skips_merges(spark):
    bpe = ByteBpe(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    actual = collect_by_id(
        bpe.encode(make_documents(spark, ["aaa", "xyz"])), "token_ids"
    )
    assert [np.frombuffer(actual[doc_id], "<u4").tolist() for doc_id in (0, 1)] == [
        [256, ord("a")],
        [257],
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    bpe = ByteBpe({bytes([byte]): byte for byte in range(256)})
    input_df = with_conflicting_columns(
        make_documents(spark, ["ab", "ab", None], [1, 1, None]),
        "N_TOKENS",
        "token_ids",
        "decoded",
    )
    result_df = (
        bpe.decode(bpe.encode(input_df))
        .orderBy("doc_id")
        .select("doc_id", "`odd.name`", "n_tokens", "decoded")
    )
    assert list(map(tuple, result_df.collect())) == [
        (None, "extra", 0, b""),
        *[(1, "extra", 2, b"ab")] * 2,
    ]
    assert bpe.decode(bpe.encode(make_documents(spark, []))).collect() == []


def test_round_trip_query_matches_tiktoken_on_sample_data(spark, data_dir):
    encode = library_encoder("byte_bpe_50k.tiktoken")
    result_df = queries.byte_bpe_round_trip(spark, data_dir)
    assert collect_by_id(result_df, "ids_sha256", "decoded_sha256") == {
        row["doc_id"]: tuple(
            hashlib.sha256(data).hexdigest()
            for data in (encode(row["text"]), (row["text"] or "").encode())
        )
        for row in read_sample_rows(data_dir, "documents")
    }
