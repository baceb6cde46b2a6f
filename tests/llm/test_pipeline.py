"""Corpus pipeline tests. The documents and the email address are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from daybook.session import materialize
from tests.llm.support import (
    make_documents,
    vocabulary_path,
    with_conflicting_columns,
    random_words,
)
from tests.support import collect_rows


def to_documents_table(df):
    return df.selectExpr(
        "*", "string(NULL) AS source", "bigint(length(text)) AS n_chars"
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    first, footer, second, third = (
        " ".join(random_words(rng, count)) for count in (200, 10, 30, 20_000)
    )
    input_texts = [
        f"{first}\n{footer}",
        f"{second}\n{footer}",
        f"{second}\n{footer}",
        f"{first} more",
        "1 + 2",
        None,
        "",
    ]
    return [*input_texts, f"{third} ann@mail.example.org"], {
        0: input_texts[0],
        1: second,
        7: f"{third} [EMAIL]",
    }


def test_each_stage_transforms_documents_and_preserves_other_columns(spark, texts):
    input_texts, expected_texts = texts
    docs_df = to_documents_table(
        make_documents(spark, input_texts, lang=[None, *["xx"] * 7])
    )
    docs_df = with_conflicting_columns(
        docs_df,
        "score",
        "rejected",
        "original",
        "removed_lines",
        "kept",
        "spans",
        "masked",
    )
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, ""))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_per_stage.append([doc_id for (doc_id,) in collect_rows(docs_df, "doc_id")])
    assert ids_per_stage == [[0, 1, 2, 3, 7], [0, 1, 3, 7], [0, 1, 7], [0, 1, 7]]
    assert collect_rows(docs_df) == [
        (doc_id, text, "xx", None, len(text), *["extra"] * 9)
        for doc_id, text in expected_texts.items()
    ]


def test_pipeline_packs_cleaned_documents(spark, texts, tmp_path):
    input_texts, expected_texts = texts
    to_documents_table(
        make_documents(spark, input_texts, lang=["xx"] * 8)
    ).write.parquet(str(tmp_path / "documents.parquet"))
    tokens_by_doc = {doc_id: [] for doc_id in expected_texts}
    for doc_id, _, token_bytes in collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "token_ids"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("ids", [[], [4, 4, None]])
def test_stages_handle_empty_input_duplicate_rows_and_null_ids(spark, ids):
    docs_df = to_documents_table(
        make_documents(
            spark, [f"words of {doc_id}" for doc_id in ids], ids, lang=[None] * len(ids)
        )
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""))
        assert collect_rows(docs_df, "doc_id") == [(doc_id,) for doc_id in ids]
