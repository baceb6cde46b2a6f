import zlib

import numpy as np
import pytest

from daybook.llm import queries
from daybook.llm.language_id import fit_language_model
from tests.llm.support import (
    collect_by_id,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def sample(data_dir):
    return [
        row
        for row in read_sample_rows(data_dir, "documents")
        if row["text"] and row["lang"]
    ]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    train_df = queries.read_table(spark, data_dir, "documents").filter(
        "crc32(string(doc_id)) % 4 != 2"
    )
    return fit_language_model(train_df.select("text", "lang").repartition(5))


def test_query_is_accurate_on_held_out_documents(spark, data_dir, sample, model):
    predictions = collect_by_id(
        queries.document_languages(spark, data_dir),
        "held_out",
        "lang_pred",
        "score",
        "rejected",
    )
    assert all(
        held_out == is_held_out(doc_id) and 0 <= score <= 1
        for doc_id, (held_out, _, score, _) in predictions.items()
    )
    assert (
        np.mean(
            [
                predictions[row["doc_id"]][1] == row["lang"]
                for row in sample
                if is_held_out(row["doc_id"])
            ]
        )
        > 0.98
    )
    assert not any(
        predictions[row["doc_id"]][3] for row in sample if len(row["text"]) > 1_000
    )
    subset_scores = collect_by_id(
        model.identify(make_documents(spark, [row["text"] for row in sample[:50]])),
        "score",
    )
    assert [subset_scores[i] for i in range(50)] == pytest.approx(
        [predictions[row["doc_id"]][2] for row in sample[:50]]
    )


def test_short_text_scores_are_calibrated_and_rejection_improves_precision(
    spark, sample, model
):
    held_out_words = [
        (word, row["lang"])
        for row in sample
        if is_held_out(row["doc_id"])
        for word in row["text"].split()[20:30]
    ]
    held_out_words = [(word, lang) for word, lang in held_out_words if word.isalpha()]
    input_df = make_documents(
        spark,
        [word for word, _ in held_out_words],
        lang=[lang for _, lang in held_out_words],
    )
    correct, scores, rejected = np.array(
        model.identify(input_df)
        .selectExpr("lang = lang_pred", "score", "rejected")
        .collect()
    ).T
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.06)
    assert 0 < rejected.mean() < 0.5 and correct[rejected == 0].mean() > correct.mean()


def test_label_noise_does_not_cause_rejection_of_unambiguous_texts(spark, data_dir):
    noisy_df = queries.read_table(spark, data_dir, "documents").selectExpr(
        "text",
        "IF(doc_id % 12 = 0, array('de', 'en', 'es', 'fr')[doc_id DIV 12 % 4], lang) AS lang",
    )
    predictions = (
        fit_language_model(noisy_df).identify(noisy_df).filter("length(text) > 200")
    )
    rejection_rate, median_score = predictions.selectExpr(
        "avg(int(rejected))", "median(score)"
    ).first()
    assert rejection_rate < 0.005 and median_score > 0.95


def test_handles_edge_case_texts(spark, sample, model):
    english, french = (
        " ".join(row["text"] for row in sample if row["lang"] == lang)
        for lang in ("en", "fr")
    )
    texts = [
        None,
        "",
        "12 + ² = _ \U0001f600",
        "漢字だけの文章です",
        english[:20_000] + french * 10,
    ]
    predictions = collect_by_id(
        model.identify(
            with_conflicting_columns(make_documents(spark, texts), "score", "Lang_Pred")
        ),
        "lang_pred",
        "score",
        "rejected",
    )
    assert [predictions[i] for i in range(3)] == [("und", 0.0, True)] * 3
    assert predictions[3][0] in model.languages and predictions[3][2]
    assert (predictions[4][0], predictions[4][2]) == ("fr", False)
    assert model.identify(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([None] * 4, "und"), (["xx", "xx", "yy", None], "xx")]
)
def test_handles_few_or_no_labels(spark, labels, expected):
    input_df = make_documents(
        spark, ["word", "word", None, "other"], [1, 1, 2, None], lang=labels
    )
    predictions = collect_rows(
        fit_language_model(input_df).identify(input_df),
        "doc_id",
        "lang_pred",
        "rejected",
    )
    assert predictions == [
        (1, expected, False),
        (1, expected, False),
        (2, "und", True),
        (None, expected, False),
    ]
