"""PII detection and masking tests. All addresses, numbers and keys are synthetic."""

import hashlib
import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import char_tagger, queries
from daybook.llm.char_tagger import STRIDE, CharTagger, LabelledText, Span, best_paths
from daybook.llm.personal_data import (
    align_tags_to_words,
    find_personal_data,
    find_pattern_spans,
)
from daybook.llm.personal_data_examples import (
    generate_synthetic_examples,
    sample_labelled,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows

KEY = "3f9a1c0be27d48566c1e90ab7f3d25e8c4b6a017"


def brute_force(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    def passes_luhn(number):
        products = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, products)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in detectors.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def path_score(scores, transitions, path):
    return (
        scores[np.arange(len(path)), path].sum()
        + transitions[path[:-1], path[1:]].sum()
    )


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return queries.read_table(spark, data_dir, "documents")


@pytest.fixture(scope="module")
def tagger(corpus):
    return CharTagger.fit(generate_synthetic_examples(corpus.filter("doc_id % 2 = 0")))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é٣",
                "a@b.c",
                "1.",
                "0255",
                "256",
                "+1 555",
                "0000",
                "4111 1111",
                "18",
            ]
        ),
        max_size=25,
    ),
)
def test_linear_time_patterns_match_naive_regexes(parts):
    text = "".join(parts)
    assert sorted(find_pattern_spans(text), key=lambda span: span.start) == brute_force(
        text
    )


def test_gradients_match_finite_differences_of_brute_force_loss():
    rng = np.random.default_rng(0)
    weights = char_tagger._init_weights(3, rng)
    weights = weights._make(
        array + rng.normal(0, 0.1, array.shape) for array in weights
    )
    symbols = rng.integers(128, size=(4, 1))
    tags = rng.integers(3, size=(4, 1))

    def compute_loss(perturbed_weights):
        scores = char_tagger._forward(perturbed_weights, symbols).scores[:, :, 0]
        path_scores = [
            path_score(scores, perturbed_weights.transitions, np.array(path))
            for path in itertools.product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            scores, perturbed_weights.transitions, tags[:, 0]
        )

    for name, gradient in (
        char_tagger._compute_gradients(weights, symbols, tags)._asdict().items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                weights._replace(**{name: getattr(weights, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_inference_scores_match_training_scores():
    rng = np.random.default_rng(2)
    weights = char_tagger._init_weights(4, rng)
    symbols = rng.integers(128, size=(50, 7))
    expected = char_tagger._forward(weights, symbols).scores
    assert char_tagger._tag_scores(weights, symbols) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("bias", [45, 100, 500])
def test_inference_scores_match_training_scores_with_saturated_gates(bias):
    rng = np.random.default_rng(3)
    weights = char_tagger._init_weights(4, rng)
    symbols = rng.integers(128, size=(50, 7))
    weights.gates[:, :, -1] += rng.choice([-bias, bias], weights.gates.shape[:2])
    expected = char_tagger._forward(weights, symbols).scores
    assert char_tagger._tag_scores(weights, symbols) == pytest.approx(
        expected, abs=1e-5
    )


def test_decoding_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(4, 3, 60))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 8, 60)
    paths = list(map(np.array, itertools.product(range(3), repeat=4)))
    expected = [
        max(paths, key=lambda path: path_score(window.T, transitions, path))
        for window in scores.T
    ]
    assert np.array_equal(best_paths(scores, transitions).T, expected)


@pytest.mark.parametrize("length", [1, 2, 5])
def test_decoding_finds_spans_scoring_just_above_transition_costs(length):
    rng = np.random.default_rng(4)
    scores = rng.normal(0, 2, (length, 3, 300))
    transitions = rng.normal(0, 0.5, (3, 3)) + 2 * np.eye(3)
    scores[:, 0] += np.linspace(0, 4, 300)
    paths = list(map(np.array, itertools.product(range(3), repeat=length)))
    expected = [
        max(paths, key=lambda path: path_score(window.T, transitions, path))
        for window in scores.T
    ]
    assert np.array_equal(best_paths(scores, transitions).T, expected)


@pytest.mark.parametrize("keys, prose_windows, passes", [(3, 400, 1), (700, 2, 2)])
def test_decodes_only_candidate_windows_in_batches(
    monkeypatch, tagger, keys, prose_windows, passes
):
    batch_sizes = []

    def best_paths_spy(scores, transitions):
        batch_sizes.append(scores.shape[2])
        return best_paths(scores, transitions)

    monkeypatch.setattr(char_tagger, "best_paths", best_paths_spy)
    prose = "it was at the end of it and then " * (prose_windows * STRIDE // 33)
    tags = tagger.tag([prose, f'and then token = "{KEY}" and so on'] * keys)
    assert [np.count_nonzero(doc_tags) for doc_tags in tags] == [0, len(KEY)] * keys
    assert (sum(batch_sizes), len(batch_sizes)) == (keys, passes)


def test_high_recall_and_precision_on_held_out_examples(corpus, tagger):
    examples = generate_synthetic_examples(
        corpus.filter("doc_id % 2 = 1"), examples=1000, seed=1
    )
    predicted = np.concatenate(tagger.tag([example.text for example in examples])) > 0
    expected = np.array(
        [
            any(s.start <= i < s.end for s in spans)
            for text, spans in examples
            for i in range(len(text))
        ]
    )
    assert predicted[expected].mean() > 0.98 and expected[predicted].mean() > 0.98


def test_detects_full_secret_across_window_boundary(spark, tagger):
    starts = range(STRIDE - 45, STRIDE + 5)
    texts = [
        ("été or then " * 40)[: start - 10] + f' token = "{KEY}" and so on'
        for start in starts
    ]
    actual = collect_by_id(
        find_personal_data(make_documents(spark, texts), tagger), "spans"
    )
    assert actual == {
        doc_id: [("secret", start, start + 40, True)]
        for doc_id, start in enumerate(starts)
    }


def test_windows_with_conflicting_boundary_tags_are_decoded_jointly(monkeypatch):
    # In-span scores are strongly positive for "!", slightly positive for "y" and slightly negative for "x".
    def fake_tag_scores(weights, symbols):
        span_scores = np.select(
            [symbols == ord("!"), symbols == ord("x"), symbols == ord("y")],
            [50, -1e-3, 1e-2],
            -50,
        )
        return np.stack([0 * span_scores, span_scores], axis=1)

    monkeypatch.setattr(char_tagger, "_tag_scores", fake_tag_scores)
    weights = char_tagger._init_weights(2, np.random.default_rng(0))._replace(
        transitions=10 * np.eye(2) - 10
    )
    # The second window excludes the "!" that starts this span and has too few "y" characters to start its own.
    boundary_text = " " * (STRIDE - 60) + "!" + "y" * 120 + "x" * 9
    tags = CharTagger(("key",), weights).tag(
        ["", boundary_text, "y" * 120, boundary_text]
    )
    expected = [int(char in "!y") for char in boundary_text]
    assert [doc_tags.tolist() for doc_tags in tags] == [
        [],
        expected,
        [0] * 120,
        expected,
    ]


def test_aligns_tags_to_whole_words_and_numbers():
    text = "12345 é longword 1234-56 ab"
    raw_tags = "001110000000022200033333000"
    tags = align_tags_to_words(text, np.array(list(raw_tags), np.uint8))
    assert "".join(map(str, tags)) == "111110000000000003333333000"


def test_training_window_excludes_short_fragments_of_truncated_spans():
    spans = [Span("key", 0, 40), Span("key", 140, 180)]
    example = char_tagger._encode_example(
        LabelledText(KEY + " " * 100 + KEY, spans), ["key"]
    )
    tagged_counts = {
        start: char_tagger._extract_training_window(example, start)[:, 1].sum()
        for start in (0, 5, 35, 65)
    }
    assert tagged_counts == {0: 40, 5: 36, 35: 0, 65: 36}


def test_no_false_positives_on_uppercase_prose(spark, data_dir, tagger):
    texts = [
        row["text"]
        for row in read_sample_rows(data_dir, "documents")
        if row["text"] and row["doc_id"] % 2
    ]
    uppercase_texts = [text.upper() for text in texts if not re.search("[0-9@]", text)]
    assert (
        find_personal_data(make_documents(spark, uppercase_texts), tagger)
        .filter("size(spans) > 0")
        .count()
        == 0
    )


def test_masks_number_adjacent_to_another_value(spark, tagger):
    # The card regex includes the IP address's last octet in the card number, which then fails the Luhn check.
    values = [
        "192.0.2.159",
        "ann.31@mail6.example.com",
        "+1 (555) 555-0104",
        "4111111111111111",
        "4111111111111112",
    ]
    texts = [
        f"it was at the {first} {second} and so on"
        for first, second in itertools.product(values, repeat=2)
    ]
    masked = collect_by_id(
        find_personal_data(make_documents(spark, texts), tagger), "masked"
    ).values()
    assert [text for text in masked if re.search("[0-9]{4}", text)] == []


def test_masking_handles_edge_cases_and_long_texts(spark, tagger):
    filler = "Plain words of 1999 and 2.0, then more. " * 25_000
    cases = {
        **{text: text for text in EDGE_CASE_TEXTS},
        "\U0001f600 ann@mail.example.org or (555) 555-0100 now": "\U0001f600 [EMAIL] or [PHONE] now",
        "to 10.0.0.1@host.example and on": "to [EMAIL] and on",
        filler + "at 4111 1111 1111 1111": filler + "at [CARD]",
    }
    input_df = with_conflicting_columns(
        make_documents(spark, [*cases] * 2, [None] * 2 * len(cases)), "spans", "masked"
    )
    actual = collect_rows(find_personal_data(input_df, tagger), "text", "masked")
    assert len(actual) == 2 * len(cases) and dict(actual) == cases
    assert find_pattern_spans("a" * 500_000 + " @ " + "1" * 500_000) == []
    assert find_personal_data(make_documents(spark, []), tagger).collect() == []


def test_tagger_learns_new_entity_type_from_labelled_rows(spark):
    labelled_df = spark.range(200).selectExpr(
        "repeat('some text ', id % 7) || 'PX-' || (10000 + id * 37) || ' follows' AS text",
        "array(named_struct('kind', 'permit', 'start', id % 7 * 10, 'end', id % 7 * 10 + 8)) AS spans",
    )
    examples = sample_labelled(labelled_df, max_examples=100)
    result_df = find_personal_data(
        make_documents(spark, ["text PX-90210 follows"]),
        CharTagger.fit(examples, steps=60),
    )
    assert len(examples) <= 100 and result_df.first().masked == "text [PERMIT] follows"


def test_query_preserves_pattern_spans_detects_secrets_and_ignores_clean_texts(
    spark, data_dir
):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, data_dir).collect()
    }
    for document in read_sample_rows(data_dir, "documents"):
        text, row = document["text"] or "", rows_by_id[document["doc_id"]]
        pattern_spans = [":".join(map(str, span)) for span in brute_force(text)]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert set(pattern_spans) <= set(row.spans.split(","))
        assert row.spans.count("secret") >= len(
            re.findall('token = "[0-9a-f]{40}"', text)
        )
        assert re.search("[0-9]{3}|@|[0-9]\\.[0-9]+\\.[0-9]", text) or row.spans == ""
