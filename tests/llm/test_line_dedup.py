import math
import random
from collections import Counter, defaultdict
from unittest.mock import Mock

from daybook.llm import queries
from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.suffix_array import SuffixArray
from daybook.session import scratch_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows


def short_runs(lines, min_run_chars):
    for start in range(len(lines)):
        for end in range(start + 1, len(lines) + 1):
            if sum(map(len, lines[start:end])) >= min_run_chars:
                break
            yield "\n".join(lines[start:end])


def find_boilerplate(texts, min_run_chars, min_copies):
    """Return the short runs, of any number of lines, that are frequent enough to be boilerplate."""
    counts = Counter(
        run
        for text in texts.values()
        if text
        for run in short_runs(text.split("\n"), min_run_chars)
    )
    word_counts = {
        run: sum(
            any(map(str.isalnum, token.decode())) for token in run.encode().split()
        )
        for run in counts
    }
    min_copies_by_word_count = {0: math.inf, 1: max(min_copies, len(texts) / 100)}
    return {
        run
        for run, count in counts.items()
        if count >= min_copies_by_word_count.get(word_counts[run], min_copies)
    }


def brute_force(texts, min_run_chars, min_copies=20):
    """Deduplicate runs of lines by comparing each line with all of its earlier occurrences."""
    seen = defaultdict(list)
    cleaned = {}
    boilerplate = find_boilerplate(texts, min_run_chars, min_copies)
    for doc_id, text in sorted(texts.items()):
        lines, removed = [] if text is None else text.split("\n"), set()
        for start, line in enumerate(lines):
            for earlier_suffix in seen[line]:
                pairs = list(zip(lines[start:], earlier_suffix))
                length = next(
                    (i for i, (a, b) in enumerate(pairs) if a != b), len(pairs)
                )
                run = lines[start : start + length]
                if sum(map(len, run)) >= min_run_chars or boilerplate.intersection(
                    short_runs(run, min_run_chars)
                ):
                    removed.update(range(start, start + length))
            seen[line].append(lines[start:])
        cleaned[doc_id] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)
    return cleaned


def test_suffix_array_and_lcp_intervals_match_known_example(spark):
    symbols_df = spark.sql(
        "SELECT posexplode(split('banana', '')) AS (position, symbol)"
    ).selectExpr("bigint(position)", "symbol", "6 - position AS remaining")
    with scratch_tables(spark) as materialize:
        suffix_array = SuffixArray.build(symbols_df, materialize)
        assert [
            position
            for _, position in collect_rows(suffix_array.suffixes, "rank", "position")
        ] == [5, 3, 1, 0, 4, 2]
        # "a" branches at 1 and 5, "ana" at 1 and 3, and "na" at 2 and 4.
        assert collect_rows(suffix_array.intervals(materialize)) == [
            (1, 1, 5),
            (1, 3, 3),
            (2, 2, 4),
        ]


def test_suffix_array_finds_long_repeats_exactly_in_few_passes(spark):
    rng = random.Random(0)
    passage = rng.choices(range(40), k=300)
    sequences = [
        passage[:length] + tail
        for length in (15, 16, 17, 32, 255, 256, 257, 300)
        for tail in ([], [-length])
    ]
    sequences += [passage[7:], [1, 2] * 140, [3] * 70]
    rng.shuffle(sequences)
    suffixes = [
        sequence[start:] for sequence in sequences for start in range(len(sequence))
    ]
    trie, repeats_by_end = {}, {}
    for position, suffix in enumerate(suffixes):
        node, length = trie, 0
        for symbol in suffix:
            length += symbol in node
            node = node.setdefault(symbol, {})
        if length:
            repeats_by_end.setdefault(position + length, (position, length))

    rows = [
        (position, suffix[0], len(suffix)) for position, suffix in enumerate(suffixes)
    ]
    with scratch_tables(spark) as materialize:
        materialize_spy = Mock(wraps=materialize)
        suffix_array = SuffixArray.build(
            spark.createDataFrame(rows, "position BIGINT, symbol INT, remaining INT"),
            materialize_spy,
        )
        sorted_positions = [
            position
            for _, position in collect_rows(suffix_array.suffixes, "rank", "position")
        ]
        assert sorted_positions == sorted(
            range(len(suffixes)), key=suffixes.__getitem__
        )
        assert collect_rows(suffix_array.later_copies(materialize_spy)) == sorted(
            repeats_by_end.values()
        )
    assert materialize_spy.call_count <= 7


def test_nested_overlapping_and_periodic_repeats_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["", "a", "b", "cc", "ééé"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 25))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        *texts[:5],
        "a\nb\n" * 15,
        "\n".join(f"line {n}" for n in range(3_000)),
        "line 2998\nline 2999",
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    result_df = remove_repeated_lines(
        make_documents(spark, texts, ids), min_run_chars=8
    )
    assert collect_by_id(result_df, "text", "removed_lines") == brute_force(
        dict(zip(ids, texts)), 8
    )
    # The few distinct lines are all frequent, so disable boilerplate detection to exercise the run length threshold.
    result_df = remove_repeated_lines(
        make_documents(spark, texts, ids), min_run_chars=8, min_copies=10_000
    )
    assert collect_by_id(result_df, "text", "removed_lines") == brute_force(
        dict(zip(ids, texts)), 8, 10_000
    )


def test_keeps_frequent_short_footer_only_in_first_document(spark):
    texts = [f"Story {doc_id}.\nAll rights reserved." for doc_id in range(20)]
    assert collect_by_id(
        remove_repeated_lines(make_documents(spark, texts)), "text", "removed_runs"
    ) == {
        0: (texts[0], []),
        **{doc_id: (f"Story {doc_id}.", [(1, 1)]) for doc_id in range(1, 20)},
    }


def test_frequency_thresholds_separate_boilerplate_from_coincidental_matches(spark):
    boilerplate = {
        "Privacy policy": 20,
        "Home\n\nAbout\nContact": 20,
        "Advertisement": 25,
        "版权所有": 25,
    }
    coincidental = {"Thank you.": 19, "And.": 24, "}\n}": 50}
    headers = list(Counter(boilerplate | coincidental).elements())
    texts = [f"{header}\nStory {doc_id}." for doc_id, header in enumerate(headers)]
    texts += [None] * (2_500 - len(texts))
    expected = dict(enumerate(texts))
    for doc_id, header in enumerate(headers):
        if header in boilerplate and doc_id > headers.index(header):
            expected[doc_id] = f"Story {doc_id}."

    # Duplicate rows count as one document and must not inflate the frequencies.
    input_df = make_documents(spark, texts * 2, [*expected] * 2)
    assert collect_by_id(remove_repeated_lines(input_df).distinct(), "text") == expected


def test_removes_short_lines_only_within_runs_and_handles_edge_cases(spark):
    notice = "Subscribe to the letter for more stories."
    texts = [
        f"Yes.\n{notice}",
        f"Yes.\n{notice}",
        "Own.\nYes.",
        f"Also own.\nYes.\n{notice}\nEnd.",
        notice,
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, texts, [None, None, 1, 2, 3]),
        "removed_runs",
        "document",
        "runs",
    )
    assert collect_rows(
        remove_repeated_lines(input_df), "doc_id", "text", "removed_runs", "document"
    ) == [
        (1, "Own.\nYes.", [], "extra"),
        (2, "Also own.\nEnd.", [(1, 2)], "extra"),
        (3, "", [(0, 1)], "extra"),
        *[(None, texts[0], [], "extra")] * 2,
    ]
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }
    assert collect_by_id(
        queries.deduplicated_lines(spark, data_dir), "text", "removed_lines"
    ) == brute_force(texts, 30)
