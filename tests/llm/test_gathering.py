"""Test coalescing of small corpora in a session with many shuffle partitions. All texts are synthetic."""

import random

import pytest

from daybook import session
from daybook.llm.line_dedup import remove_repeated_lines
from daybook.llm.near_duplicates import NearDuplicates
from tests.llm.support import collect_by_id, make_documents, random_words

COALESCE_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def cores(spark, setting):
    """Configure four shuffle partitions per core with AQE coalescing disabled, and yield the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    setting(COALESCE_SETTING, "false")
    spark.conf.set("spark.sql.shuffle.partitions", 4 * num_cores)
    yield num_cores
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def file_counts(monkeypatch):
    """Record the number of files in each table materialized during the test."""
    counts, original_store = [], session._stored

    def store_and_count_files(df, path):
        stored_df = original_store(df, path)
        counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(session, "_stored", store_and_count_files)
    return counts


def test_line_dedup_writes_at_most_one_file_per_core(spark, cores, file_counts):
    stories = [f"The story with the number {i} is told twice." for i in range(200)]
    texts = [
        f"{story}\nSubscribe to the letter for more stories." for story in stories
    ] * 2
    cleaned_df = remove_repeated_lines(make_documents(spark, texts).coalesce(1))
    assert collect_by_id(cleaned_df, "text") == dict(
        enumerate([texts[0], *stories[1:], *[""] * 200])
    )
    assert max(file_counts) <= cores


def test_near_duplicates_writes_at_most_one_file_per_core(spark, cores, file_counts):
    rng = random.Random(0)
    texts = [" ".join(random_words(rng, 60)) for _ in range(200)]
    groups = NearDuplicates().groups(
        make_documents(spark, texts + [f"{text} more" for text in texts]).coalesce(1)
    )
    assert collect_by_id(groups, "component_id") == {
        doc_id: doc_id % 200 for doc_id in range(400)
    }
    assert max(file_counts) <= cores


def test_coalesces_only_overpartitioned_data(spark, cores, setting):
    df = spark.range(1_000).repartition("id")
    assert session.make_coalescer(spark, 0)(df).rdd.getNumPartitions() == cores
    assert session.make_coalescer(spark, 2 * cores)(df) is df
    spark.conf.set("spark.sql.shuffle.partitions", 8 * cores)
    assert (
        session.make_coalescer(spark, 2 * cores)(df).rdd.getNumPartitions() == 2 * cores
    )
    setting(COALESCE_SETTING, "true")
    assert session.make_coalescer(spark, 0)(df) is df
