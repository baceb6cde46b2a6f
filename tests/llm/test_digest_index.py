import duckdb
import pyarrow.parquet as pq

from daybook.llm import queries
from daybook.llm.digest_index import DigestIndex
from daybook.plain_sql import plain_sql
from tests.llm.support import make_documents, with_conflicting_columns
from tests.support import sort_rows, collect_rows

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_normalizes_only_ascii_whitespace_runs(spark, tmp_path):
    long_text = "x \n" * 500_000
    texts = [
        "a b",
        "a \t\r\n\x0b\x0cb",
        "a\nb",
        "a b ",
        "A b",
        "a b",
        None,
        "",
        " ",
        long_text,
        long_text.replace("\n", ""),
        long_text + "y",
    ]
    input_df = with_conflicting_columns(
        make_documents(spark, texts), "digest", "keep_id", "kept"
    )
    result_df = DigestIndex(spark, str(tmp_path)).add(input_df)
    assert collect_rows(result_df, "doc_id", "keep_id") == list(
        enumerate([0, 0, 0, 3, 4, 5, 6, 6, 8, 9, 9, 11])
    )


def test_add_deduplicates_against_persisted_index_and_is_idempotent(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    assert index.add(make_documents(spark, [])).collect() == []
    index.add(make_documents(spark, ["old", "other"], [10, 11]))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened_index = DigestIndex(spark, str(tmp_path), buckets=5)
    batch_df = make_documents(
        spark, ["old", "new", "new", "new", "nameless"], [1, 2, 2, None, None]
    )
    for _ in range(2):
        assert collect_rows(reopened_index.add(batch_df), *DECISION_COLUMNS) == [
            (1, 10, 1, False),
            *[(2, 2, 3, True)] * 2,
            (None, 2, 3, False),
            (None, None, 1, True),
        ]
        assert reopened_index.entries().count() == 4


def test_index_is_sorted_and_not_shuffled_in_sort_merge_join(spark, tmp_path, capsys):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    index.add(make_documents(spark, map(str, range(200))))
    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "entries").glob("*.parquet")
    ]
    assert len(digests_per_file) >= 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )

    index.unseen(spark.range(9).selectExpr("binary(string(id)) AS digest")).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_exact_duplicates_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(plain_sql(queries.exact_duplicates))
    actual = queries.exact_duplicates(spark, data_dir)
    assert actual.columns == expected.columns and collect_rows(actual) == sort_rows(
        expected.fetchall()
    )
