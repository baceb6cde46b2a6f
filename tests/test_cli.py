import uuid

from daybook.catalog import QUERIES
from daybook.cli import main


def test_load_check_and_sql_commands_end_to_end(spark, data_dir, tmp_path, capsys):
    def run_cli(command, *options):
        # Use a new database per call to simulate a new process without a metastore.
        return main(
            [
                command,
                "--root",
                str(tmp_path / "w"),
                "--database",
                f"cli_{uuid.uuid4().hex}",
                *options,
            ]
        )

    source_args = [
        "--app-events",
        f"{data_dir}/app_events.parquet",
        "--web-events",
        f"{data_dir}/web_events.parquet",
    ]
    sequence_check_args = ["--query", "SELECT * FROM IDENTIFIER(:sequence)"]
    assert run_cli("load", *source_args, "--run-date", "2021-05-03") == 0
    assert run_cli("check", *sequence_check_args) == 0

    sql_file = tmp_path / "empty.sql"
    sql_file.write_text(
        "INSERT OVERWRITE IDENTIFIER(:sequence) (event_id) SELECT 'x' WHERE :run_date IS NULL"
    )
    assert run_cli("sql", "--run-date", "2021-05-03", str(sql_file)) == 0
    assert run_cli("check", *sequence_check_args) == 1
    assert "Check query_1 failed" in capsys.readouterr().err


def test_queries_can_be_listed_and_saved(spark, data_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        main(
            ["query", "load_quality_gates", data_dir, "--output", str(tmp_path / "out")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 7
