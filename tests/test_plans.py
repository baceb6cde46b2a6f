"""Test the physical plan properties that the library relies on for performance at scale."""

from daybook import Snapshot
from daybook.analytics.journeys import funnel
from daybook.operators.frames import join_skewed_lookup
from daybook.operators.sequence import event_sequence
from daybook.quality.comparisons import build_change_feed
from daybook.quality.drift import profile_json_keys
from daybook.sources.records import filter_records_by_day
from tests.support import DAY, at, event, events


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_extract_pushes_date_filter_down_to_source_scan(spark, data_dir, capsys):
    plan = explain_plan(
        filter_records_by_day(Snapshot(spark, data_dir).records, [DAY]), capsys
    )
    assert (
        "GreaterThanOrEqual(created_at,2021-04-30), LessThan(created_at,2021-05-03)"
        in plan
    )


def test_event_sequence_reads_three_columns_and_shuffles_once(spark, data_dir, capsys):
    plan = explain_plan(event_sequence(Snapshot(spark, data_dir).events), capsys)
    assert plan.count(") Exchange") == 1
    assert (
        "ReadSchema: struct<id:string,created_at:timestamp_ntz,user_id:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(user_id)]" in plan


def test_join_to_aggregated_lookup_uses_aqe_skew_join(spark, setting, capsys):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "IF(id < 1000, id, -1) AS key", "md5(string(id)) AS payload"
    )
    joined_df = join_skewed_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in explain_plan(joined_df, capsys)


def test_single_day_report_prunes_event_table_partitions(spark, warehouse, capsys):
    events_df = events(spark, event("a", at(0)), event("b", at(1)))
    warehouse.events.append(events_df)
    plan = explain_plan(
        build_change_feed(events_df, warehouse.events.read(), DAY), capsys
    )
    assert any(
        line.startswith("PartitionFilters") and str(DAY) in line
        for line in plan.splitlines()
    )


def test_funnel_uses_no_window_and_one_scan_per_step(
    spark, data_dir, tiny_slices, capsys
):
    plan = explain_plan(
        funnel(
            Snapshot(spark, data_dir).events, ["quote_start", "quote_view", "purchase"]
        ),
        capsys,
    )
    assert "Window" not in plan and plan.count(") Scan parquet") == 3


def test_json_key_profiling_aggregates_before_python_udf(spark, data_dir, capsys):
    plan_tree = explain_plan(
        profile_json_keys(Snapshot(spark, data_dir).records), capsys
    ).partition("\n\n")[0]
    assert "HashAggregate" in plan_tree.partition("ArrowEvalPython")[2]
