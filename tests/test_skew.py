"""Tests that skew handling and large-dimension join strategies take effect without changing results."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.building import make_equator_gates, values
from tests.comparing import assert_same_rows, run_named_statement
from tidegate.operators import crossings, joins, sequences, skew
from tidegate.plans.catalog import get_all_queries
from tidegate.sources.tables import Tables

QUERIES = get_all_queries()


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def make_skewed_reports(spark, hot_key_seconds_expr: str):
    """Build 90,000 reports on both sides of a gate line, a third of them with the hot key MMSI 0."""
    return spark.range(90_000).selectExpr(
        "if(id < 30000, 0, id % 500 + 1) AS mmsi",
        "'g' AS gate",
        f"timestamp_seconds(if(id < 30000, {hot_key_seconds_expr}, id % 86400)) AS observed_at",
        "if(id % 97 = 0, NULL, sin(id) / 10) AS latitude",
        "0.5D AS longitude",
    )


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the size thresholds so that small tables trigger skew handling."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1_000)
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 1_000)


SKEW_SCENARIOS = {
    "all day": "id * 7919 % 86400",
    "burst": "id % 300",
    "stuck clock": "5",
    "two stuck clocks": "5 + id % 2 * 40000",
    "one burst in a busy day": "if(id < 900, 77, id * 7919 % 86400)",
}


@pytest.mark.parametrize("seconds", SKEW_SCENARIOS.values(), ids=SKEW_SCENARIOS)
def test_hot_key_is_split_into_slices_of_bounded_size_and_count(
    spark, tiny_tasks, seconds
):
    reports = make_skewed_reports(spark, seconds)
    skew_stats = skew.measure_skew(reports)
    assert values(skew_stats.days, "mmsi") == [0]
    slice_sizes = (
        skew_stats.sliced(reports, "observed_at", F.round("latitude", 4))
        .filter("mmsi = 0")
        .groupBy("_slice")
        .count()
    )
    max_slice_size, num_slices = slice_sizes.agg(F.max("count"), count("*")).first()
    assert max_slice_size <= 1_100 and num_slices <= (
        4_100 if skew_stats.has_crowds else 100
    )


def test_hot_key_detection_has_no_key_limit(spark, tiny_tasks, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 10)
    reports = spark.range(30_000).selectExpr(
        "id % 1500 AS mmsi", "'g' AS gate", "timestamp_seconds(id) AS observed_at"
    )
    assert skew.measure_skew(reports).days.count() == 1_500


def test_hot_second_is_aggregated_before_shuffle_and_preserves_crossings(
    spark, tiny_tasks, capsys
):
    events = crossings.detect_crossing_events(
        make_skewed_reports(spark, "5 + id % 2 / 2"), make_equator_gates(spark)
    )
    assert (
        "HashAggregate"
        in get_query_plan(events, capsys).rpartition("Exchange hashpartitioning")[2]
    )
    # Reports at each of the two timestamps sort south to north, and null positions prevent a crossing between them.
    assert values(events.filter("mmsi = 0"), "direction") == ["outbound", "outbound"]


def test_join_with_large_lookup_distributes_hot_key_across_tasks(
    spark, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.minPartitionNum", 8)
    skewed_df = session.range(0, 9_000, 1, 6).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 500 + 1, 7)) AS mmsi", "id"
    )
    lookup_df = session.range(402).selectExpr("id % 400 AS mmsi", "id AS entry")
    joined_df = skew.skew_aware_left_join(skewed_df, lookup_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "mmsi", "left"))
    rows_per_task = (
        joined_df.withColumn("task", spark_partition_id())
        .filter("mmsi = 0")
        .groupBy("task")
        .count()
    )
    assert max(values(rows_per_task, "count")) <= 2_000


@pytest.mark.parametrize(
    "seconds",
    [SKEW_SCENARIOS["burst"], SKEW_SCENARIOS["two stuck clocks"]],
    ids=["burst", "stuck"],
)
def test_as_of_join_splits_hot_key_and_preserves_results(
    spark, tiny_tasks, monkeypatch, seconds
):
    max_slice_sizes = []
    original_running_max = sequences.with_running_max

    def spy_running_max(df, order, *args):
        max_slice_sizes.append(
            order.sliced(df)
            .groupBy("mmsi", "_slice")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        return original_running_max(df, order, *args)

    monkeypatch.setattr(sequences, "with_running_max", spy_running_max)
    left_df = spark.range(12_000).selectExpr(
        "0L AS mmsi", f"timestamp_seconds({seconds}) AS time", "id"
    )
    right_df = left_df.filter("id % 7 = 3 AND id % 30 < 20").withColumnRenamed(
        "id", "level"
    )
    joined_df = sequences.as_of_join(left_df, right_df, "mmsi", "time", ["level"], 4)

    max_level_by_time = dict(values(right_df, "time", "level"))

    def get_latest_level(time):
        lookback_times = (time - timedelta(seconds=age) for age in range(5))
        return next(
            (max_level_by_time[ts] for ts in lookback_times if ts in max_level_by_time),
            None,
        )

    assert values(joined_df, "id", "level") == [
        (row_id, get_latest_level(time))
        for row_id, time in values(left_df, "id", "time")
    ]
    assert max_slice_sizes[0] <= 1_100


def test_row_replication_is_distributed_across_tasks(spark):
    replicated_df = skew.replicate_rows(spark.range(3), col("id") * 400_001).withColumn(
        "task", spark_partition_id()
    )
    assert values(replicated_df.groupBy("id").count(), "id", "count") == [
        (1, 400_001),
        (2, 800_002),
    ]
    assert replicated_df.filter("id = 2").select("task").distinct().count() >= min(
        2, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "name",
    [
        "daily_flux",
        "enriched_observations",
        "arrival_lateness",
        "late_data_restatement",
        "buffered_crossings",
    ],
)
def test_small_slices_and_deduplication_preserve_results(
    spark, odd_tables, monkeypatch, name
):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    assert skew.measure_skew(Tables(spark, odd_tables).telemetry).has_crowds
    assert_same_rows(
        QUERIES[name](spark, odd_tables), run_named_statement(odd_tables, name)
    )


@pytest.mark.parametrize("name", ["daily_flux", "port_calls", "flow_streamlines"])
def test_dimensions_too_large_to_broadcast_use_shuffle_join(
    spark, odd_tables, monkeypatch, capsys, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = QUERIES[name](session, odd_tables)
    assert "Broadcast" not in get_query_plan(result, capsys)
    assert_same_rows(result, run_named_statement(odd_tables, name))


def test_daily_flux_scans_once_prunes_columns_and_avoids_python_udfs(
    spark, sample_tables, capsys
):
    QUERIES["daily_flux"](spark, sample_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("telemetry.parquet") == 1
        and "received_at" not in plan
        and "sog" not in plan
    )
    assert plan.count("Arguments: hashpartitioning") == 3
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_coverage_scans_telemetry_once_after_materializing_summary(
    spark, sample_tables, capsys
):
    QUERIES["coverage_daily"](spark, sample_tables).explain("formatted")
    assert capsys.readouterr().out.count("telemetry.parquet") == 1


@pytest.mark.parametrize(
    "name",
    ["buffered_crossings", "gate_passages", "position_spikes", "flow_field_grid"],
)
def test_downstream_operators_reuse_cleaning_shuffle(
    spark, sample_tables, capsys, name
):
    assert (
        get_query_plan(QUERIES[name](spark, sample_tables), capsys).count(
            "Exchange hashpartitioning"
        )
        == 2
    )
