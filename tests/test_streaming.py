"""Tests for streaming jobs: results after each micro-batch and recovery from mid-batch failures."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tests.building import (
    at_hour,
    make_equator_gates,
    report,
    make_df,
    telemetry,
    values,
)
from tests.comparing import assert_same_rows
from tidegate import schemas
from tidegate.sources import arrivals
from tidegate.streaming import feed, monitors
from tidegate.streaming.crossings import LiveCrossings, LiveDailyFlux
from tidegate.streaming.job import MicroBatchJob, StreamingJob


def run_batch(job: StreamingJob, batch_df: DataFrame) -> DataFrame:
    """Write a batch to the landing folder, restart the job from its checkpoint, and return the cumulative results."""
    landing_dir = f"{job.folder}/landing"
    batch_df.coalesce(1).write.mode("append").parquet(landing_dir)
    arrivals.drain(
        job.writer(
            arrivals.read_stream(batch_df.sparkSession, landing_dir, batch_df.schema)
        )
    )
    return job.results(batch_df.sparkSession)


def run_batch_with_replay(job: MicroBatchJob, batch_df: DataFrame) -> DataFrame:
    """Inject a failure after the batch's writes but before its commit, then restart the job to replay it."""
    original_process = job.process

    def process_then_fail(df: DataFrame, batch_id: int) -> None:
        original_process(df, batch_id)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(job, "process", process_then_fail)
        run_batch(job, batch_df)
    return run_batch(job, batch_df.limit(0))


def feed_messages(spark, *messages: tuple[int, str, float, dict]) -> DataFrame:
    """Build synthetic feed messages for one vessel from (id, type, arrival hour, payload) tuples."""
    rows = [
        (message_id, f"vessels-v2/7/{message_type}", json.dumps(payload), at_hour(hour))
        for message_id, message_type, hour, payload in messages
    ]
    return make_df(spark, schemas.FEED_MESSAGES, rows)


def test_out_of_order_report_updates_provisional_crossing(spark, tmp_path):
    job = LiveCrossings(make_equator_gates(spark), str(tmp_path))
    initial_df = run_batch(
        job, telemetry(spark, [report(0, 0.1), report(1, -0.1), report(10, 0.1)])
    )
    assert values(initial_df, "timestamp") == [at_hour(1), at_hour(10)]

    late_reports = [
        report(9, 0.1, delay_hours=2),
        report(5, 0.1, delay_hours=6),
        report(50, 0.1, mmsi=2),
    ]
    assert values(
        run_batch_with_replay(job, telemetry(spark, late_reports)), "timestamp"
    ) == [at_hour(1), at_hour(9)]
    assert values(spark.read.parquet(f"{tmp_path}/late"), "observed_at") == [at_hour(5)]
    assert values(
        run_batch(job, telemetry(spark, [report(900, -0.1)])), "timestamp"
    ) == [at_hour(1), at_hour(9), at_hour(900)]


EVENT_TIME_JOBS = [
    LiveCrossings,
    monitors.ActivityWindows,
    monitors.GateVisits,
    monitors.SilenceAlerts,
]
EVENT_TIME_JOBS += [monitors.ArrivalHealth, feed.PositionsWithMetadata]


@pytest.mark.parametrize("kind", EVENT_TIME_JOBS)
def test_backlog_split_into_overlapping_batches_recovers_without_data_loss(
    spark, tmp_path, kind
):
    hours_by_file = [range(start_hour, 90, 10) for start_hour in (5, 0)]
    if kind is feed.PositionsWithMetadata:
        templates = [
            ("location", {"lat": 60, "lon": 25}),
            ("metadata", {"draught": 80}),
        ]
        messages_by_file = [
            [(hour, message_type, hour, payload) for hour in hours]
            for hours, (message_type, payload) in zip(hours_by_file, templates)
        ]
        input_dfs = [feed_messages(spark, *messages) for messages in messages_by_file]
        baseline_job, split_job = (
            kind(f"{tmp_path}/{name}") for name in ("whole", "cut")
        )
    else:
        input_dfs = [
            telemetry(spark, [report(hour, hour % 3 - 0.5) for hour in hours])
            for hours in hours_by_file
        ]
        baseline_job, split_job = (
            kind(make_equator_gates(spark), f"{tmp_path}/{name}")
            for name in ("whole", "cut")
        )
    landing_dir = f"{tmp_path}/landing"
    schema = input_dfs[0].schema
    batch_ids = []
    original_process = split_job.process
    for input_df in input_dfs:
        input_df.coalesce(1).write.mode("append").parquet(landing_dir)

    def process_then_fail_once(df: DataFrame, batch_id: int) -> None:
        original_process(df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise InterruptedError

    split_job.process = process_then_fail_once
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        arrivals.drain(
            split_job.writer(
                arrivals.read_stream(spark, landing_dir, schema, batch_bytes=1)
            )
        )
    arrivals.drain(
        split_job.writer(
            arrivals.read_stream(spark, landing_dir, schema, batch_bytes=1)
        )
    )
    arrivals.drain(
        baseline_job.writer(arrivals.read_stream(spark, landing_dir, schema))
    )
    assert (
        batch_ids == [0, 1, 1]
        and baseline_job.results(spark).count() > 5
        and not Path(f"{split_job.folder}/late").exists()
    )
    assert_same_rows(split_job.results(spark), baseline_job.results(spark))


def test_rate_limited_stream_advances_watermark_after_draining_backlog(spark, tmp_path):
    job = monitors.ArrivalHealth(make_equator_gates(spark), str(tmp_path))
    landing_dir = f"{tmp_path}/landing"
    for hours in ([1, 10], [2, 11]):
        telemetry(spark, [report(hour, 0.1) for hour in hours]).coalesce(1).write.mode(
            "append"
        ).parquet(landing_dir)
        arrivals.drain(
            job.writer(
                arrivals.read_stream(
                    spark, landing_dir, schemas.TELEMETRY, batch_bytes=1
                )
            )
        )
    assert values(job.results(spark), "hour_start") == [
        at_hour(1),
        at_hour(10),
        at_hour(11),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/late"), "received_at") == [at_hour(2)]
    assert values(spark.read.parquet(f"{job.state_folder(1)}/rows"), "hour_start") == [
        at_hour(10),
        at_hour(11),
    ]


def test_day_is_deleted_from_flux_table_when_all_crossings_are_retracted(
    spark, tmp_path
):
    job = LiveDailyFlux(make_equator_gates(spark), str(tmp_path))
    initial_df = run_batch(
        job, telemetry(spark, [report(1, -0.1), report(50, 0.1), report(100, -0.1)])
    )
    assert values(initial_df, "event_date") == [at_hour(50).date(), at_hour(100).date()]
    revised_df = run_batch_with_replay(
        job, telemetry(spark, [report(2, None, delay_hours=200)])
    )
    assert values(revised_df, "event_date", "observed_crossings") == [
        (at_hour(100).date(), 1)
    ]


def test_late_report_merges_two_visits(spark, tmp_path):
    job = monitors.GateVisits(make_equator_gates(spark), str(tmp_path))
    initial_df = run_batch(
        job, telemetry(spark, [report(-20, 0.1), report(0, 0.1), report(5, 0.1)])
    )
    assert values(initial_df, "reports") == [1, 1, 1]
    merged_df = run_batch_with_replay(
        job, telemetry(spark, [report(4, None, delay_hours=2)])
    )
    assert values(merged_df, "started_at", "ended_at", "reports") == [
        (at_hour(-20), at_hour(-20), 1),
        (at_hour(0), at_hour(5), 3),
    ]


def test_far_future_timestamp_does_not_drop_other_reports(spark, tmp_path):
    job = monitors.ActivityWindows(make_equator_gates(spark), str(tmp_path))
    run_batch(
        job,
        telemetry(
            spark,
            [report(0, 0.1, sog=10.0), report(1000, 0.1, delay_hours=-1000, mmsi=2)],
        ),
    )
    windows = run_batch(
        job, telemetry(spark, [report(0, 0.1, delay_hours=2, sog=20.0)])
    )
    assert (
        values(windows, "reports", "vessels", "mean_sog")
        == [(1, 1, None)] * 4 + [(2, 1, 15.0)] * 4
    )


def test_alert_is_written_during_silence_and_updated_when_reports_resume(
    spark, tmp_path
):
    job = monitors.SilenceAlerts(make_equator_gates(spark), str(tmp_path))
    columns = ("resumed_at", "silent_seconds")
    assert run_batch(
        job, telemetry(spark, [report(0, 0.1), report(3, 0.1, gate="unlisted")])
    ).isEmpty()
    assert values(
        run_batch(job, telemetry(spark, [report(4, 0.1, gate="unlisted")])), *columns
    ) == [(None, 4 * 3600)]
    assert values(
        run_batch(job, telemetry(spark, [report(5, 0.1), report(6, 0.1)])), *columns
    ) == [(at_hour(5), 5 * 3600)]


def test_out_of_order_rows_are_accepted_within_tolerance_and_quarantined_otherwise(
    spark, tmp_path
):
    job = monitors.SilenceAlerts(make_equator_gates(spark), str(tmp_path))
    assert (
        run_batch(job, telemetry(spark, [report(7, 0.1), report(10.1, 0.1)])).count()
        == 1
    )
    assert run_batch(job, telemetry(spark, [report(1, 0.1), report(10, 0.1)])).isEmpty()
    assert values(spark.read.parquet(f"{tmp_path}/late"), "received_at") == [at_hour(1)]


def test_metadata_is_joined_across_batches_including_equal_timestamps(spark, tmp_path):
    job = feed.PositionsWithMetadata(str(tmp_path))
    position = {"lat": 60, "lon": 25}
    run_batch(
        job,
        feed_messages(
            spark, (1, "metadata", 0, {"draught": 80}), (2, "location", 5, position)
        ),
    )
    run_batch(
        job,
        feed_messages(
            spark, (3, "metadata", 5, {"draught": 90}), (4, "location", 20, position)
        ),
    )
    joined_df = run_batch(
        job,
        feed_messages(
            spark, (5, "location", 29, position), (6, "location", 29.01, position)
        ),
    )
    assert values(joined_df, "message_id", "draught_m") == [
        (2, 9.0),
        (4, 9.0),
        (5, 9.0),
        (6, None),
    ]


def test_duplicates_are_removed_regardless_of_arrival_gap(spark, tmp_path):
    job = feed.DistinctObservations(str(tmp_path))
    position = {"lat": 60, "lon": 25, "time": 5}
    run_batch(job, feed_messages(spark, (1, "location", 0, position)))
    duplicate_payload = {**position, "lat": "60.0"}
    distinct_payload = {**position, "sog": 1}
    second_batch_df = feed_messages(
        spark,
        (2, "location", 9000, duplicate_payload),
        (3, "location", 9000, distinct_payload),
    )
    assert values(run_batch_with_replay(job, second_batch_df), "sog") == [None, 1.0]


def test_resumed_timed_capture_writes_each_message_exactly_once(spark, tmp_path):
    job = feed.Capture(str(tmp_path))
    position = {"lat": 60, "lon": 25, "sog": 6.2}
    run_batch(
        job,
        feed_messages(
            spark,
            (1, "location", 1, position),
            (2, "location", 1, {"lat": 0, "lon": 0}),
        ),
    )
    feed_messages(spark, (3, "location", 1, position)).write.mode("append").parquet(
        f"{tmp_path}/landing"
    )
    for seconds in (0.2, None):
        job.run(
            arrivals.read_stream(spark, f"{tmp_path}/landing", schemas.FEED_MESSAGES),
            seconds,
        )

    summary = json.loads(Path(job.summary_path).read_text())
    assert summary == {
        "observations_in_bbox": 2,
        "distinct_vessels": 1,
        "out": job.results_path,
    }
    lines = {
        line
        for path in Path(job.results_path).glob("*.csv")
        for line in path.read_text().splitlines()
    }
    assert lines == {
        "observed_at,mmsi,latitude,longitude,sog,cog",
        "2026-07-17T01:00:00Z,7,60.0,25.0,6.2,",
    }
