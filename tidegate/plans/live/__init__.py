"""Queries that replay historical data through the streaming jobs until all of it is processed."""

from pyspark.sql import DataFrame, SparkSession

from tidegate import schemas
from tidegate.plans.inputs import Inputs
from tidegate.sources import arrivals
from tidegate.streaming import crossings, feed, monitors
from tidegate.streaming.job import StreamingJob


def _replay_job(job: StreamingJob, history: DataFrame) -> DataFrame:
    arrivals.replay(history, f"{job.folder}/landing", job.writer)
    return job.results(history.sparkSession)


def _capture_backlog(inputs: Inputs) -> tuple[feed.Capture, DataFrame]:
    capture = feed.Capture(inputs.scratch("capture"))
    messages = arrivals.read_stream(
        inputs.spark, inputs.path("feed_messages"), schemas.FEED_MESSAGES
    )
    return capture, capture.run(messages, seconds=None)


def live_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the feed, write positions within the default bounding box to CSV, and read them back."""
    capture, _ = _capture_backlog(Inputs(spark, folder))
    return capture.results(spark)


def capture_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run a feed capture and return its observation and vessel counts."""
    _, summary = _capture_backlog(Inputs(spark, folder))
    return summary


def stream_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest feed positions, deduplicating redelivered messages."""
    inputs = Inputs(spark, folder)
    return _replay_job(
        feed.DistinctObservations(inputs.scratch("distinct")), inputs.feed_messages
    )


def stream_draught_join(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each feed position with the vessel's latest type, length and draught."""
    inputs = Inputs(spark, folder)
    return _replay_job(
        feed.PositionsWithMetadata(inputs.scratch("draughts")), inputs.feed_messages
    )


def stream_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect crossing events in a stream of out-of-order reports."""
    inputs = Inputs(spark, folder)
    return _replay_job(
        crossings.LiveCrossings(inputs.gates, inputs.scratch("crossings")),
        inputs.telemetry,
    )


def stream_daily_flux(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily flux table, updating earlier days as late reports arrive."""
    inputs = Inputs(spark, folder)
    return _replay_job(
        crossings.LiveDailyFlux(inputs.gates, inputs.scratch("flux")), inputs.telemetry
    )


def stream_activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute report count, vessel count and mean speed per gate over a one-hour sliding window."""
    inputs = Inputs(spark, folder)
    return _replay_job(
        monitors.ActivityWindows(inputs.gates, inputs.scratch("activity")),
        inputs.telemetry,
    )


def stream_gate_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each vessel's reports into gate visits, including open sessions."""
    inputs = Inputs(spark, folder)
    return _replay_job(
        monitors.GateVisits(inputs.gates, inputs.scratch("visits")), inputs.telemetry
    )


def stream_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert for each outage in a gate's feed."""
    inputs = Inputs(spark, folder)
    return _replay_job(
        monitors.SilenceAlerts(inputs.gates, inputs.scratch("alerts")), inputs.telemetry
    )


def stream_arrival_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize received, late and invalid reports by gate and arrival hour."""
    inputs = Inputs(spark, folder)
    return _replay_job(
        monitors.ArrivalHealth(inputs.gates, inputs.scratch("health")), inputs.telemetry
    )
