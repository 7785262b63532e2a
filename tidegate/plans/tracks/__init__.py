"""Track-level queries: gate visits, loitering, position errors and IDs shared by multiple vessels."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.functions.clock import HOUR
from tidegate.operators import shared_ids, smoothing, tracks
from tidegate.operators.cleaning import deduplicate_fixes, get_latest_clean_reports
from tidegate.operators.gates import with_gate_distance
from tidegate.plans.inputs import Inputs
from tidegate.sources.storage import materialize


def gate_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each gate visit and whether the vessel transited or turned back."""
    return tracks.sessionize_passages(Inputs(spark, folder).located()).drop(
        "first_nm", "last_nm"
    )


def lingering_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect vessels loitering near a gate line, and count the side changes caused by drift."""
    return tracks.lingering_episodes(Inputs(spark, folder).located())


def position_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect single-report position outliers, each of which could produce two false crossings."""
    return tracks.position_spikes(Inputs(spark, folder).clean())


def stale_position_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs of identical positions where the reported speed indicates the vessel was under way."""
    return tracks.stale_position_runs(Inputs(spark, folder).clean("sog"))


def track_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample tracks at 15-minute intervals."""
    return tracks.resample(Inputs(spark, folder).clean())


def smoothed_gate_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each report's Kalman-filtered distance from the gate line and speed across it."""
    return smoothing.smooth_distances(Inputs(spark, folder).located())


def waiting_queue_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate stationary vessels and tonnage by gate, hour and side."""
    inputs = Inputs(spark, folder)
    return tracks.compute_waiting_queue(
        with_gate_distance(
            get_latest_clean_reports(inputs.telemetry, inputs.gates, HOUR), inputs.gates
        )
    )


def shared_id_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Flag IDs whose movement is inconsistent with a single vessel, and count the crossings per ID."""
    inputs = Inputs(spark, folder)
    return shared_ids.with_crossing_counts(
        shared_ids.flag_shared_ids(inputs.clean()), inputs.events()
    )


def shared_id_track_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split reports from suspected shared IDs into single-vessel tracks and detect their crossings."""
    inputs = Inputs(spark, folder)
    reports = shared_ids.get_suspect_reports(
        inputs.telemetry, shared_ids.flag_shared_ids(inputs.clean())
    )
    return shared_ids.split_tracks(
        with_gate_distance(deduplicate_fixes(reports, inputs.gates), inputs.gates)
    )


def shared_id_daily_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Split the separately collected shared-ID reports into vessel tracks and count daily crossings per gate."""
    inputs = Inputs(spark, folder)
    vessel_tracks = shared_ids.split_tracks(
        with_gate_distance(
            deduplicate_fixes(inputs.shared_id_reports, inputs.gates), inputs.gates
        )
    )
    return shared_ids.count_daily_ship_crossings(materialize(vessel_tracks))
