"""Tests for splitting reports with a shared MMSI into per-ship tracks."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_distinct, count_if

from tests.building import make_equator_gates, report, telemetry, values
from tests.comparing import assert_same_rows, run_named_statement
from tidegate.operators import shared_ids, successors
from tidegate.operators.cleaning import deduplicate_fixes
from tidegate.operators.crossings import detect_crossing_events
from tidegate.operators.gates import with_gate_distance
from tidegate.plans.tracks import shared_id_daily_crossings, shared_id_track_split


def make_ship_reports(
    longitude: float, knots_north: float, crossing_hour: float, hours: np.ndarray
) -> list[dict]:
    """Build reports for a ship that sails along a meridian and crosses the gate line at `crossing_hour`."""
    motion = {
        "longitude": longitude,
        "sog": abs(knots_north),
        "cog": 0.0 if knots_north > 0 else 180.0,
    }
    return [
        report(hour, knots_north * (hour - crossing_hour) / 60, **motion)
        for hour in hours.tolist()
    ]


def run_split_tracks(spark, reports: list[dict]):
    gates = make_equator_gates(spark)
    return shared_ids.split_tracks(
        with_gate_distance(deduplicate_fixes(telemetry(spark, reports), gates), gates)
    )


@pytest.mark.parametrize(
    ("group_size", "period"),
    [(successors.FIXES_PER_GROUP, successors.PERIOD_SECONDS), (7, 600)],
)
def test_separates_ships_with_identical_timestamps_at_any_group_size(
    spark, monkeypatch, group_size, period
):
    monkeypatch.setattr(successors, "FIXES_PER_GROUP", group_size)
    monkeypatch.setattr(successors, "PERIOD_SECONDS", period)
    reports = [
        *make_ship_reports(0.50, 12, 24.02, np.arange(22.00, 26, 0.1)),
        *make_ship_reports(0.51, -10, 23.99, np.arange(22.00, 26, 0.1)),
        *make_ship_reports(0.90, 0.5, 50.01, np.arange(-5.04, 80, 0.25)),
    ]
    reports_df = telemetry(spark, reports)
    gates = make_equator_gates(spark)
    located = with_gate_distance(deduplicate_fixes(reports_df, gates), gates)
    assert detect_crossing_events(reports_df, gates).count() > 50

    track_fixes = shared_ids.split_tracks(located)
    tracks = track_fixes.groupBy("track_id", "longitude").agg(
        collect_list("crossing").alias("crossings")
    )
    assert tracks.select("track_id").distinct().count() == 3
    assert values(tracks, "longitude", "crossings") == [
        (0.5, ["outbound"]),
        (0.51, ["inbound"]),
        (0.9, ["outbound"]),
    ]


@pytest.mark.parametrize("burst", [500, 60_000])
def test_outlier_burst_does_not_affect_other_tracks(spark, burst):
    ship_reports = [
        *make_ship_reports(0.5, 12, 2.02, np.arange(0, 4, 0.1)),
        *make_ship_reports(0.6, -10, 1.99, np.arange(0, 4, 0.1)),
    ]
    positions = np.random.default_rng(0).uniform(5, 6, (burst, 2)).tolist()
    outliers = [
        report(-240, latitude, longitude=longitude) for latitude, longitude in positions
    ]
    tracks = (
        run_split_tracks(spark, ship_reports + outliers)
        .filter("longitude < 1")
        .groupBy("track_id")
    )
    assert (
        values(
            tracks.agg(count("*").alias("n"), count("crossing").alias("c")), "n", "c"
        )
        == [(40, 1)] * 2
    )


def test_preserves_crossings_for_1000_ships_sharing_one_id(spark):
    rng, reports = np.random.default_rng(0), []
    for longitude in rng.uniform(-1, 1, 1_000).tolist():
        knots = float(rng.choice([-1, 1]) * rng.uniform(8, 20))
        hours = np.cumsum(rng.uniform(0.03, 0.1, 30))
        reports += make_ship_reports(
            longitude, knots, float(rng.uniform(hours[3], hours[-3])), hours
        )
    track_fixes = run_split_tracks(spark, reports)
    tracks = track_fixes.groupBy("track_id").agg(
        count_distinct("longitude").alias("ships"), count("crossing").alias("n")
    )
    crossing_count, correct_track_count = tracks.agg(
        F.sum("n"), count_if((col("ships") == 1) & (col("n") == 1))
    ).first()
    assert crossing_count == pytest.approx(1_000, abs=10) and correct_track_count >= 900


def test_track_continues_while_unmatched_fix_is_reachable(spark):
    # All six earlier fixes rank the six successors identically, so the last one matched gets its sixth candidate.
    earlier = [
        fix
        for n in range(6)
        for fix in make_ship_reports(0.5 - 0.001 * n, 12, 0.1, np.array([0.0]))
    ]
    later = [
        fix
        for n in range(6)
        for fix in make_ship_reports(0.501 + 0.001 * n, 12, 0.1, np.array([0.2]))
    ]
    tracks = run_split_tracks(spark, earlier + later).groupBy("track_id")
    drift = F.round(1000 * (F.max("longitude") - F.min("longitude"))).alias("drift")
    assert values(tracks.agg(drift, count("crossing").alias("n")), "drift", "n") == [
        (2 * n + 1, 1) for n in range(6)
    ]


def test_tracks_ship_across_antimeridian_at_two_second_intervals(spark):
    noise = np.random.default_rng(0).normal(0, 0.002 / 60, 300).tolist()
    longitudes = [
        (179.98 + 12 * step / 1800 / 60 + 180) % 360 - 180 for step in range(300)
    ]
    reports = [
        report(
            step / 1800,
            0.1 + noise[step],
            longitude=longitudes[step],
            sog=12.0,
            cog=90.0,
        )
        for step in range(300)
    ]
    assert (
        max(
            values(
                run_split_tracks(spark, reports).groupBy("track_id").count(), "count"
            )
        )
        >= 295
    )


def test_most_shared_id_sample_reports_belong_to_long_tracks(spark, sample_tables):
    daily = shared_id_daily_crossings(spark, sample_tables)
    fix_count, stray_fix_count, track_count = daily.agg(
        F.sum("fixes"), F.sum("stray_fixes"), F.sum("tracks")
    ).first()
    assert (
        stray_fix_count < 0.2 * fix_count
        and fix_count - stray_fix_count > 15 * track_count
    )


def test_each_suspect_id_report_belongs_to_one_plausible_track(spark, tables):
    track_fixes = shared_id_track_split(spark, tables).toArrow()
    query = """SELECT DISTINCT gate, mmsi, observed_at, latitude, longitude
               FROM located_reports JOIN shared_id_suspects USING (mmsi)
               WHERE suspect AND abs(latitude) <= 90 AND abs(longitude) <= 180"""
    expected = run_named_statement(tables, "shared_id_suspects", query)
    assert track_fixes.num_rows > 0
    assert_same_rows(track_fixes.select(expected.column_names), expected)

    rows = sorted(zip(*track_fixes.to_pydict().values()), key=lambda row: row[:4])
    for _, track in groupby(rows, key=lambda row: row[:3]):
        for (*_, prev_ts, prev_lat, prev_lon, _, _), (
            *_,
            ts,
            lat,
            lon,
            _,
            _,
        ) in pairwise(track):
            distance_nm = 60 * np.hypot(
                lat - prev_lat, (lon - prev_lon) * np.cos(np.radians(lat))
            )
            assert distance_nm <= 0.1 + 50 * (ts - prev_ts).total_seconds() / 3600
