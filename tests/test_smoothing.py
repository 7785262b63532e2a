"""Tests that the parallel Kalman filter matches a sequential reference implementation."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa

from tests.building import make_equator_gates, write_fleet_telemetry
from tests.comparing import assert_same_rows, run_named_statement
from tidegate.operators import partitions
from tidegate.operators.cleaning import clean_tracks
from tidegate.operators.gates import with_gate_distance
from tidegate.operators.smoothing import smooth_distances
from tidegate.plans.tracks import smoothed_gate_distance
from tidegate.sources import files


def run_sequential_filter(track: list[dict]) -> list[dict]:
    rows, last_time = [], -np.inf
    for report in track:
        dt = (report["t"] - last_time) / 3600
        last_time = report["t"]
        if dt > 4:
            state = np.array([report["d"], 0.0])
            covariance = np.diag([0.01, 400.0])
        else:
            transition = np.array([[1, dt], [0, 1]])
            state = transition @ state
            covariance = transition @ covariance @ transition.T + 25 * np.array(
                [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]]
            )
            gain = covariance[:, 0] / (covariance[0, 0] + 0.01)
            state = state + gain * (report["d"] - state[0])
            covariance = covariance - np.outer(gain, covariance[0])
        key = {name: report[name] for name in ("gate", "mmsi", "observed_at")}
        rows.append({**key, "smoothed_nm": state[0], "rate_knots": state[1]})
    return rows


def test_multi_day_passages_match_sequential_filter(spark, tables):
    sorted_reports_sql = (
        "SELECT gate, mmsi, observed_at, t, d FROM clean_reports ORDER BY ALL"
    )
    tracks = groupby(
        run_named_statement(tables, "clean_reports", sorted_reports_sql).to_pylist(),
        key=lambda row: (row["gate"], row["mmsi"]),
    )
    expected = [
        row for _, track in tracks for row in run_sequential_filter(list(track))
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    assert_same_rows(
        smoothed_gate_distance(session, tables),
        pa.Table.from_pylist(expected),
        tolerance=5.1e-7,
    )


def test_large_input_uses_more_partitions_and_preserves_results(
    spark, tmp_path, monkeypatch, capsys
):
    reports = write_fleet_telemetry(spark, tmp_path, vessels=40, hours=50)
    gates = make_equator_gates(spark)
    expected = smooth_distances(
        with_gate_distance(clean_tracks(reports, gates), gates)
    ).toArrow()
    monkeypatch.setattr(
        partitions, "INPUT_BYTES_PER_TASK", files.estimate_input_bytes(reports) // 16
    )
    smoothed_df = smooth_distances(
        with_gate_distance(clean_tracks(reports, gates), gates)
    )
    smoothed_df.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(mmsi#\w+, gate#\w+, (\d+)\)", capsys.readouterr().out
    )
    assert partition_counts and min(map(int, partition_counts)) > 16
    assert smoothed_df.rdd.getNumPartitions() > 16
    assert_same_rows(smoothed_df, expected, tolerance=5.1e-7)
