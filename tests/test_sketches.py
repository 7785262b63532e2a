"""Tests that sketch estimates match exact results within their error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.building import make_equator_gates, values
from tests.comparing import assert_same_rows, run_named_statement
from tidegate.jobs.fleets import merge_into_sketches
from tidegate.operators import sketches
from tidegate.plans import network, quality
from tidegate.sources.tables import Tables


@pytest.fixture
def reports(tables) -> list[tuple]:
    rows = run_named_statement(
        tables, "located_reports", "SELECT gate, event_date, mmsi FROM located_reports"
    )
    return list(zip(*rows.to_pydict().values()))


def test_daily_and_weekly_distinct_vessels_within_error_bounds(spark, tables, reports):
    fleets = defaultdict(set)
    for gate, day, mmsi in reports:
        fleets[gate, day].add(mmsi)
        fleets[None, day].add(mmsi)
    actual = network.approx_distinct_vessels(spark, tables).collect()
    assert Counter((gate, day) for gate, day, *_ in actual) == Counter(fleets.keys())
    for gate, day, daily_estimate, weekly_estimate in actual:
        weekly_fleet = set().union(
            *(
                fleets.get((gate, day - timedelta(days_ago)), ())
                for days_ago in range(7)
            )
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(fleets[gate, day]), len(weekly_fleet)), rel=0.05, abs=2
        )


def test_merging_overlapping_batches_matches_full_recompute(
    spark, odd_tables, tmp_path
):
    inputs = Tables(spark, odd_tables)
    for batch_filter in ("mmsi < 12", "mmsi > 5"):
        stored = merge_into_sketches(
            inputs.telemetry.filter(batch_filter), inputs.gates, f"{tmp_path}/sketches"
        )
    assert_same_rows(
        sketches.distinct_vessels(stored),
        network.approx_distinct_vessels(spark, odd_tables),
    )


def test_fleet_overlap_within_error_bounds(spark, tables, reports):
    fleets = defaultdict(set)
    for gate, _, mmsi in reports:
        fleets[gate].add(mmsi)
    actual = network.approx_fleet_overlap(spark, tables).collect()
    assert sorted((a, b) for a, b, *_ in actual) == list(
        combinations(sorted(fleets), 2)
    )
    for a, b, *estimates in actual:
        union_size = len(fleets[a] | fleets[b])
        intersection_size = len(fleets[a] & fleets[b])
        assert estimates == pytest.approx(
            [union_size, intersection_size], abs=max(2, 0.05 * union_size)
        )


def test_heavy_hitters_within_error_bounds(spark, tables, reports):
    exact_counts = Counter((gate, mmsi) for gate, _, mmsi in reports)
    totals = Counter(gate for gate, *_ in reports)
    actual = {
        (gate, mmsi): counts
        for gate, mmsi, *counts in quality.approx_heavy_vessel_ids(
            spark, tables
        ).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    } <= actual.keys()
    for key, (estimate, total) in actual.items():
        assert (
            total == totals[key[0]]
            and abs(estimate - exact_counts[key]) <= 0.005 * total <= exact_counts[key]
        )


def test_report_interval_quantiles_within_error_bounds(spark, tables):
    query = "SELECT gate, event_date, list(floor(t - t0)) FROM clean_steps WHERE t - t0 <= 4 * 3600 GROUP BY ALL"
    columns = run_named_statement(tables, "clean_steps", query).to_pydict().values()
    groups = {(gate, day): intervals for gate, day, intervals in zip(*columns)}
    actual = quality.approx_report_intervals(spark, tables).collect()
    assert len(actual) == len(groups)
    for gate, day, count, *quantiles in actual:
        intervals = groups[gate, day]
        assert count == len(intervals) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            rank = sum(interval < value for interval in intervals)
            assert value in intervals and rank <= (probability + 0.005) * count
            assert rank + intervals.count(value) >= (probability - 0.005) * count


def test_error_bounds_hold_when_cardinality_far_exceeds_sketch_size(spark):
    def make_fleet_reports(gate: str, first_id: int, size: int, mmsi=col("id")):
        return spark.range(first_id, first_id + size).select(
            lit(gate), mmsi, timestamp_seconds(lit(0))
        )

    combined = (
        make_fleet_reports("g", 0, 200_000)
        .union(make_fleet_reports("h", 150_000, 100_000))
        .union(make_fleet_reports("g", 0, 2_100, lit(7)))
    )
    reports = combined.toDF("gate", "mmsi", "observed_at")
    gates = make_equator_gates(spark, "g", "h")
    daily = sketches.distinct_vessels(
        sketches.build_daily_vessel_sketches(reports, gates)
    )
    assert values(daily, "vessels_day") == pytest.approx(
        [100_000, 200_000, 250_000], rel=0.05
    )
    duplicated = reports.union(reports).repartition(7)
    assert_same_rows(
        sketches.distinct_vessels(
            sketches.build_daily_vessel_sketches(duplicated, gates)
        ),
        daily,
    )
    assert_same_rows(
        sketches.estimate_fleet_overlap(duplicated, gates),
        sketches.estimate_fleet_overlap(reports, gates),
    )
    (overlap,) = values(
        sketches.estimate_fleet_overlap(reports, gates),
        "either_vessels",
        "shared_vessels",
    )
    assert overlap == pytest.approx((250_000, 50_000), abs=12_500)
    ((mmsi, estimate),) = values(
        sketches.find_frequent_vessel_ids(reports, gates), "mmsi", "estimated_reports"
    )
    assert mmsi == 7 and estimate == pytest.approx(2_101, abs=1_000)
