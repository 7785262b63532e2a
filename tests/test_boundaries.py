"""Hand-computed boundary cases for each rule. For these gates, a report's distance is 60 times its latitude."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.building import make_arrow_table, at_hour, report, values
from tidegate import schemas
from tidegate.plans.catalog import get_all_queries

QUERIES = get_all_queries()
SECOND = 1 / 3600
# Latitudes exactly 0.25 and 1 nautical mile from the gate.
BUFFER, MILE = 0.25 / 60, 1 / 60
TWO_GATES = [(name, 0.0, 0.0, 0.0, 1.0, "outbound") for name in "gh"]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given reports. Pass rows for other tables by keyword."""

    def run_query(name: str, reports: list[dict], **tables: list):
        for table, rows in {
            "telemetry": reports,
            "gates": TWO_GATES[:1],
            **tables,
        }.items():
            pq.write_table(
                make_arrow_table(getattr(schemas, table.upper()), rows),
                tmp_path / f"{table}.parquet",
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def make_crossing_reports(
    mmsi: int, hours: float, takes: float = 0.5, reach: float = MILE, **columns: object
) -> list[dict]:
    """Build two reports `takes` hours apart, ending at `hours`. A positive `reach` gives an outbound, laden crossing."""
    return [
        report(hours - takes, -reach, mmsi=mmsi, **columns),
        report(hours, reach, mmsi=mmsi, **columns),
    ]


def make_daily_crossings(counts: list[int], gate: str = "g") -> list[dict]:
    """Build reports for the given daily outbound crossing counts from 17 July. Each day has coverage in its second hour."""
    coverage_reports = [
        report(24 * day + 1.5, MILE, gate=gate) for day in range(len(counts))
    ]
    crossings = [
        (100 * day + n + 10, 24 * day + 1.5)
        for day, count in enumerate(counts)
        for n in range(count)
    ]
    return coverage_reports + [
        row
        for crossing in crossings
        for row in make_crossing_reports(*crossing, gate=gate)
    ]


def test_hardened_rule_allows_four_hour_gap_but_excludes_buffer_edge_and_off_gate_crossings(
    run,
):
    cases = [
        {"takes": 4},
        {"takes": 4 + SECOND},
        {"reach": BUFFER},
        {"longitude": 1.01},
        {"takes": 0.03},
    ]
    reports = [
        row
        for n, case in enumerate(cases)
        for row in make_crossing_reports(n, 9, capacity_dwt=10**n, **case)
    ]
    assert values(
        run("hardened_daily_flux", reports * 2),
        "observed_crossings",
        "observed_capacity_dwt",
    ) == [(1, 1)]


def test_rule_sweep_includes_gap_limit_and_excludes_buffer_edge(run):
    sweep = run(
        "crossing_rule_sweep", make_crossing_reports(1, 9, takes=4, reach=BUFFER)
    )
    assert sweep.count() == 15
    assert values(sweep.filter("crossings = 1"), "buffer_nm", "max_gap_hours") == [
        (0, 4),
        (0, 24),
        (0.1, 4),
        (0.1, 24),
    ]


def test_crossing_is_confident_up_to_one_hour_gap_inclusive(run):
    reports = make_crossing_reports(1, 9, takes=1) + make_crossing_reports(
        2, 9, takes=1 + SECOND
    )
    reports += make_crossing_reports(3, 9, takes=0) + make_crossing_reports(
        4, 9, reach=91
    )
    columns = ("bad_position", "too_fast", "long_gap", "confident", "confident_share")
    assert values(run("crossing_confidence", reports), *columns) == [(1, 1, 1, 1, 0.25)]


def test_laden_state_uses_75_percent_of_design_draught_and_48_hour_lookback(run):
    readings = [(1, -39, 7.5), (2, 9, 7.0), (3, -39 - SECOND, 1.0)]
    tables = {
        "vessel_metadata": [
            {"mmsi": n, "reported_at": at_hour(hour), "draught_m": draught_m}
            for n, hour, draught_m in readings
        ],
        "vessel_register": [(n, None, None, 10.0) for n in (1, 2, 3)],
    }
    reports = (
        make_crossing_reports(1, 9)
        + make_crossing_reports(2, 9)
        + make_crossing_reports(3, 9)
    )
    states = values(
        run("draught_laden_state", reports, **tables), "mmsi", "laden", "laden_method"
    )
    assert states == [
        (1, True, "draught"),
        (2, False, "draught"),
        (3, True, "direction"),
    ]
    # The load factors are 0.375, 0.25 and 1.0; the last is inferred from direction.
    cargo = values(
        run("draught_cargo_flux", reports, **tables),
        "capacity_energy_gj",
        "cargo_energy_gj",
    )
    assert cargo == [pytest.approx((3 * 42_300, 1.625 * 42_300))]
    audit = run("laden_direction_audit", reports, **tables)
    assert values(audit, "crossings", "compared", "agreeing_share", "verdict") == [
        (3, 2, 0.5, "too_few")
    ]


def test_missing_capacity_is_imputed_with_lower_median_of_class(run):
    register = [(n, "crude_tanker", 10 * n, None) for n in (2, 5, 6, 7)]
    missing_capacity = make_crossing_reports(
        2, 9, capacity_dwt=0
    ) + make_crossing_reports(3, 9, capacity_dwt=None)
    reports = (
        make_crossing_reports(1, 9)
        + missing_capacity
        + make_crossing_reports(4, 9, capacity_dwt=None, vessel_class="tug")
    )
    imputed_df = run("capacity_filled_flux", reports, vessel_register=register)
    columns = (
        "from_report",
        "from_register",
        "from_class",
        "unfilled",
        "laden_capacity_dwt",
    )
    assert values(imputed_df, *columns) == [(1, 1, 1, 1, 1000 + 20 + 50)]


def test_cargo_is_counted_once_until_next_ballast_crossing(run):
    reports = (
        make_crossing_reports(1, 1)
        + make_crossing_reports(1, 3, gate="h")
        + make_crossing_reports(1, 5, reach=-MILE)
        + make_crossing_reports(1, 7)
    )
    daily_df = run("network_unique_energy", reports, gates=TWO_GATES)
    assert values(daily_df, "laden_crossings", "voyages", "unique_energy_gj") == [
        (3, 2, pytest.approx(84_600))
    ]


def test_vessel_classes_are_not_normalized_and_unlisted_classes_have_no_energy(run):
    reports = make_crossing_reports(1, 9) + make_crossing_reports(
        2, 9, vessel_class="Crude_Tanker"
    )
    reports += make_crossing_reports(3, 9, vessel_class=None, capacity_dwt=None)
    by_class = values(
        run("flux_by_vessel_class", reports), "vessel_class", "capacity_dwt"
    )
    assert by_class == [(None, None), ("Crude_Tanker", 1000), ("crude_tanker", 1000)]
    totals = run(
        "commodity_flux_rollup",
        reports + make_crossing_reports(4, 72, vessel_class="tug"),
    ).filter("gate IS NULL")
    week_starts = date(2026, 7, 13), date(2026, 7, 20)
    assert values(totals, "week_start", "laden_crossings", "share_of_week") == [
        *(
            (week_starts[0], count, share)
            for count, share in [(1, 1.0), (2, 0.0), (3, 1.0)]
        ),
        *[(week_starts[1], 1, None)] * 2,
    ]


def test_first_seven_days_have_no_baseline_and_exactly_half_is_not_a_flow_drop(run):
    reports = make_daily_crossings([2] * 8 + [1, 0])
    outbound_df = run("flow_vs_baseline", reports).filter("direction = 'outbound'")
    flow = [
        row[1:] for row in values(outbound_df, "event_date", "flow_index", "status")
    ]
    assert flow == [(None, None)] * 7 + [(1.0, "level"), (0.5, "below"), (0.0, "below")]
    verdicts = [
        verdict
        for _, verdict in values(
            run("flow_or_coverage", reports), "event_date", "verdict"
        )
    ]
    assert verdicts == ["no_baseline"] * 7 + ["normal", "normal", "flow_drop"]


def test_partial_day_has_no_pace_after_data_cutoff(run):
    partial_day_df = run(
        "intraday_flow_pace", [*make_daily_crossings([1] * 8), report(7 * 24 + 8, MILE)]
    ).filter("event_date = '2026-07-24'")
    assert values(partial_day_df, "hour", "pace") == [
        (0, None),
        *((hour, 1.0) for hour in range(1, 8)),
    ]


def test_disruption_requires_two_days_strictly_below_half_of_interpolated_median(run):
    episodes = run(
        "disruption_episodes",
        make_daily_crossings([5, 0, 5, 2, 2, 5, 3, 5, 5, 5, 1, 0]),
    )
    columns = ("first_day", "normal_crossings", "crossings", "shortfall", "ongoing")
    assert values(episodes, *columns) == [(date(2026, 7, 27), 4.0, 1, 7.0, True)]


def test_gate_correlation_detects_one_day_lag_and_requires_three_days(run):
    pairs = run(
        "gate_flow_correlation",
        make_daily_crossings([1, 3, 2, 0]) + make_daily_crossings([0, 1, 3, 2], "h"),
        gates=TWO_GATES,
    )
    correlations = values(
        pairs.filter("lead_gate = 'g' AND lag_days <= 2"),
        "lag_days",
        "days",
        "correlation",
    )
    assert correlations == [(0, 4, 0.0), (1, 3, 1.0), (2, 2, None)]


def test_loitering_includes_buffer_edge_two_hour_gap_and_half_hour_duration(run):
    reports = make_crossing_reports(1, 9, reach=BUFFER) + make_crossing_reports(
        2, 9, 0.5 - SECOND, BUFFER
    )
    reports += make_crossing_reports(3, 9, takes=2, reach=0.0) + make_crossing_reports(
        4, 9, 2 + SECOND, BUFFER
    )
    assert values(
        run("lingering_episodes", reports), "mmsi", "reports", "side_changes"
    ) == [(1, 2, 1), (3, 2, 0)]


def test_position_is_stale_after_three_reports_at_three_knots(run):
    speeds_by_mmsi = {1: [3.0, None, 3.0, 3.0], 2: [3.0, 2.9, 102.3, 3.0]}
    reports = [
        report(100 * n, 0.1, mmsi=mmsi, sog=sog)
        for mmsi, speeds in speeds_by_mmsi.items()
        for n, sog in enumerate(speeds)
    ]
    assert values(run("stale_position_runs", reports), "mmsi", "reports") == [(1, 4)]


def test_track_is_interpolated_across_gaps_of_at_most_one_hour(run):
    resampled_df = run(
        "track_resample",
        make_crossing_reports(1, 2, takes=1, reach=1.0)
        + make_crossing_reports(2, 2, 1 + SECOND, 1.0),
    )
    interpolated_rows = [(1, latitude, True) for latitude in (-0.5, 0.0, 0.5)]
    assert values(resampled_df, "mmsi", "latitude", "interpolated") == [
        (1, -1, False),
        *interpolated_rows,
        (1, 1, False),
        (2, 1, False),
    ]


def test_vessel_is_waiting_if_last_report_of_hour_is_under_one_knot(run):
    reports = [
        report(0, 0.1, sog=9.0),
        report(1 - SECOND, 0.0, sog=0.9),
        report(0, 0.1, mmsi=2, sog=1.0),
    ]
    queue = run(
        "waiting_queue_hourly",
        [*reports, report(0, 0.1, mmsi=3, sog=0.0), report(0.5, 0.1, mmsi=3)],
    )
    assert values(queue, "hour_start", "side", "waiting_vessels") == [
        (at_hour(0), "on_line", 1)
    ]


def test_longest_coverage_gap_includes_start_and_end_of_day(run):
    coverage_df = run(
        "coverage_daily",
        [report(10, 0.1), report(10, 0.2), report(15, 0.1, mmsi=2), report(24, None)],
    )
    columns = (
        "raw_reports",
        "clean_reports",
        "vessels",
        "hours_covered",
        "longest_silence_seconds",
    )
    assert values(coverage_df, *columns) == [(1, 0, 0, 0, 86_400), (3, 2, 2, 2, 36_000)]


def test_observation_gap_is_over_half_an_hour_and_at_most_four_hours(run):
    intervals = [0.5, 0.5 + SECOND, 4, 4 + SECOND]
    reports = [
        row
        for n, interval in enumerate(intervals)
        for row in make_crossing_reports(n, 9, interval, sog=3.0)
    ] + make_crossing_reports(9, 9, 1, sog=2.9)
    assert values(
        run("observation_gaps", reports), "intervals", "gaps", "gap_seconds"
    ) == [(3, 2, 1_801 + 14_400)]
    assert values(
        run("reception_gap_grid", reports), "cell_y", "cell_x", "intervals", "gaps"
    ) == [(-1, 8, 3, 2)]


def test_region_bounds_are_inclusive_and_max_capacity_is_counted_once_per_vessel(run):
    reports = [
        report(0, 1.0),
        report(1, -1.0, capacity_dwt=1500),
        report(2, 1.001, mmsi=2),
    ]
    activity_df = run(
        "region_daily_activity", reports, sea_regions=[("box", -1.0, 1.0, 0.5, 0.6)]
    )
    assert values(activity_df, "reports", "vessels", "capacity_dwt") == [(2, 1, 1500)]


def test_legs_are_grouped_by_arrival_week_and_empty_weeks_are_included(run):
    reports = (
        make_crossing_reports(1, 60)
        + make_crossing_reports(1, 72, gate="h")
        + make_crossing_reports(2, 400)
        + make_crossing_reports(2, 410, gate="h")
    )
    weeks = values(
        run("network_shift_weekly", reports, gates=TWO_GATES),
        "week_start",
        "legs",
        "legs_change",
        "share",
    )
    assert weeks == [
        (date(2026, 7, 20), 1, None, 1.0),
        (date(2026, 7, 27), 0, -1, None),
        (date(2026, 8, 3), 1, 1, 1.0),
    ]


def test_grid_cell_indices_are_floored_for_negative_coordinates(run):
    cells = run("density_pyramid", [report(0, -0.5), report(24, -0.01)]).filter(
        "zoom <= 2"
    )
    counts = values(cells, "zoom", "cell_y", "cell_x", "vessels", "vessel_days")
    assert counts == [
        (0, -1, 0, 1, 2),
        (1, -1, 1, 1, 2),
        (2, -2, 2, 1, 1),
        (2, -1, 2, 1, 1),
    ]
