"""Hand-computed test cases for gate geometry, crossing detection and energy estimation."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, now

from tests.building import make_equator_gates, report, make_df, telemetry, values
from tests.comparing import assert_same_rows
from tidegate import schemas
from tidegate.functions.geometry import destination, point
from tidegate.operators.crossings import detect_crossing_events
from tidegate.operators.energy import Cargo, estimate_vessel_energy
from tidegate.operators.flux import daily_flux, network_total
from tidegate.operators.gates import build_gate_metadata, compute_signed_distances
from tidegate.sources.tables import Tables, create_default_gates

TRACKS = {
    "one report": ([0.1], []),
    "one side": ([0.1, 0.2], []),
    "through a report on the line": ([-0.1, 0.0, 0.1], []),
    "through a missing position": ([-0.1, None, 0.1], []),
    "through a NaN": ([-0.1, math.nan, -0.1], []),
    "there and back": ([-0.1, 0.1, -0.1], ["outbound", "inbound"]),
    "too small to multiply": ([-1e-200, 1e-200], ["outbound"]),
}


def test_detects_expected_crossings_for_each_track(spark):
    reports = [
        report(hour, lat, gate=case)
        for case, (lats, _) in TRACKS.items()
        for hour, lat in enumerate(lats)
    ]
    events = detect_crossing_events(
        telemetry(spark, reports), make_equator_gates(spark, *TRACKS)
    )
    crossings = values(events, "timestamp", "gate", "direction")
    for case, (_, directions) in TRACKS.items():
        assert [
            direction for _, gate, direction in crossings if gate == case
        ] == directions, case


def test_crossing_spans_any_gap_and_uses_later_report_values(spark):
    reports = [
        report(-720, -0.1),
        report(23.9, 0.1, longitude=50.0, vessel_class="lng_carrier", capacity_dwt=10),
    ]
    events = detect_crossing_events(
        telemetry(spark, reports), make_equator_gates(spark)
    )
    assert values(events, "event_date", "laden", "commodity", "energy_gj") == [
        (date(2026, 7, 17), True, "lng", 480.0)
    ]


def test_reports_with_same_timestamp_are_ordered_by_position(spark):
    events = detect_crossing_events(
        telemetry(spark, [report(0, 0.1), report(0, -0.1)]),
        make_equator_gates(spark, laden="inbound"),
    )
    assert values(events, "direction", "laden") == [("outbound", False)]


def test_tracks_never_span_gates_or_vessels(spark):
    reports = [
        report(0, -0.1),
        report(1, 0.1, gate="h"),
        report(2, 0.1, mmsi=2),
        report(3, 0.1, gate="G"),
    ]
    assert detect_crossing_events(
        telemetry(spark, reports), make_equator_gates(spark, "g", "h")
    ).isEmpty()


def test_observations_without_class_and_capacity_are_counted(spark):
    observations = telemetry(spark, [report(0, -0.1), report(1, 0.1)]).drop(
        "vessel_class", "capacity_dwt"
    )
    flux = daily_flux(detect_crossing_events(observations, make_equator_gates(spark)))
    assert values(
        flux, "laden_crossings", "laden_capacity_dwt", "observed_energy_gj"
    ) == [(1, None, None)]


@pytest.mark.parametrize(
    ("definition", "complaint"),
    [
        (("h", 0.0, 0.0, 0.0, 1.0, "Outbound"), "laden direction"),
        (("h", 0.0, 0.0, 91.0, 1.0, "inbound"), "out of range"),
        (("h", 0.0, None, 0.0, 1.0, "inbound"), "missing coordinate"),
        (("g", 0.0, 0.0, 0.0, 1.0, "outbound"), "more than one definition"),
    ],
)
def test_rejects_invalid_gate_registry(spark, definition, complaint):
    with pytest.raises(ValueError, match=complaint):
        detect_crossing_events(
            telemetry(spark, []),
            make_equator_gates(spark).union(
                make_df(spark, schemas.GATES, [definition])
            ),
        )


def test_rejects_zero_length_gate_even_without_reports(spark):
    gates = make_df(spark, schemas.GATES, [("dot", 26.5, 56.2, 26.5, 56.2, "outbound")])
    with pytest.raises(ValueError, match="'dot' has zero length"):
        detect_crossing_events(telemetry(spark, []), gates)


def test_swapping_endpoints_negates_distances(spark, sample_tables):
    tables = Tables(spark, sample_tables)
    swapped_gates = tables.gates.toDF(
        "gate", "end_lat", "end_lon", "start_lat", "start_lon", "laden_direction"
    )
    negated_df = compute_signed_distances(tables.telemetry, swapped_gates).withColumn(
        "distance_nm", -col("distance_nm")
    )
    assert_same_rows(
        negated_df.drop("side"),
        compute_signed_distances(tables.telemetry, tables.gates).drop("side"),
    )


def test_duplicating_and_shuffling_reports_does_not_change_events(spark, odd_tables):
    tables = Tables(spark, odd_tables)
    duplicated_df = tables.telemetry.union(tables.telemetry).repartition(5)
    assert_same_rows(
        detect_crossing_events(duplicated_df, tables.gates),
        detect_crossing_events(tables.telemetry, tables.gates),
    )


def test_offset_along_outbound_bearing_is_on_outbound_side(spark, sample_tables):
    gates = Tables(spark, sample_tables).gates.union(create_default_gates(spark))
    offset_point = destination(
        point("lat", "lon"), col("outbound_bearing_deg"), lit(0.05)
    )
    offset_df = build_gate_metadata(gates).select("name", lit(1), now(), *offset_point)
    distances = compute_signed_distances(
        offset_df.toDF("gate", "mmsi", "observed_at", "latitude", "longitude"), gates
    )
    assert values(distances, "distance_nm") == pytest.approx(
        [3.0] * gates.count(), abs=0.01
    )


def test_energy_is_summed_exactly_and_rounded_half_up(spark):
    reports = [
        report(hour, lat, mmsi=mmsi, capacity_dwt=1)
        for mmsi in range(15)
        for hour, lat in enumerate((-1, 1))
    ]
    flux = daily_flux(
        detect_crossing_events(telemetry(spark, reports), make_equator_gates(spark))
    )
    assert values(flux, "observed_energy_gj") == [635]


def test_network_status_rounds_half_up_and_counts_only_active_gates(spark):
    daily_rows = [
        (date(2026, 7, 17), 150_000),
        (date(2026, 7, 17), 0),
        (date(2026, 7, 18), None),
    ]
    totals = network_total(
        make_df(spark, "event_date date, observed_energy_gj long", daily_rows)
    )
    assert values(totals, "status") == [
        "0 gates · 0.0 PJ observed on 2026-07-18",
        "1 gates · 0.2 PJ observed on 2026-07-17",
    ]


def test_cargo_factors_can_be_overridden(spark):
    reports = [
        report(0, 0.1, vessel_class=name)
        for name in (None, "bulk_carrier", "crude_tanker")
    ]
    estimates = estimate_vessel_energy(
        telemetry(spark, reports), {"bulk_carrier": Cargo("coal", 25.8)}
    )
    assert values(estimates, "commodity", "energy_gj") == [
        (None, None),
        ("coal", 25_800.0),
        ("unknown", 0.0),
    ]
