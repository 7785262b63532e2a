"""Tests for declared destinations: spelling variants, duplicate port names, ties and stale declarations."""

from tests.building import (
    at_hour,
    make_equator_gates,
    report,
    make_df,
    telemetry,
    values,
)
from tidegate.operators.crossings import detect_crossing_events
from tidegate.operators.destinations import (
    match_declared_ports,
    compute_destination_flux,
)


def test_laden_crossings_are_counted_once_by_latest_declaration(spark):
    reports = [
        report(hours, lat, mmsi=mmsi)
        for mmsi in range(1, 6)
        for hours, lat in [(0, -0.1), (1, 0.1), (2, -0.1)]
    ]
    ports = make_df(spark, "port_name string", [("Nö Quay",), ("Nö Quay",), (None,)])
    declarations = [
        (1, at_hour(-5), "nö quay @@"),
        (1, at_hour(0), ""),
        (2, at_hour(1), "NÖ QUAY"),
        (2, at_hour(1), "FOR ORDERS"),
        (3, at_hour(-5), "NÖ QUAY"),
        (3, at_hour(0), "FOR ORDERS"),
        (4, at_hour(-200), "NÖ QUAY"),
        (5, at_hour(1.5), "NÖ QUAY"),
        (5, at_hour(0), None),
    ]
    metadata = make_df(
        spark, "mmsi long, reported_at timestamp, destination string", declarations
    )
    events = detect_crossing_events(
        telemetry(spark, reports), make_equator_gates(spark)
    )
    flux = compute_destination_flux(events, match_declared_ports(metadata, ports))
    assert values(
        flux, "destination", "port_name", "laden_crossings", "laden_capacity_dwt"
    ) == [
        ("port", "Nö Quay", 2, 2000),
        ("undeclared", None, 2, 2000),
        ("unrecognised", None, 1, 1000),
    ]
