"""Tests for jobs that maintain stored tables: overwrite scope and idempotency."""

import json
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.building import (
    at_hour,
    get_file_mtimes,
    make_equator_gates,
    report,
    make_df,
    telemetry,
    values,
)
from tests.comparing import assert_same_rows, run_named_statement
from tidegate import schemas
from tidegate.jobs import dimensions, observations
from tidegate.operators.cleaning import clean_reports
from tidegate.operators.crossings import detect_crossing_events
from tidegate.operators.flux import MEASURES
from tidegate.sources.tables import Tables

SPECIAL_CHAR_NAME = "a/b=c"


def make_round_trip(gate: str = "g") -> list[dict]:
    """Build reports for a vessel that crosses outbound on 17 July and inbound on 18 July."""
    return [
        report(1, -0.1, gate=gate),
        report(2, 0.1, gate=gate),
        report(30, -0.1, gate=gate),
    ]


def test_rearchiving_a_chunk_does_not_drop_or_duplicate_rows(
    spark, odd_tables, tmp_path
):
    reports = Tables(spark, odd_tables).telemetry
    observations.archive_telemetry(reports, str(tmp_path))
    one_day = reports.filter(
        (col("received_at") >= at_hour(0)) & (col("received_at") < at_hour(24))
    )
    observations.archive_telemetry(one_day, str(tmp_path))
    archived = spark.read.parquet(str(tmp_path)).select(*reports.columns)
    assert (
        archived.exceptAll(reports).isEmpty() and reports.exceptAll(archived).isEmpty()
    )


def test_every_report_is_either_cleaned_or_quarantined(spark, odd_tables, tmp_path):
    inputs = Tables(spark, odd_tables)
    valid_count = sum(
        values(
            observations.clean_telemetry(inputs.telemetry, inputs.gates, str(tmp_path)),
            "copies",
        )
    )
    reason_counts = Counter(values(spark.read.parquet(str(tmp_path)), "reason"))
    assert reason_counts.keys() == {"unlisted_gate", "bad_position"}
    assert valid_count + reason_counts.total() == inputs.telemetry.count()


def test_malformed_delivery_lines_are_quarantined_with_reason(spark, tmp_path):
    # Synthetic lines mapped to their expected rejection reason. Each malformed line has one defect.
    lines = {
        'mmsi,"observed_at",vessel_class': None,
        '1,2026-07-17T01:00:00Z," a, ""b"" "': None,
        "": None,
        "2,2026-07-17T01:00:00Z": "field_count",
        "3,2026-07-17T24:00:00Z,x": "bad_observed_at",
        "4,2026-07-17T01:00:60Z,x": "bad_observed_at",
        " 5,2026-07-17T01:00:00Z,x": "bad_mmsi",
        '"",2026-07-17T01:00:00Z,x': "bad_mmsi",
    }
    rows = [
        ("d/g.csv", line_number, text)
        for line_number, text in enumerate(lines, start=1)
    ] + [("d/h.csv", 9, "x")]
    accepted = observations.scan_deliveries(
        make_df(spark, schemas.TELEMETRY_LINES, rows), str(tmp_path)
    )
    assert values(accepted, "gate", "observed_at", "vessel_class", "latitude") == [
        ("g", at_hour(1), ' a, "b" ', None)
    ]
    rejected = dict(values(spark.read.parquet(str(tmp_path)), "line_text", "reason"))
    assert rejected == {text: reason for text, reason in lines.items() if reason} | {
        "x": "no_header"
    }


def test_merge_deliveries_is_idempotent_and_skips_unaffected_partitions(
    spark, tmp_path
):
    gates = make_equator_gates(spark)
    path = f"{tmp_path}/observations"
    observations.store_observations(
        clean_reports(telemetry(spark, make_round_trip()), gates), path
    )
    mtimes_before = get_file_mtimes(f"{path}/observed_date=2026-07-18")
    csv_lines = [
        "observed_at,mmsi,latitude,longitude",
        "2026-07-17T01:00:00Z,1,-0.3,0.5",
        "2026-07-17T03:00:00Z,1,0.3,0.5",
    ]
    lines_df = make_df(
        spark,
        schemas.TELEMETRY_LINES,
        [("d/g.csv", *line) for line in enumerate(csv_lines, start=1)],
    )
    for expected_changes in (["updated", "kept", "inserted", "kept"], ["kept"] * 4):
        merged = observations.merge_deliveries(
            lines_df, gates, path, f"{tmp_path}/quarantine"
        )
        assert [
            change for _, change in values(merged, "observed_at", "change")
        ] == expected_changes
        stored = values(
            observations.get_observation_table(spark, path).read(),
            "observed_at",
            "latitude",
            "capacity_dwt",
        )
        assert stored == [
            (at_hour(1), -0.3, 1000),
            (at_hour(2), 0.1, 1000),
            (at_hour(3), 0.3, None),
            (at_hour(30), -0.1, 1000),
        ]
    assert get_file_mtimes(f"{path}/observed_date=2026-07-18") == mtimes_before


def test_in_place_registry_revision_is_idempotent(spark, odd_tables, tmp_path):
    inputs = Tables(spark, odd_tables)
    registry = inputs.gates
    for _ in range(2):
        registry = dimensions.revise_registry(
            registry, inputs.gate_revisions, f"{tmp_path}/g", f"{tmp_path}/q"
        )
        assert_same_rows(
            registry, run_named_statement(odd_tables, "gate_registry_upsert")
        )
    rejection_reasons = values(spark.read.parquet(f"{tmp_path}/q"), "verdict")
    assert rejection_reasons == [
        "bad_direction",
        "missing_coordinate",
        "out_of_range",
        "zero_length",
    ]


def test_upsert_vessels_handles_out_of_order_and_duplicate_batches(
    spark, odd_tables, tmp_path
):
    metadata = Tables(spark, odd_tables).vessel_metadata
    old = metadata.filter(col("reported_at") < at_hour(0))
    new = metadata.filter(col("reported_at") >= at_hour(0))
    stored = dimensions.upsert_vessels(spark, [new, old, old], f"{tmp_path}/vessels")
    assert_same_rows(stored, run_named_statement(odd_tables, "vessel_dimension_upsert"))
