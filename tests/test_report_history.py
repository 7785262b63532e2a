"""Tests that a late batch of any size shuffles few historical reports."""

from tests.building import report, make_df, telemetry, values
from tidegate.operators import joins
from tidegate.operators.crossings import detect_crossing_events


def test_approx_semi_join_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id AS mmsi", "if(id = 7, NULL, 'g') AS gate")
    keys = [(mmsi, "g") for mmsi in range(0, 50_000, 100)] + [(7, None)]
    filtered_df = joins.approx_semi_join(
        df, make_df(spark, "mmsi int, gate string", keys), ["mmsi", "gate"]
    )
    actual = values(filtered_df, "mmsi", "gate")
    assert set(keys) <= set(actual) and len(actual) <= len(keys) + 5
