"""Tests that merging deliveries and the feed requires minimal shuffling of stored reports."""

from tests.building import at_hour, make_equator_gates, report, telemetry, values
from tidegate.jobs.provenance import combine_report_sources
from tidegate.operators.deliveries import (
    REPORT_KEY,
    REPORT_VALUE_COLUMNS,
    upsert_corrections,
)


def test_feed_fills_gaps_without_shuffling_merged_reports(spark, capsys):
    stored = telemetry(spark, [report(1, 0.1), report(1, 0.2, mmsi=None)])
    merged = stored.selectExpr(
        *REPORT_KEY, *REPORT_VALUE_COLUMNS, "if(mmsi = 1, 'kept', 'updated') AS change"
    )
    feed = telemetry(
        spark,
        [report(1, -0.1), report(1, -0.2, mmsi=None), report(2, 0.4), report(2, 0.3)],
    )
    combined = combine_report_sources(merged, feed, make_equator_gates(spark))
    assert values(combined, "latitude", "source") == [
        (0.1, "telemetry"),
        (0.2, "delivery"),
        (0.3, "feed"),
    ]
    combined.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_upsert_corrections_uses_single_shuffle_by_day(spark, capsys):
    stored = telemetry(
        spark, [report(1, 0.1), report(1, 0.1), report(2, 0.2), report(3, 0.3)]
    )
    incoming = [
        report(1, 0.5, capacity_dwt=None),
        report(2, 0.2, vessel_class=None),
        report(30, 0.6),
    ]
    merged = upsert_corrections(
        stored, telemetry(spark, incoming).select(*REPORT_KEY, *REPORT_VALUE_COLUMNS)
    )
    assert values(merged, "observed_at", "latitude", "capacity_dwt", "change") == [
        *[(at_hour(1), 0.5, 1000, "updated")] * 2,
        (at_hour(2), 0.2, 1000, "kept"),
        (at_hour(3), 0.3, 1000, "kept"),
        (at_hour(30), 0.6, 1000, "inserted"),
    ]
    merged.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(day") == 1
