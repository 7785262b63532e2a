"""Tests for the live flux table with batches above the broadcast threshold."""

import pyarrow.parquet as pq

from tests.building import make_equator_gates, report, telemetry
from tests.comparing import assert_same_rows
from tidegate.jobs import incremental
from tidegate.operators import joins
from tidegate.operators.crossings import detect_crossing_events
from tidegate.operators.flux import daily_flux
from tidegate.sources import arrivals
from tidegate.streaming.crossings import LiveDailyFlux


def test_large_batches_use_zstd_and_apply_late_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    monkeypatch.setattr(incremental, "SMALL_BATCH_ROWS", 2)
    on_time = [
        report(hour, latitude, mmsi=mmsi)
        for hour, latitude in ((1, -0.1), (50, 0.1))
        for mmsi in range(9)
    ]
    late = [report(2, 0.1, delay_hours=200, mmsi=mmsi) for mmsi in range(4)]
    reports = telemetry(spark, on_time + late)
    gates = make_equator_gates(spark)
    job = LiveDailyFlux(gates, str(tmp_path))
    arrivals.replay(reports, f"{tmp_path}/landing", job.writer, batches=2)
    assert_same_rows(
        job.results(spark), daily_flux(detect_crossing_events(reports, gates))
    )
    for subdir in ("landing", "history/reports"):
        footers = map(pq.read_metadata, (tmp_path / subdir).rglob("*.parquet"))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
