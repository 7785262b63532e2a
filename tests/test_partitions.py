"""Tests that the partition count scales with input size to keep the data per task bounded."""

from pyspark.sql.functions import spark_partition_id

from tests.building import make_equator_gates, write_fleet_telemetry, values
from tidegate.operators import partitions
from tidegate.operators.cleaning import clean_tracks
from tidegate.operators.grids import density_pyramid
from tidegate.sources import files


def test_density_pyramid_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, capsys
):
    reports = write_fleet_telemetry(spark, tmp_path, vessels=200, hours=48)
    monkeypatch.setattr(
        partitions,
        "INPUT_BYTES_PER_TASK",
        files.estimate_input_bytes(reports) // 20 + 1,
    )
    cleaned = clean_tracks(reports, make_equator_gates(spark))
    assert (
        max(values(cleaned.groupBy(spark_partition_id()).count(), "count"))
        <= 200 * 48 / 10
    )

    cells = density_pyramid(cleaned)
    cells.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("REPARTITION_BY_NUM") == 2
        and plan.count("Exchange hashpartitioning") == 3
    )
    expected = [
        (zoom, 200 * 24, 200, 400) for zoom in range(7) for _ in ("north", "south")
    ]
    assert values(cells, "zoom", "reports", "vessels", "vessel_days") == expected


def test_partition_estimate_is_none_for_small_or_unknown_input_size(spark):
    assert partitions.estimate_partition_count(spark.range(10)) is None
    assert (
        partitions.estimate_partition_count(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id long")
        )
        is None
    )
