"""Tests for the H3 hexagonal grid and the flow between its cells."""

from collections import Counter

import pytest
from pyspark.sql.functions import asin, col, degrees, lit, struct

from tests.building import report, telemetry, values
from tests.comparing import run_named_statement
from tidegate.functions.geometry import (
    Point,
    destination,
    great_circle_nm,
    point,
    position,
)
from tidegate.functions.hexagons import hex_cell, hex_centre, shortest_edge_nm
from tidegate.operators.hex_flow import compute_hex_flow
from tidegate.plans.maps import hex_cell_flow


@pytest.mark.parametrize(
    ("lat", "lon", "resolution", "index"),
    [
        (37.3615593, -122.0553238, 7, 0x87283472BFFFFFF),
        (37.775938728915946, -122.41795063018799, 9, 0x8928308280FFFFF),
        (40.689167, -74.044444, 10, 0x8A2A1072B59FFFF),
        (20.0, 123.0, 2, 0x824B9FFFFFFFFFF),
        (0.0, 0.0, 15, 0x8F754E64992D6D8),
        (90.0, 0.0, 0, 0x8001FFFFFFFFFFF),
    ],
)
def test_hex_cell_matches_known_index(spark, lat, lon, resolution, index):
    assert (
        spark.range(1)
        .select(hex_cell(Point(lit(lat), lit(lon)), resolution))
        .first()[0]
        == index
    )


def test_hex_centre_matches_known_coordinates(spark):
    centre = (
        spark.range(1)
        .select(hex_centre(Point(lit(37.3615593), lit(-122.0553238)), 5))
        .first()[0]
    )
    assert tuple(centre) == pytest.approx((37.34579337536848, -121.97637597255124))


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_grid_tiles_globe_with_hexagons_and_twelve_pentagons(spark, resolution):
    num_points = 1_500_000
    lat = degrees(asin((2 * col("id") + 1) / num_points - 1))
    lattice = spark.range(num_points).select(
        "id", lat.alias("lat"), (col("id") * 137.50776405 % 360 - 180).alias("lon")
    )
    origin = point("lat", "lon")
    nearby = destination(
        origin, col("id") * 67.7, lit(shortest_edge_nm(resolution) / 60)
    )
    pairs = lattice.select(
        hex_cell(origin, resolution).alias("cell"),
        hex_cell(nearby, resolution).alias("other"),
    )
    neighbour_counts = pairs.where("cell != other").distinct().groupBy("cell").count()
    assert Counter(values(neighbour_counts, "count")) == {
        5: 12,
        6: 120 * 7**resolution - 10,
    }


def test_leg_across_antimeridian_yields_moves_between_adjacent_cells(spark):
    leg_reports = [report(0, 10.0, longitude=179.8), report(1, 10.1, longitude=-179.85)]
    flow = compute_hex_flow(
        telemetry(spark, [*leg_reports, report(1.1, 50.0), report(9, 50.2)])
    )
    cells = flow.where("from_cell IS NULL")
    moves = flow.where("from_cell IS NOT NULL")
    assert sum(values(cells, "reports")) == 4
    assert moves.count() == cells.count() - 3 >= 5

    origins = cells.select(
        col("cell").alias("from_cell"), struct("latitude", "longitude").alias("origin")
    )
    distances = moves.join(origins, "from_cell").withColumn(
        "nm", great_circle_nm(position("origin"), position())
    )
    assert all(2.5 < nm < 3.9 for nm in values(distances, "nm"))


def test_hex_flow_report_and_move_totals_reconcile(spark, tables):
    flow = hex_cell_flow(spark, tables).toPandas()
    totals = flow[flow.from_cell.isna()]
    moves = flow[flow.from_cell.notna()]
    assert (
        totals.reports.sum() == run_named_statement(tables, "clean_telemetry").num_rows
    )
    assert not flow.duplicated(["event_date", "cell", "from_cell"]).any()
    inbound_totals = totals[totals.moves > 0].set_index(["event_date", "cell"]).moves
    assert (
        moves.groupby(["event_date", "cell"]).moves.sum().to_dict()
        == inbound_totals.to_dict()
    )
