"""Aggregations of cleaned reports on latitude/longitude grids: flow fields, density and anchorages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    pmod,
    radians,
    sequence,
    shiftright,
    sin,
    stack,
    unix_date,
)

from tidegate.functions.clock import utc_date
from tidegate.functions.geometry import NM_PER_DEGREE, grid_cell
from tidegate.operators.graphs import connected_components
from tidegate.operators.joins import broadcast_if_small
from tidegate.operators.partitions import repartition_by_input_size
from tidegate.operators.tracks import STATIONARY_KNOTS
from tidegate.sources.storage import materialize

FLOW_CELLS_PER_DEGREE = 16
_CELL_KEY = ["cell_y", "cell_x"]

# A cell ID is cell_y * _ROW_STRIDE + cell_x, so IDs sort in (cell_y, cell_x) order.
_ROW_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
_BLOCK_BITS = 8


def _with_grid_cells(df: DataFrame, cells_per_degree: int) -> DataFrame:
    coordinates = {"cell_y": col("latitude"), "cell_x": col("longitude")}
    return df.withColumns(
        {
            name: grid_cell(degrees, cells_per_degree)
            for name, degrees in coordinates.items()
        }
    )


def compute_flow_field(
    reports: DataFrame, cells_per_degree: int = FLOW_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute daily traffic counts and mean velocity of moving vessels per cell. Opposite courses cancel out."""
    moving = reports.filter((col("sog") >= STATIONARY_KNOTS) & col("cog").isNotNull())
    return (
        _with_grid_cells(moving, cells_per_degree)
        .groupBy(utc_date("observed_at").alias("event_date"), *_CELL_KEY)
        .agg(
            count("*").alias("reports"),
            count_distinct("mmsi").alias("vessels"),
            F.round(avg(col("sog") * sin(radians("cog"))), 6).alias("east_knots"),
            F.round(avg(col("sog") * cos(radians("cog"))), 6).alias("north_knots"),
        )
    )


def trace_streamlines(
    field: DataFrame,
    cells_per_degree: int = FLOW_CELLS_PER_DEGREE,
    steps: int = 12,
    step_minutes: int = 10,
) -> DataFrame:
    """Trace a streamline from each `compute_flow_field` cell centre, stopping early if it leaves that day's field."""
    field = materialize(
        field.select("event_date", *_CELL_KEY, "east_knots", "north_knots")
    )
    lookup = broadcast_if_small(field)
    knots_per_degree = NM_PER_DEGREE * 60 / step_minutes
    lat, lon = col("latitude"), col("longitude")
    next_position = {
        "latitude": lat + col("north_knots") / knots_per_degree,
        "longitude": lon + col("east_knots") / (knots_per_degree * cos(radians(lat))),
    }

    streamlines = field.select(
        "event_date",
        col("cell_y").alias("seed_y"),
        col("cell_x").alias("seed_x"),
        ((col("cell_y") + 0.5) / cells_per_degree).alias("latitude"),
        ((col("cell_x") + 0.5) / cells_per_degree).alias("longitude"),
    )
    # Once a streamline leaves the field, the velocity lookup has no match and its remaining points are null.
    for step in range(steps):
        streamlines = streamlines.withColumns({f"lat_{step}": lat, f"lon_{step}": lon})
        with_velocity = _with_grid_cells(streamlines, cells_per_degree).join(
            lookup, ["event_date", *_CELL_KEY], "left"
        )
        streamlines = with_velocity.withColumns(next_position).select(
            *streamlines.columns
        )

    points = [(col(f"lat_{step}"), col(f"lon_{step}")) for step in range(steps)] + [
        (lat, lon)
    ]
    stack_args = (
        value
        for step, coordinates in enumerate(points)
        for value in (lit(step), *coordinates)
    )
    unpivoted = stack(lit(len(points)), *stack_args).alias(
        "step", "latitude", "longitude"
    )
    return streamlines.select("event_date", "seed_y", "seed_x", unpivoted).filter(
        lat.isNotNull()
    )


def density_pyramid(reports: DataFrame, max_zoom: int = 6) -> DataFrame:
    """Count reports, vessels and vessel-days per cell, at 2^zoom cells per degree for zooms 0 to `max_zoom`.

    Reports are counted once, at the finest zoom. That leaves at most 4^max_zoom cells per vessel, day and
    square degree, so one task can roll them up to coarser zooms by halving the cell indices. A task
    holds its vessels' cells for all zooms at once, so the partition count scales with the input size.
    """

    def cells_at_zoom(zoom: Column, names: list[str]) -> dict[str, Column]:
        return {
            name: call_function("shiftright", col(cell), max_zoom - zoom)
            for name, cell in zip(names, _CELL_KEY)
        }

    # Store a vessel's days in a cell as a bitmap, 64 days per row, instead of one row per day.
    day = unix_date("day")
    day_bit = call_function("shiftleft", lit(1).cast("long"), pmod(day, 64))
    square_key = ["square_y", "square_x"]
    vessel_cell_key = ["mmsi", *square_key, "zoom", *_CELL_KEY]
    total_reports = F.sum("reports").alias("reports")
    # Cleaned tracks are already partitioned by vessel and day, so this count needs no extra shuffle.
    max_zoom_counts = (
        _with_grid_cells(reports, 2**max_zoom)
        .groupBy(*_CELL_KEY, "mmsi", utc_date("observed_at").alias("day"))
        .agg(count("*").alias("reports"))
        .withColumns(cells_at_zoom(lit(0), square_key))
    )
    return (
        repartition_by_input_size(max_zoom_counts, "mmsi", *square_key)
        .withColumn("zoom", explode(sequence(lit(0), lit(max_zoom))))
        .withColumns(cells_at_zoom(col("zoom"), _CELL_KEY))
        .groupBy(*vessel_cell_key, shiftright(day, 6).alias("period"))
        .agg(total_reports, bit_or(day_bit).alias("days"))
        .groupBy(*vessel_cell_key)
        .agg(total_reports, F.sum(bit_count("days")).alias("days"))
        .groupBy("zoom", *_CELL_KEY)
        .agg(
            total_reports,
            count("*").alias("vessels"),
            F.sum("days").alias("vessel_days"),
        )
    )


def find_anchorage_clusters(
    reports: DataFrame, cells_per_degree: int = 64, min_vessels: int = 2
) -> DataFrame:
    """Cluster adjacent cells with at least `min_vessels` stationary vessels, keying each cluster by its minimum cell."""
    stationary = materialize(
        _with_grid_cells(
            reports.filter(col("sog") < STATIONARY_KNOTS), cells_per_degree
        )
        .groupBy(*_CELL_KEY, "mmsi")
        .agg(
            count("*").alias("reports"),
            F.sum("latitude").alias("lat_sum"),
            F.sum("longitude").alias("lon_sum"),
        )
    )
    dense_cells = (
        stationary.groupBy(*_CELL_KEY)
        .count()
        .filter(col("count") >= min_vessels)
        .select(*_CELL_KEY, (col("cell_y") * _ROW_STRIDE + col("cell_x")).alias("node"))
    )
    candidate_edges = dense_cells.withColumn(
        "other",
        explode(
            array(*(col("node") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
        ),
    )
    edges = candidate_edges.join(
        dense_cells.select(col("node").alias("other")), "other", "left_semi"
    )
    components = connected_components(
        edges, block=[shiftright(name, _BLOCK_BITS) for name in _CELL_KEY]
    )
    return (
        stationary.join(dense_cells.join(components, "node", "left"), _CELL_KEY)
        .groupBy(coalesce("component", "node"))
        .agg(
            *(min_by(name, "node").alias(name) for name in _CELL_KEY),
            count_distinct("node").alias("cells"),
            F.sum("reports").alias("reports"),
            count_distinct("mmsi").alias("vessels"),
            (F.sum("lat_sum") / F.sum("reports")).alias("latitude"),
            (F.sum("lon_sum") / F.sum("reports")).alias("longitude"),
        )
        .select(*_CELL_KEY, "cells", "reports", "vessels", "latitude", "longitude")
    )
