"""Traffic on the H3 hexagon grid, and the moves between neighbouring cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    lower,
    min_by,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from tidegate.functions.clock import HOUR, utc_date
from tidegate.functions.geometry import Point, great_circle_nm, point, position
from tidegate.functions.hexagons import hex_cell, hex_centre, shortest_edge_nm
from tidegate.operators.sequences import with_previous
from tidegate.operators.tracks import (
    TRACK_ORDER,
    FIX_COLUMNS,
    MAX_KNOTS,
    knots_between,
    seconds_since_previous,
)


def _interpolate_towards_previous(fraction: Column) -> Point:
    """Interpolate `fraction` of the way back to the previous report, crossing the antimeridian if that is shorter."""
    current = position()
    previous = position("previous")
    delta_lon = pmod(previous.lon - current.lon + 180, lit(360.0)) - 180
    return Point(
        current.lat + zeroifnull(fraction * (previous.lat - current.lat)),
        current.lon + zeroifnull(fraction * delta_lon),
    )


def compute_hex_flow(
    reports: DataFrame, resolution: int = 6, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Count daily `reports`, `moves` and `vessels` per H3 cell, with the cell's index and centre.

    A row with a `from_cell` counts the moves into `cell` from that neighbour. The row with a null `from_cell`
    holds the cell's totals: its reports, all moves into it, and all vessels that were in it.

    A vessel is assumed to travel straight between two cleaned reports if the time gap and implied speed
    are within limits. The segment is interpolated in steps shorter than any cell edge, so every
    cell change is a move between neighbours, even where the reports skip a cell.
    """
    is_plausible = (seconds_since_previous() <= max_gap_seconds) & (
        knots_between("previous", None) <= MAX_KNOTS
    )
    required_steps = (
        floor(
            great_circle_nm(position("previous"), position())
            / shortest_edge_nm(resolution)
        )
        + 1
    )
    step, steps = col("step"), col("steps")
    to_point = _interpolate_towards_previous(step / steps)
    from_point = _interpolate_towards_previous((step + 1) / steps)
    interpolated = (
        with_previous(reports, TRACK_ORDER, FIX_COLUMNS)
        .withColumn("steps", when(is_plausible, required_steps))
        .withColumn("step", explode(sequence(lit(0), zeroifnull(steps - 1))))
        .select(
            utc_date("observed_at").alias("event_date"),
            "mmsi",
            (step == 0).alias("is_report"),
            to_point.lat.alias("lat"),
            to_point.lon.alias("lon"),
            hex_cell(to_point, resolution).alias("cell"),
            hex_cell(from_point, resolution).alias("from_cell"),
        )
    )

    # Any point in a cell is enough to compute its centre.
    sample_point = [F.min("lat").alias("lat"), min_by("lon", "lat").alias("lon")]
    link_key = ["event_date", "cell", "from_cell"]
    per_vessel = interpolated.groupBy(*link_key, "mmsi").agg(
        count_if("is_report").alias("reports"),
        count_if(col("cell") != col("from_cell")).alias("moves"),
        *sample_point,
    )
    return (
        per_vessel.groupingSets([link_key, link_key[:2]], *link_key)
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("moves").alias("moves"),
            count_distinct("mmsi").alias("vessels"),
            *sample_point,
        )
        .filter(~col("from_cell").eqNullSafe(col("cell")))
        .withColumn("centre", hex_centre(point("lat", "lon"), resolution))
        .select(
            "event_date",
            lit(resolution).alias("resolution"),
            *(lower(F.hex(name)).alias(name) for name in ("cell", "from_cell")),
            *(
                F.round(f"centre.{name}", 6).alias(name)
                for name in ("latitude", "longitude")
            ),
            when(isnull("from_cell"), col("reports")).alias("reports"),
            "moves",
            "vessels",
        )
    )
