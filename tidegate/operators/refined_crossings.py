"""Stricter crossing detection rules for cleaned reports with `distance_nm` and `laden` columns."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    zeroifnull,
)

from tidegate.functions.clock import HOUR
from tidegate.functions.geometry import Point, opposite_sides, position, side
from tidegate.operators.crossings import to_crossing_events
from tidegate.operators.energy import DEFAULT_ENERGY_FACTORS, EnergyFactors
from tidegate.operators.gates import join_gates, fraction_along_line
from tidegate.operators.sequences import SequenceSpec, with_previous
from tidegate.operators.tracks import (
    TRACK_ORDER,
    FIX_COLUMNS,
    MAX_KNOTS,
    NEAR_LINE_NM,
    VISIT_GAP_SECONDS,
    is_spike,
    knots_between,
    seconds_since_previous,
)


def _detect_side_changes(
    located: DataFrame,
    extra_columns: Sequence[str] = (),
    order: SequenceSpec = TRACK_ORDER,
) -> DataFrame:
    side_changed = opposite_sides(col("previous.distance_nm"), col("distance_nm"))
    return with_previous(
        located,
        order,
        ["observed_at", "distance_nm", *extra_columns],
        keep=side_changed,
    )


def _filter_outside_buffer(located: DataFrame, buffer_nm: float | Column) -> DataFrame:
    return located.filter(F.abs("distance_nm") > buffer_nm)


def _is_clear_of_buffer(buffer_nm: float) -> Column:
    """Return whether a report and both its neighbours are outside the buffer on the same side.

    Such a report cannot be part of a crossing. This covers most reports, so dropping them shrinks later shuffles.
    """
    distances = [
        zeroifnull(name)
        for name in ("previous.distance_nm", "distance_nm", "next.distance_nm")
    ]
    return (least(*distances) > buffer_nm) | (greatest(*distances) < -buffer_nm)


def _fraction_before_line() -> Column:
    previous_distance = col("previous.distance_nm")
    return try_divide(previous_distance, previous_distance - col("distance_nm"))


def _intersection_point() -> Point:
    """Return the point where the segment from the previous report to the current one intersects the gate line."""
    return Point(
        *(
            a + _fraction_before_line() * (b - a)
            for a, b in zip(position("previous"), position())
        )
    )


def buffered_crossings(
    located: DataFrame, buffer_nm: float = NEAR_LINE_NM
) -> DataFrame:
    """Detect crossings of a buffer around the gate line, so jitter and reports on the line neither add nor hide any."""
    return _detect_side_changes(_filter_outside_buffer(located, buffer_nm)).select(
        "gate",
        "mmsi",
        col("observed_at").alias("crossed_at"),
        col("previous.observed_at").alias("previous_at"),
        side(col("distance_nm")).alias("direction"),
        "laden",
        "vessel_class",
        "capacity_dwt",
    )


def interpolated_crossings(located: DataFrame, gates: DataFrame) -> DataFrame:
    """Interpolate each crossing's time and position, and flag whether it lies between the gate's endpoints."""
    intersection = _intersection_point()
    crossings = join_gates(
        _detect_side_changes(located, ["latitude", "longitude"]), gates
    ).select(
        "gate",
        "mmsi",
        col("previous.observed_at").alias("before_at"),
        col("observed_at").alias("after_at"),
        side(col("distance_nm")).alias("direction"),
        (_fraction_before_line() * seconds_since_previous()).alias("offset_seconds"),
        intersection.lat.alias("latitude"),
        intersection.lon.alias("longitude"),
        fraction_along_line(intersection).alias("gate_fraction"),
    )
    return crossings.withColumn("within_gate", col("gate_fraction").between(0, 1))


def detect_robust_crossings(
    located: DataFrame,
    gates: DataFrame,
    factors: EnergyFactors = DEFAULT_ENERGY_FACTORS,
) -> DataFrame:
    """Detect crossing events, excluding those due to spikes, jitter, long gaps or vessels beyond the gate's endpoints."""
    # A neighbour reachable at a plausible speed is not a spike, so it stays adjacent after spikes are removed.
    has_plausible_speeds = (knots_between("previous", None) <= MAX_KNOTS) & (
        knots_between(None, "next") <= MAX_KNOTS
    )
    is_candidate = (
        ~(_is_clear_of_buffer(NEAR_LINE_NM) & has_plausible_speeds) & ~is_spike()
    )
    candidates = with_previous(
        located, TRACK_ORDER, [*FIX_COLUMNS, "distance_nm"], is_candidate, and_next=True
    )
    side_changes = _detect_side_changes(
        _filter_outside_buffer(candidates.select(*located.columns), NEAR_LINE_NM),
        ["latitude", "longitude"],
    )
    is_valid_crossing = (
        (seconds_since_previous() <= VISIT_GAP_SECONDS)
        & (knots_between("previous", None) <= MAX_KNOTS)
        & fraction_along_line(_intersection_point()).between(0, 1)
    )
    return to_crossing_events(
        join_gates(side_changes, gates).filter(is_valid_crossing), factors
    )


def sweep_rule_parameters(
    located: DataFrame,
    gates: DataFrame,
    buffers_nm: Sequence[float] = (0.0, 0.1, 0.25, 0.5, 1.0),
    gap_limits_hours: Sequence[int] = (1, 4, 24),
) -> DataFrame:
    """Count buffered crossings per gate for every combination of buffer width and gap limit."""

    def explode_buffers(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "buffer_nm", explode(lit([float(width) for width in buffers_nm]))
        )

    def explode_gap_limits(df: DataFrame) -> DataFrame:
        return df.withColumn("max_gap_hours", explode(lit(list(gap_limits_hours))))

    is_candidate = ~_is_clear_of_buffer(max(buffers_nm))
    candidates = with_previous(
        located, TRACK_ORDER, ["distance_nm"], is_candidate, and_next=True
    ).select(*located.columns)
    per_buffer_order = replace(TRACK_ORDER, keys=(*TRACK_ORDER.keys, "buffer_nm"))
    side_changes = _detect_side_changes(
        _filter_outside_buffer(explode_buffers(candidates), col("buffer_nm")),
        order=per_buffer_order,
    )
    rule_key = ["gate", "buffer_nm", "max_gap_hours"]
    counts = (
        explode_gap_limits(side_changes)
        .filter(seconds_since_previous() <= col("max_gap_hours") * HOUR)
        .groupBy(*rule_key)
        .agg(count("*").alias("crossings"), count_if("laden").alias("laden_crossings"))
    )
    return (
        explode_gap_limits(explode_buffers(gates.select("gate")))
        .join(counts, rule_key, "left")
        .fillna(0)
    )
