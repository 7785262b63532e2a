"""Track analysis per gate and vessel: visit sessionization, loitering, position spikes and stale positions.

Inputs are cleaned reports, unique by gate, vessel and timestamp. Inputs named `located` also include the
`distance_nm` column added by `tidegate.operators.gates.with_gate_distance`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
    zeroifnull,
)

from tidegate.functions.clock import (
    HOUR,
    MINUTE,
    hours_between,
    seconds_between,
    time_bucket,
)
from tidegate.functions.geometry import great_circle_nm, opposite_sides, position, side
from tidegate.operators.crossings import TRACK_KEY
from tidegate.operators.sequences import (
    SequenceSpec,
    PairPredicate,
    summarize_runs,
    with_previous,
)

TRACK_ORDER = SequenceSpec(TRACK_KEY, "observed_at")
VESSEL_ORDER = SequenceSpec(("mmsi",), "observed_at", ties=("gate",))
FIX_COLUMNS = ("observed_at", "latitude", "longitude")

MAX_KNOTS = 50.0
UNDER_WAY_KNOTS = 3.0
STATIONARY_KNOTS = 1.0
NEAR_LINE_NM = 0.25
VISIT_GAP_SECONDS = 4 * HOUR


def within_seconds(seconds: int) -> PairPredicate:
    """Return a predicate that checks whether two reports are at most `seconds` apart."""
    return (
        lambda earlier, later: seconds_between(
            earlier["observed_at"], later["observed_at"]
        )
        <= seconds
    )


def seconds_since_previous() -> Column:
    """Return the seconds elapsed between the `previous` report and the current row."""
    return seconds_between("previous.observed_at", "observed_at")


def knots_between(earlier: str | None, later: str | None) -> Column:
    """Return the implied speed between two reports, each a struct column name or None for the current row."""
    time_cols = (
        f"{report}.observed_at" if report else "observed_at"
        for report in (earlier, later)
    )
    return try_divide(
        great_circle_nm(position(earlier), position(later)), hours_between(*time_cols)
    )


def is_spike(max_knots: float = MAX_KNOTS) -> Column:
    """Check whether the speeds to and from a report exceed `max_knots` while `previous` to `next` does not."""
    both_too_fast = (knots_between("previous", None) > max_knots) & (
        knots_between(None, "next") > max_knots
    )
    return (
        both_too_fast & (knots_between("previous", "next") <= max_knots)
    ).eqNullSafe(True)


def position_spikes(reports: DataFrame, max_knots: float = MAX_KNOTS) -> DataFrame:
    """Return single-report position outliers with their implied speeds."""
    return with_previous(
        reports, TRACK_ORDER, FIX_COLUMNS, is_spike(max_knots), and_next=True
    ).select(
        "gate",
        "mmsi",
        "observed_at",
        knots_between("previous", None).alias("knots_in"),
        knots_between(None, "next").alias("knots_out"),
    )


def _run_bounds() -> list[Column]:
    started_at = col("first.observed_at")
    ended_at = col("last.observed_at")
    return [
        col("gate"),
        col("mmsi"),
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
    ]


def sessionize_passages(
    located: DataFrame, max_gap_seconds: int = VISIT_GAP_SECONDS
) -> DataFrame:
    """Sessionize reports into gate visits with first, last and minimum distance and the transit outcome."""
    first_nm = col("first.distance_nm")
    last_nm = col("last.distance_nm")
    min_exprs = {"closest_nm": F.abs("distance_nm")}
    return summarize_runs(
        located,
        TRACK_ORDER,
        ["distance_nm"],
        within_seconds(max_gap_seconds),
        minima=min_exprs,
    ).select(
        *_run_bounds(),
        col("rows").alias("reports"),
        first_nm.alias("first_nm"),
        last_nm.alias("last_nm"),
        "closest_nm",
        when(opposite_sides(first_nm, last_nm), side(last_nm))
        .otherwise("no_transit")
        .alias("outcome"),
    )


def lingering_episodes(
    located: DataFrame,
    near_nm: float = NEAR_LINE_NM,
    max_gap_seconds: int = 2 * HOUR,
    min_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Detect episodes where a vessel stayed near the gate line, and count the side changes in each."""

    def is_near_line(report: Column) -> Column:
        return F.abs(report["distance_nm"]) <= near_nm

    episodes = summarize_runs(
        located,
        TRACK_ORDER,
        ["distance_nm"],
        continues=lambda a, b: is_near_line(a)
        & is_near_line(b)
        & within_seconds(max_gap_seconds)(a, b),
        keep=is_near_line(col("first"))
        & (seconds_between("first.observed_at", "last.observed_at") >= min_seconds),
        pair_counts={
            "side_changes": lambda a, b: opposite_sides(
                a["distance_nm"], b["distance_nm"]
            )
        },
    )
    return episodes.select(*_run_bounds(), col("rows").alias("reports"), "side_changes")


def stale_position_runs(reports: DataFrame, min_moving_reports: int = 3) -> DataFrame:
    """Detect runs of identical positions where the reported speed indicates the vessel was under way."""
    stale_runs = summarize_runs(
        reports,
        TRACK_ORDER,
        ["latitude", "longitude"],
        continues=lambda a, b: (a["latitude"] == b["latitude"])
        & (a["longitude"] == b["longitude"]),
        keep=col("moving") >= min_moving_reports,
        counts={"moving": col("sog") >= UNDER_WAY_KNOTS},
    )
    return stale_runs.select(
        *_run_bounds(),
        "first.latitude",
        "first.longitude",
        col("rows").alias("reports"),
    )


def resample(
    reports: DataFrame, tick_seconds: int = 15 * MINUTE, max_gap_seconds: int = HOUR
) -> DataFrame:
    """Linearly interpolate positions at a fixed interval. Gaps over `max_gap_seconds` are not filled."""
    last_tick = time_bucket("observed_at", tick_seconds)
    is_on_tick = timestamp_seconds(last_tick * tick_seconds) == col("observed_at")
    within_max_gap = seconds_since_previous() <= max_gap_seconds
    first_tick = when(
        within_max_gap, time_bucket("previous.observed_at", tick_seconds) + 1
    ).when(is_on_tick, last_tick)

    is_interpolated = col("tick_at") < col("observed_at")
    fraction = (
        seconds_between("previous.observed_at", "tick_at") / seconds_since_previous()
    )

    def interpolate(name: str) -> Column:
        start = col(f"previous.{name}")
        end = col(name)
        return (
            when(is_interpolated, start + fraction * (end - start))
            .otherwise(end)
            .alias(name)
        )

    return (
        with_previous(reports, TRACK_ORDER, FIX_COLUMNS, first_tick <= last_tick)
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .withColumn("tick_at", timestamp_seconds(col("tick") * tick_seconds))
        .select(
            "gate",
            "mmsi",
            "tick_at",
            interpolate("latitude"),
            interpolate("longitude"),
            is_interpolated.alias("interpolated"),
        )
    )


def compute_waiting_queue(hourly_located: DataFrame) -> DataFrame:
    """Aggregate stationary vessels and tonnage by gate, hour and side, from each vessel's last report of the hour."""
    return (
        hourly_located.filter(col("sog") < STATIONARY_KNOTS)
        .groupBy(
            "gate",
            col("period_start").alias("hour_start"),
            side(col("distance_nm")).alias("side"),
        )
        .agg(
            count("*").alias("waiting_vessels"),
            F.sum(zeroifnull("capacity_dwt")).alias("waiting_capacity_dwt"),
        )
    )
