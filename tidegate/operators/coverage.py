"""Coverage metrics per gate, used to distinguish changes in traffic from changes in reception."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    size,
    try_divide,
    when,
)

from tidegate.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    day_start,
    seconds_between,
    time_bucket,
    utc_date,
)
from tidegate.functions.geometry import (
    WORLD,
    great_circle_nm,
    grid_cell,
    opposite_sides,
    position,
)
from tidegate.operators.crossings import (
    detect_crossing_events,
    located_reports,
    side_changes,
)
from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.operators.sequences import with_previous
from tidegate.operators.tracks import (
    TRACK_ORDER,
    MAX_KNOTS,
    UNDER_WAY_KNOTS,
    VISIT_GAP_SECONDS,
    seconds_since_previous,
)
from tidegate.operators.trends import (
    rolling_baseline,
    daily_crossings,
    build_gate_calendar,
)
from tidegate.sources.storage import materialize

# A longer interval between a moving vessel's reports counts as an observation gap.
GAP_SECONDS = 30 * MINUTE


def _with_event_date(reports: DataFrame) -> DataFrame:
    return reports.withColumn("event_date", utc_date("observed_at"))


def _compute_reception_stats(valid_reports: DataFrame) -> DataFrame:
    """Compute hours covered and the longest gap. Sorts only distinct seconds, at most 86,400 per gate and day."""
    second = col("second")
    gap_duration = second - lag(second, 1, 0.0).over(
        Window.partitionBy(*GATE_DAY_KEY).orderBy(second)
    )
    hour = floor(second / HOUR).cast("int")
    return (
        valid_reports.select(
            *GATE_DAY_KEY,
            seconds_between(day_start("event_date"), "observed_at").alias("second"),
        )
        .distinct()
        .withColumn("silence", gap_duration)
        .groupBy(*GATE_DAY_KEY)
        .agg(
            size(collect_set(hour)).cast("long").alias("hours_covered"),
            floor(greatest(F.max("silence"), DAY - F.max(second))).alias(
                "longest_silence_seconds"
            ),
        )
    )


def compute_daily_coverage(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Compute crossing, report and vessel counts, hours covered and the longest gap for every gate and day.

    One telemetry scan detects crossings. A second aggregates each track and hour before the shuffle into a
    report count and the distinct timestamps with a valid position, from which all other metrics are derived.
    """
    valid_timestamp = when(WORLD.contains(position()), col("observed_at"))
    hourly_stats = materialize(
        _with_event_date(telemetry)
        .groupBy(*GATE_DAY_KEY, "mmsi", time_bucket("observed_at", HOUR).alias("hour"))
        .agg(F.count("*").alias("reports"), collect_set(valid_timestamp).alias("times"))
    )
    counts = hourly_stats.groupBy(*GATE_DAY_KEY).agg(
        F.sum("reports").alias("raw_reports"),
        F.sum(size("times")).alias("clean_reports"),
        count_distinct(when(size("times") > 0, col("mmsi"))).alias("vessels"),
    )
    calendar = build_gate_calendar(
        hourly_stats.select(day_start("event_date").alias("observed_at")), gates
    )
    return (
        daily_crossings(detect_crossing_events(telemetry, gates), calendar)
        .join(counts, GATE_DAY_KEY, "left")
        .join(
            _compute_reception_stats(
                hourly_stats.withColumn("observed_at", explode("times"))
            ),
            GATE_DAY_KEY,
            "left",
        )
        .fillna({"longest_silence_seconds": DAY})
        .fillna(0)
    )


def flow_or_coverage(
    coverage: DataFrame, drop_threshold: float = 0.5, surge_threshold: float = 2.0
) -> DataFrame:
    """Classify each day from `compute_daily_coverage` against the prior week. Coverage drops take precedence."""

    def ratio_to_baseline(name: str) -> Column:
        return try_divide(name, rolling_baseline(name, "gate"))

    flow_ratio = col("flow_ratio")
    coverage_ratio = col("coverage_ratio")
    ratios = coverage.select(
        *GATE_DAY_KEY,
        ratio_to_baseline("observed_crossings").alias("flow_ratio"),
        ratio_to_baseline("hours_covered").alias("coverage_ratio"),
    )
    return ratios.withColumn(
        "verdict",
        when(flow_ratio.isNull() | coverage_ratio.isNull(), "no_baseline")
        .when(coverage_ratio < drop_threshold, "coverage_drop")
        .when(flow_ratio < drop_threshold, "flow_drop")
        .when(flow_ratio > surge_threshold, "flow_surge")
        .otherwise("normal"),
    )


def _get_under_way_intervals(reports: DataFrame, *extra_columns: str) -> DataFrame:
    """Return reports that follow an under-way report in a visit; `previous` has its time and `extra_columns`."""
    is_under_way = (seconds_since_previous() <= VISIT_GAP_SECONDS) & (
        col("previous.sog") >= UNDER_WAY_KNOTS
    )
    return with_previous(
        reports, TRACK_ORDER, ["observed_at", "sog", *extra_columns], keep=is_under_way
    )


def observation_gaps(
    located_reports: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Summarize daily observation gaps of moving vessels within visits, including gaps that span a crossing."""
    interval_seconds = seconds_since_previous()
    intervals = _get_under_way_intervals(located_reports, "distance_nm")
    is_gap = interval_seconds > gap_seconds
    is_crossing = opposite_sides(col("previous.distance_nm"), col("distance_nm"))
    return (
        _with_event_date(intervals)
        .groupBy(*GATE_DAY_KEY)
        .agg(
            F.count("*").alias("intervals"),
            count_if(is_gap).alias("gaps"),
            F.sum(when(is_gap, floor(interval_seconds)).otherwise(0)).alias(
                "gap_seconds"
            ),
            count_distinct(when(is_gap, col("mmsi"))).alias("vessels_with_gaps"),
            count_if(is_gap & is_crossing).alias("gaps_across_line"),
        )
    )


def build_reception_grid(
    reports: DataFrame, cells_per_degree: int = 16, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Aggregate moving vessels' gaps between cleaned reports by the grid cell of the last known position.

    Gaps from many vessels in a cell suggest a receiver problem; gaps from one suggest a transponder problem.
    """
    previous_position = position("previous")
    is_gap = seconds_since_previous() > gap_seconds
    return (
        _get_under_way_intervals(reports, "latitude", "longitude")
        .groupBy(
            grid_cell(previous_position.lat, cells_per_degree).alias("cell_y"),
            grid_cell(previous_position.lon, cells_per_degree).alias("cell_x"),
            "mmsi",
        )
        .agg(F.count("*").alias("intervals"), count_if(is_gap).alias("gaps"))
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum("intervals").alias("intervals"),
            F.sum("gaps").alias("gaps"),
            F.count("*").alias("vessels"),
            count_if(col("gaps") > 0).alias("vessels_with_gaps"),
        )
        .withColumn("gap_share", col("gaps") / col("intervals"))
    )


def crossing_confidence(
    telemetry: DataFrame, gates: DataFrame, long_gap_seconds: int = HOUR
) -> DataFrame:
    """Count daily crossings by confidence grade, based on the plausibility of each pair of reports."""
    interval_seconds = seconds_since_previous()
    is_too_fast = (interval_seconds == 0) | (
        great_circle_nm(position("previous"), position())
        > MAX_KNOTS * interval_seconds / HOUR
    )
    grade = (
        when(
            ~(WORLD.contains(position("previous")) & WORLD.contains(position())),
            "bad_position",
        )
        .when(is_too_fast, "too_fast")
        .when(interval_seconds > long_gap_seconds, "long_gap")
        .otherwise("confident")
    )
    grades = ("bad_position", "too_fast", "long_gap", "confident")
    counts = {name: count_if(col("grade") == name) for name in grades}
    return (
        _with_event_date(side_changes(located_reports(telemetry, gates)))
        .withColumn("grade", grade)
        .groupBy(*GATE_DAY_KEY)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            (counts["confident"] / F.count("*")).alias("confident_share"),
        )
    )
