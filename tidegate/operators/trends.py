"""Daily time series analysis per gate: rolling baselines, disruptions and cross-gate correlation.

These operators work on one row per gate and day, so window partition size depends on the date range,
not on telemetry volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    collect_list,
    count,
    date_sub,
    explode,
    greatest,
    lit,
    median,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tidegate.functions.clock import HOUR, day_start, time_bucket, utc_date
from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.operators.gates import DIRECTIONS, build_gate_pairs

BASELINE_DAYS = 7


def build_gate_calendar(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Build a date spine with one row per registered `gate` and `event_date` in the telemetry's date range."""
    dates = telemetry.agg(
        sequence(utc_date(F.min("observed_at")), utc_date(F.max("observed_at")))
    ).scalar()
    return gates.select("gate", dates.alias("days")).select(
        "gate", explode("days").alias("event_date")
    )


def daily_crossings(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count `observed_crossings` per gate and calendar day, filling days without events with 0."""
    counts = events.groupBy(*GATE_DAY_KEY).agg(count("*").alias("observed_crossings"))
    return calendar.join(counts, GATE_DAY_KEY, "left").fillna(0)


def rolling_baseline(
    value_col: str, *partition_cols: str, days: int = BASELINE_DAYS
) -> Column:
    """Return the mean over the preceding `days` of a gapless daily series, or null until the window is full."""
    window = (
        Window.partitionBy(*partition_cols).orderBy("event_date").rowsBetween(-days, -1)
    )
    return when(count("*").over(window) == days, F.sum(value_col).over(window) / days)


def flow_vs_baseline(events: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare daily capacity per gate and direction with the mean of the preceding week."""
    keys = ["gate", "direction", "event_date"]
    capacity = col("capacity_dwt")
    baseline = col("baseline_dwt")
    status = (
        when(capacity > baseline, "above")
        .when(capacity < baseline, "below")
        .when(capacity == baseline, "level")
    )
    return (
        calendar.withColumn("direction", explode(lit(list(DIRECTIONS))))
        .join(
            events.groupBy(*keys).agg(F.sum(capacity).alias("capacity_dwt")),
            keys,
            "left",
        )
        .fillna(0)
        .withColumn(
            "baseline_dwt", rolling_baseline("capacity_dwt", "gate", "direction")
        )
        .withColumns({"flow_index": try_divide(capacity, baseline), "status": status})
    )


def compute_intraday_pace(
    events: DataFrame, calendar: DataFrame, as_of: Column
) -> DataFrame:
    """Compare each day's cumulative crossings through every UTC `hour` with the preceding week's same-hour mean.

    Unlike a comparison of daily totals, this is valid for a day that is still in progress.
    Hours that have not ended by the `as_of` timestamp (e.g. the latest arrival time) are excluded.
    """
    hour = pmod(time_bucket("timestamp", HOUR), 24).cast("int").alias("hour")
    running_total = F.sum(zeroifnull("count")).over(
        Window.partitionBy(*GATE_DAY_KEY).orderBy("hour")
    )
    return (
        calendar.withColumn("hour", explode(sequence(lit(0), lit(23))))
        .filter(
            time_bucket(day_start("event_date"), HOUR) + col("hour")
            < time_bucket(as_of, HOUR)
        )
        .join(
            events.groupBy(*GATE_DAY_KEY, hour).count(), [*GATE_DAY_KEY, "hour"], "left"
        )
        .select(*GATE_DAY_KEY, "hour", running_total.alias("crossings_so_far"))
        .withColumn(
            "usual_so_far", rolling_baseline("crossings_so_far", "gate", "hour")
        )
        .withColumn("pace", try_divide("crossings_so_far", "usual_so_far"))
    )


def disruption_episodes(
    series: DataFrame, threshold_ratio: float = 0.5, min_days: int = 2
) -> DataFrame:
    """Detect runs of days with `daily_crossings` below a fraction of the gate's median, and compute the shortfall."""
    gate_window = Window.partitionBy("gate")
    baseline = col("normal_crossings")
    return (
        series.withColumn(
            "normal_crossings", median("observed_crossings").over(gate_window)
        )
        .withColumn(
            "is_latest", col("event_date") == F.max("event_date").over(gate_window)
        )
        .filter(col("observed_crossings") < threshold_ratio * baseline)
        .withColumn(
            "spell",
            date_sub(
                "event_date", row_number().over(gate_window.orderBy("event_date"))
            ),
        )
        .groupBy("gate", "spell", baseline)
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            count("*").alias("days"),
            F.sum("observed_crossings").alias("crossings"),
            F.max("is_latest").alias("ongoing"),
        )
        .filter(col("days") >= min_days)
        .withColumn("shortfall", baseline * col("days") - col("crossings"))
        .select(
            "gate",
            "first_day",
            "last_day",
            baseline,
            "crossings",
            "shortfall",
            "ongoing",
        )
    )


def compute_flow_correlation(
    series: DataFrame, gates: DataFrame, max_lag_days: int = 7
) -> DataFrame:
    """Compute the lagged Pearson correlation of `daily_crossings` for each pair of gates."""
    sorted_series = sort_array(collect_list(struct("event_date", "observed_crossings")))
    counts = series.groupBy("gate").agg(
        sorted_series["observed_crossings"].cast("array<double>")
    )

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, value: acc + value)

    def co_moment(a: str, b: str) -> Column:
        return array_sum(
            zip_with(a, b, lambda p, q: (p - col(f"mean_{a}")) * (q - col(f"mean_{b}")))
        )

    lag, days = col("lag_days"), col("days")
    pearson = try_divide(
        co_moment("x", "y"), sqrt(co_moment("x", "x") * co_moment("y", "y"))
    )
    return (
        build_gate_pairs(gates, "lead_gate", "follow_gate")
        .join(counts.toDF("lead_gate", "leading"), "lead_gate", "left")
        .join(counts.toDF("follow_gate", "following"), "follow_gate", "left")
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag_days))))
        .withColumn("days", greatest(array_size("leading") - lag, lit(0)))
        .withColumns(
            {"x": F.slice("leading", 1, days), "y": F.slice("following", lag + 1, days)}
        )
        .withColumns(
            {
                f"mean_{name}": try_divide(array_sum(col(name)), days)
                for name in ("x", "y")
            }
        )
        .select(
            "lead_gate",
            "follow_gate",
            lag,
            days.cast("long").alias("days"),
            when(days >= 3, F.round(pearson, 6)).alias("correlation"),
        )
    )
