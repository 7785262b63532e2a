"""Forecast daily crossings per gate as a baseline level times a day-of-week seasonal factor."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.sources.storage import materialize

# Prior strengths, in crossings. The first shrinks the network-wide weekday factors towards 1, and
# the second shrinks each gate's factors towards the network-wide ones.
_NETWORK_PRIOR = 100.0
_GATE_PRIOR = 200.0


def fit_weekday_profile(daily_counts: DataFrame) -> DataFrame:
    """Fit `predicted_crossings` for each `gate` and `weekday` from `daily_crossings`.

    Days far from the gate's median, beyond Poisson noise, are excluded as outages or disruptions.
    Weekday factors are Gamma-Poisson posterior means, so low-traffic gates shrink towards the network's.
    """
    count = col("observed_crossings")
    median = col("median")
    is_outlier = ~count.between(median / 2, median * 2) & (
        F.abs(count - median) > 3 * sqrt(median + 1)
    )
    gate_window = Window.partitionBy("gate")
    weekday_window = Window.partitionBy("weekday")

    def shrink_towards_prior(
        observed: Column,
        expected: Column,
        prior_mean: Column | float,
        prior_weight: float,
    ) -> Column:
        return (observed + prior_weight * prior_mean) / (expected + prior_weight)

    expected = col("level") * col("days")
    network_factor = shrink_towards_prior(
        F.sum("crossings").over(weekday_window),
        F.sum(expected).over(weekday_window),
        1.0,
        _NETWORK_PRIOR,
    )
    gate_factor = shrink_towards_prior(
        col("crossings"), expected, network_factor, _GATE_PRIOR
    )
    return (
        daily_counts.withColumn("median", F.median(count).over(gate_window))
        .withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .withColumn(
            "counted",
            when(~is_outlier & (weekday("event_date") == col("weekday")), count),
        )
        .groupBy("gate", "weekday")
        .agg(
            zeroifnull(F.sum("counted")).alias("crossings"),
            F.count("counted").alias("days"),
        )
        .withColumn(
            "level",
            try_divide(
                F.sum("crossings").over(gate_window), F.sum("days").over(gate_window)
            ),
        )
        .select(
            "gate",
            "weekday",
            F.round(col("level") * gate_factor, 6).alias("predicted_crossings"),
        )
    )


def backtest(daily_counts: DataFrame, held_out_days: int = 7) -> DataFrame:
    """Hold out the last days of `daily_crossings`, fit on the rest, and return observed and predicted counts."""
    days_before_end = datediff(
        F.max("event_date").over(Window.partitionBy("gate")), "event_date"
    )
    flagged_counts = materialize(daily_counts).withColumns(
        {"held_out": days_before_end < held_out_days, "weekday": weekday("event_date")}
    )
    return (
        flagged_counts.filter("held_out")
        .join(
            fit_weekday_profile(flagged_counts.filter(~col("held_out"))),
            ["gate", "weekday"],
            "left",
        )
        .select(*GATE_DAY_KEY, "observed_crossings", "predicted_crossings")
        .fillna(0.0)
    )
