"""Late-arriving reports and the restatements they cause in already released metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, explode, greatest, lit, when

from tidegate.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    time_bucket,
    utc_date,
    whole_seconds_between,
)
from tidegate.functions.values import sort_key
from tidegate.operators.crossings import (
    TRACK_KEY,
    to_crossing_events,
    located_reports,
    side_changes,
)
from tidegate.operators.flux import GATE_DAY_KEY, daily_flux
from tidegate.operators.sequences import SequenceSpec, with_running_max
from tidegate.operators.skew import SkewProfile, measure_skew

LATE_SECONDS = 2 * HOUR


def arrival_lateness(
    telemetry: DataFrame, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """Count reports that arrived early, late or out of order within their track, per gate and day."""
    skew = measure_skew(telemetry, "received_at")
    arrivals = skew.collapsed(
        telemetry.select(*TRACK_KEY, "received_at", "observed_at"), "received_at"
    )
    arrivals = skew.sliced(
        arrivals, "received_at", band=time_bucket("observed_at", MINUTE)
    )
    # Break ties by event time so that reports received together never count as out of order with each other.
    order = SequenceSpec(TRACK_KEY, "received_at", ("observed_at",), col("_slice"))
    delay = whole_seconds_between("observed_at", "received_at")
    copies = col("copies")
    return (
        with_running_max(arrivals, order, col("observed_at"), "newest")
        .groupBy("gate", utc_date("observed_at").alias("event_date"))
        .agg(
            F.sum(copies).alias("reports"),
            F.sum(when(delay < 0, copies).otherwise(0)).alias("clock_ahead"),
            F.sum(when(delay > late_seconds, copies).otherwise(0)).alias(
                "late_reports"
            ),
            F.max(delay).alias("max_delay_seconds"),
            F.sum(when(col("newest") > col("observed_at"), copies).otherwise(0)).alias(
                "out_of_order"
            ),
        )
    )


def _get_first_release_events(
    located: DataFrame, release_delay_seconds: int, skew: SkewProfile
) -> DataFrame:
    """Reconstruct each day's events as of its release time, for all days in one pass.

    A release includes that day's reports received by the cutoff. From earlier days it needs only one
    report per track: the latest one available at the cutoff, which may itself have missed its own release.
    """
    event_date = utc_date("observed_at")
    first_release = utc_date(add_seconds("received_at", -release_delay_seconds))
    on_time = first_release <= event_date
    on_time_reports = (
        located.filter(on_time).withColumn("release", event_date).drop("received_at")
    )

    # A report needs a predecessor in its own day's release ("asks") and can be one in later releases ("offers").
    report = sort_key(["observed_at"], ["latitude", "longitude", "distance_nm"])
    eligible_from = greatest(date_add(event_date, 1), first_release)
    is_lookup = col("role") == "asks"
    running_window = Window.partitionBy(*TRACK_KEY).orderBy("release")
    predecessors = (
        located.groupBy(*TRACK_KEY, eligible_from.alias("release"))
        .agg(F.max(report).alias("report"), F.max(on_time).alias("on_time"))
        .withColumn("role", explode(lit(["asks", "offers"])))
        .filter(~is_lookup | col("on_time"))
        .withColumn("release", date_sub("release", is_lookup.cast("int")))
        .withColumn(
            "report", F.max(when(~is_lookup, col("report"))).over(running_window)
        )
        .filter(is_lookup & col("report").isNotNull())
        .select(*TRACK_KEY, "release", "report.observed_at", "report.distance_nm")
    )
    available_reports = on_time_reports.unionByName(
        predecessors, allowMissingColumns=True
    )
    return to_crossing_events(
        side_changes(available_reports, also_by=["release"], skew=skew)
    )


def find_restated_days(
    telemetry: DataFrame, gates: DataFrame, release_delay_seconds: int = HOUR
) -> DataFrame:
    """Find gate-days whose crossings or energy changed after their release, `release_delay_seconds` past midnight."""

    def compute_daily_metrics(events: DataFrame, version: str) -> DataFrame:
        return daily_flux(events).select(
            *GATE_DAY_KEY,
            col("observed_crossings").alias(f"{version}_crossings"),
            col("observed_energy_gj").alias(f"{version}_energy_gj"),
        )

    located = located_reports(telemetry, gates, also=["received_at"])
    skew = measure_skew(telemetry)
    first_metrics = compute_daily_metrics(
        _get_first_release_events(located, release_delay_seconds, skew), "first"
    )
    final_metrics = compute_daily_metrics(
        to_crossing_events(side_changes(located.drop("received_at"), skew=skew)),
        "final",
    )
    return (
        first_metrics.join(final_metrics, GATE_DAY_KEY, "full")
        .fillna(0)
        .filter(
            "first_crossings != final_crossings OR first_energy_gj != final_energy_gj"
        )
        .select(
            *GATE_DAY_KEY,
            "first_crossings",
            "final_crossings",
            "first_energy_gj",
            "final_energy_gj",
        )
    )
