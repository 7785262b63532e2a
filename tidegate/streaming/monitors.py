"""Streaming monitors for per-gate activity, vessel visits and feed health."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lead,
    try_divide,
)

from tidegate.functions.clock import (
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    seconds_between,
    whole_seconds_between,
)
from tidegate.functions.geometry import WORLD, position
from tidegate.operators.cleaning import null_if_unavailable
from tidegate.operators.crossings import TRACK_KEY
from tidegate.operators.gates import filter_registered_gates
from tidegate.operators.sequences import merge_spans, spans
from tidegate.operators.tracks import VISIT_GAP_SECONDS
from tidegate.streaming.settling import (
    MAX_OUT_OF_ORDER_SECONDS,
    ArrivalClock,
    SettlingJob,
    is_too_late,
)


class GateJob(SettlingJob):
    """Base class for jobs that process telemetry from the registered gates."""

    def __init__(
        self,
        gates: DataFrame,
        folder: str,
        disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS,
    ):
        super().__init__(folder, disorder_seconds)
        self.gates = gates


class ActivityWindows(GateJob):
    """Compute report count, exact distinct vessel count and mean speed per gate over a sliding window.

    The state has one row per open window and vessel.
    """

    window_seconds = HOUR
    slide_seconds = 15 * MINUTE

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        window = F.window(
            "observed_at",
            f"{self.window_seconds} seconds",
            f"{self.slide_seconds} seconds",
        )
        speed = null_if_unavailable("sog")
        return (
            filter_registered_gates(batch_df, self.gates)
            .groupBy("gate", window, "mmsi")
            .agg(
                count("*").alias("reports"),
                F.sum(speed).alias("sog_sum"),
                count(speed).alias("sog_count"),
            )
        )

    def evaluate(self, state_df: DataFrame, clock: ArrivalClock) -> DataFrame:
        is_final = col("window.end") <= clock.observed
        return state_df.groupBy(
            "gate", col("window.start").alias("window_start"), is_final.alias("settled")
        ).agg(
            F.sum("reports").alias("reports"),
            count_distinct("mmsi").alias("vessels"),
            try_divide(F.sum("sog_sum"), F.sum("sog_count")).alias("mean_sog"),
        )

    def retain(
        self, state_df: DataFrame, provisional_df: DataFrame, clock: ArrivalClock
    ) -> DataFrame:
        return state_df.filter(col("window.end") > clock.observed)


class GateVisits(GateJob):
    """Sessionize reports into visits per gate and vessel, extending, merging and closing them incrementally.

    The state has one row per open visit.
    """

    max_gap_seconds = VISIT_GAP_SECONDS

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return spans(
            filter_registered_gates(batch_df, self.gates),
            TRACK_KEY,
            "observed_at",
            self.max_gap_seconds,
        )

    def evaluate(self, state_df: DataFrame, clock: ArrivalClock) -> DataFrame:
        is_closed = seconds_between("ended_at", clock.observed) > self.max_gap_seconds
        visits_df = merge_spans(state_df, TRACK_KEY, self.max_gap_seconds)
        return visits_df.select(
            "gate",
            "mmsi",
            "started_at",
            "ended_at",
            "reports",
            is_closed.alias("settled"),
        )

    def retain(
        self, state_df: DataFrame, provisional_df: DataFrame, clock: ArrivalClock
    ) -> DataFrame:
        return provisional_df


class SilenceAlerts(GateJob):
    """Emit an alert for each outage in a gate's feed; `resumed_at` is null while the outage is ongoing.

    The state holds each gate's latest session of uninterrupted arrivals.
    """

    follows_observed_at = False
    max_silence_seconds = 3 * HOUR

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return spans(
            filter_registered_gates(batch_df, self.gates),
            ["gate"],
            "received_at",
            self.max_silence_seconds,
        )

    def evaluate(self, state_df: DataFrame, clock: ArrivalClock) -> DataFrame:
        gap_end = coalesce("resumed_at", clock.now)
        alerts_df = self._spells(state_df, clock.arrived).filter(
            seconds_between("ended_at", gap_end) > self.max_silence_seconds
        )
        return alerts_df.select(
            "gate",
            col("ended_at").alias("last_heard_at"),
            "resumed_at",
            whole_seconds_between("ended_at", gap_end).alias("silent_seconds"),
            "settled",
        )

    def retain(
        self, state_df: DataFrame, provisional_df: DataFrame, clock: ArrivalClock
    ) -> DataFrame:
        return self._spells(state_df, clock.arrived).filter(~col("settled"))

    def _spells(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        next_start = lead("started_at").over(
            Window.partitionBy("gate").orderBy("started_at")
        )
        sessions_df = merge_spans(
            state_df, ["gate"], self.max_silence_seconds
        ).withColumn("resumed_at", next_start)
        return sessions_df.withColumn(
            "settled", (col("resumed_at") <= watermark).eqNullSafe(True)
        )


class ArrivalHealth(GateJob):
    """Compute volume, latency and data quality metrics per gate and arrival hour, including the current hour.

    The state holds the aggregates for hours that are still open.
    """

    follows_observed_at = False

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        delay = whole_seconds_between("observed_at", "received_at")
        hourly_groups = filter_registered_gates(batch_df, self.gates).groupBy(
            "gate", floor_time("received_at", HOUR).alias("hour_start")
        )
        return hourly_groups.agg(
            count("*").alias("reports"),
            count_if(is_too_late()).alias("too_late"),
            count_if(delay < 0).alias("clock_ahead"),
            count_if(~WORLD.contains(position()).eqNullSafe(True)).alias(
                "bad_positions"
            ),
            F.max(delay).alias("max_delay_seconds"),
        )

    def evaluate(self, state_df: DataFrame, clock: ArrivalClock) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("reports", "too_late", "clock_ahead", "bad_positions")
        )
        hourly_df = state_df.groupBy("gate", "hour_start").agg(
            *sum_exprs, F.max("max_delay_seconds").alias("max_delay_seconds")
        )
        return hourly_df.withColumn(
            "settled", add_seconds("hour_start", HOUR) <= clock.arrived
        )

    def retain(
        self, state_df: DataFrame, provisional_df: DataFrame, clock: ArrivalClock
    ) -> DataFrame:
        return provisional_df
