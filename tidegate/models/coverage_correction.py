"""Correct gate crossing counts for coverage outages and transponder gaps.

Two kinds of missed crossings are estimated and added to the observed count:

- An **outage** is a gate-wide reporting gap too long to be due to chance. Crossings are imputed at the
  rate observed around the gap. A traffic disruption is not an outage, since waiting vessels still report.
- A **truncated visit** (`cut_short_visits`) ends while the vessel is approaching the gate line, or starts
  while it is moving away. Its crossing probability is estimated from that day's fully observed approaches.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    greatest,
    lead,
    least,
    sequence,
    sqrt,
    unix_seconds,
    when,
)

from tidegate.functions.clock import DAY, HOUR, day_start, utc_date
from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.operators.sequences import merge_spans, spans
from tidegate.sources.storage import materialize

# A reporting gap is an outage if it lasts an hour and at least this many crossings were expected during it.
_MIN_EXPECTED_IN_OUTAGE = 5.0
_CLEAR_APPROACH_NM = 1.0
_NEARBY_DAYS = 3
# Weight of the prior (the rate over nearby days), in days of observation.
_PRIOR_DAYS = 0.5


def _compute_outage_fractions(
    report_times: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Compute the fraction of each gate-day lost to outages."""
    gate_stats = daily_counts.groupBy("gate").agg(
        avg("observed_crossings").alias("per_day"),
        day_start(F.min("event_date")).alias("opens_at"),
        day_start(date_add(F.max("event_date"), 1)).alias("closes_at"),
    )
    bounds = gate_stats.select(
        "gate", explode(array("opens_at", "closes_at")).alias("observed_at")
    )
    timestamps = report_times.select(*bounds.columns).union(bounds)
    covered_spans = merge_spans(
        spans(timestamps, ["gate"], "observed_at", HOUR), ["gate"], HOUR
    )
    gap_start = unix_seconds("ended_at")
    gap_end = unix_seconds("resumed_at")
    midnight = unix_seconds(day_start("event_date"))
    return (
        covered_spans.withColumn(
            "resumed_at",
            lead("started_at").over(Window.partitionBy("gate").orderBy("started_at")),
        )
        .join(gate_stats, "gate")
        .filter((gap_end - gap_start) / DAY * col("per_day") >= _MIN_EXPECTED_IN_OUTAGE)
        .withColumn(
            "event_date",
            explode(sequence(utc_date("ended_at"), utc_date("resumed_at"))),
        )
        .groupBy(*GATE_DAY_KEY)
        .agg(
            (
                F.sum(least(gap_end, midnight + DAY) - greatest(gap_start, midnight))
                / DAY
            ).alias("outage_share")
        )
    )


def _count_visit_outcomes(passages: DataFrame) -> DataFrame:
    """Count the visits per gate-day that transited, turned back or were truncated."""
    approached, departed = (
        F.abs(col_name) - col("closest_nm") >= _CLEAR_APPROACH_NM
        for col_name in ("first_nm", "last_nm")
    )
    no_transit = col("outcome") == "no_transit"
    closest_at_endpoint = least(F.abs("first_nm"), F.abs("last_nm")) == col(
        "closest_nm"
    )
    return passages.groupBy("gate", utc_date("ended_at").alias("event_date")).agg(
        count_if(~no_transit).alias("transits"),
        count_if(no_transit & approached & departed).alias("turned_back"),
        count_if(no_transit & (approached | departed) & closest_at_endpoint).alias(
            "cut_short_visits"
        ),
    )


def estimate_corrected_flow(
    daily_counts: DataFrame,
    report_times: DataFrame,
    passages: DataFrame,
    confidence: float = 0.9,
) -> DataFrame:
    """Return `estimated_crossings` with lower and upper bounds for every day in `daily_crossings`.

    `report_times` holds the `gate` and `observed_at` of the usable reports. The bounds form an approximate
    interval at the given `confidence`, which collapses to the observed count on days with no missing data.
    """
    daily_counts = materialize(daily_counts)
    observed = col("observed_crossings")
    outage_share = col("outage_share")
    gate_window = Window.partitionBy("gate")
    rolling_window = gate_window.orderBy("event_date").rowsBetween(
        -_NEARBY_DAYS, _NEARBY_DAYS
    )

    def estimate_rate(window: WindowSpec) -> Column:
        covered_days = F.sum(1 - outage_share).over(window)
        return when(
            covered_days >= _PRIOR_DAYS, F.sum(observed).over(window) / covered_days
        )

    # The daily rate has a Gamma posterior, so the count missed during an outage is negative binomial.
    exposure = 1 - outage_share + _PRIOR_DAYS
    prior_rate = coalesce(
        estimate_rate(rolling_window),
        estimate_rate(gate_window),
        avg(observed).over(gate_window),
    )
    missed_in_outages = outage_share * (observed + _PRIOR_DAYS * prior_rate) / exposure
    transit_probability = (col("transits") + 0.5) / (
        col("transits") + col("turned_back") + 1
    )
    missed_in_truncated_visits = col("cut_short_visits") * transit_probability
    variance = missed_in_outages * (
        1 + outage_share / exposure
    ) + missed_in_truncated_visits * (1 - transit_probability)

    estimate = col("estimate")
    margin = NormalDist().inv_cdf((1 + confidence) / 2) * sqrt("variance")
    return (
        daily_counts.join(
            _compute_outage_fractions(report_times, daily_counts), GATE_DAY_KEY, "left"
        )
        .join(_count_visit_outcomes(passages), GATE_DAY_KEY, "left")
        .fillna(0)
        .withColumns(
            {
                "estimate": observed + missed_in_outages + missed_in_truncated_visits,
                "variance": variance,
            }
        )
        .select(
            *GATE_DAY_KEY,
            observed,
            F.round(outage_share, 6).alias("outage_share"),
            "cut_short_visits",
            F.round(estimate, 2).alias("estimated_crossings"),
            F.round(greatest(estimate - margin, observed), 2).alias("low_crossings"),
            F.round(estimate + margin, 2).alias("high_crossings"),
        )
    )
