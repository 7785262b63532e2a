"""Approximate aggregations using bounded-size sketches, built map-side before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from tidegate.functions.clock import utc_date
from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.operators.gates import filter_registered_gates, build_gate_pairs
from tidegate.operators.sequences import with_previous
from tidegate.operators.tracks import (
    TRACK_ORDER,
    VISIT_GAP_SECONDS,
    seconds_since_previous,
)
from tidegate.sources.storage import materialize

# A theta sketch retains the 2^14 smallest vessel id hashes, 128 KB at most. It is exact up to that many
# vessels and has a standard error of 0.8 percent above that. Unlike HyperLogLog, its estimate does not
# depend on the order in which rows and sketches are merged.
_SKETCH_LG_K = 14
_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
_RANK_ACCURACY = 2_000


def merge_sketches() -> Column:
    """Return an aggregate expression that unions the theta sketches in the `sketch` column."""
    return theta_union_agg("sketch", _SKETCH_LG_K)


def build_daily_vessel_sketches(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Build a theta `sketch` of vessel ids for each registered gate and day."""
    by_day = filter_registered_gates(telemetry, gates).groupBy(
        "gate", utc_date("observed_at").alias("event_date")
    )
    return by_day.agg(theta_sketch_agg("mmsi", _SKETCH_LG_K).alias("sketch"))


def distinct_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct vessel counts, per gate and across all gates (null `gate`)."""
    is_current_day = col("age") == 0
    return (
        sketches.groupingSets([GATE_DAY_KEY, ["event_date"]], *GATE_DAY_KEY)
        .agg(merge_sketches().alias("sketch"))
        .withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("gate", date_add("event_date", "age").alias("event_date"))
        .agg(
            F.max(when(is_current_day, theta_sketch_estimate("sketch"))).alias(
                "vessels_day"
            ),
            theta_sketch_estimate(merge_sketches()).alias("vessels_7d"),
        )
        .filter(col("vessels_day").isNotNull())
        .withColumn("vessels_7d", greatest("vessels_day", "vessels_7d"))
    )


def estimate_fleet_overlap(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Estimate vessel union and intersection counts for every gate pair, using one sketch per gate."""
    by_gate = filter_registered_gates(telemetry, gates).groupBy("gate")
    sketches = materialize(
        by_gate.agg(theta_sketch_agg("mmsi", _SKETCH_LG_K).alias("fleet"))
    )
    union_size = theta_sketch_estimate(theta_union("fleet_a", "fleet_b", _SKETCH_LG_K))
    intersection_size = theta_sketch_estimate(theta_intersection("fleet_a", "fleet_b"))
    return (
        build_gate_pairs(sketches, "gate_a", "gate_b")
        .filter("gate_a < gate_b")
        .join(sketches.toDF("gate_a", "fleet_a"), "gate_a")
        .join(sketches.toDF("gate_b", "fleet_b"), "gate_b")
        .select(
            "gate_a",
            "gate_b",
            union_size.alias("either_vessels"),
            least(intersection_size, union_size).alias("shared_vessels"),
        )
    )


def find_frequent_vessel_ids(
    telemetry: DataFrame, gates: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every id with at least `min_share` of its gate's rows, and none with less than half that share.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the rows. It is sized to keep
    the error well within a quarter of `min_share`, and the threshold is lowered by that quarter.
    """
    threshold = 0.75 * min_share
    top_k = round(2 / min_share)
    num_counters = round(40 / min_share)
    top_ids = call_function("approx_top_k", col("mmsi"), lit(top_k), lit(num_counters))
    return (
        filter_registered_gates(telemetry, gates)
        .groupBy("gate")
        .agg(top_ids.alias("ids"), count("*").alias("gate_reports"))
        .select(
            "gate", inline("ids").alias("mmsi", "estimated_reports"), "gate_reports"
        )
        .filter(col("estimated_reports") >= threshold * col("gate_reports"))
    )


def estimate_interval_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate quantiles of the seconds between a vessel's cleaned reports within a visit, per gate and day."""
    seconds = floor(seconds_since_previous())
    quantiles = percentile_approx(seconds, list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        with_previous(
            reports, TRACK_ORDER, ["observed_at"], keep=seconds <= VISIT_GAP_SECONDS
        )
        .groupBy("gate", utc_date("observed_at").alias("event_date"))
        .agg(count("*").alias("intervals"), quantiles.alias("quantiles"))
        .select(
            *GATE_DAY_KEY,
            "intervals",
            *(col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )
