"""Refined cargo estimates for crossings, based on draughts, the vessel register and complete voyages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    when,
    zeroifnull,
)

from tidegate.functions.clock import HOUR, utc_date
from tidegate.functions.values import exact_sum, positive_or_null
from tidegate.operators.distributions import compute_median_bounds
from tidegate.operators.energy import DEFAULT_ENERGY_FACTORS, EnergyFactors, with_energy
from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.operators.network import CROSSING_ORDER
from tidegate.operators.sequences import as_of_join, with_previous
from tidegate.operators.skew import skew_aware_left_join
from tidegate.sources.storage import materialize

# Fractions of the design draught: the minimum for a laden vessel and the maximum for one in ballast.
LADEN_DRAUGHT_RATIO = 0.75
BALLAST_DRAUGHT_RATIO = 0.6


def is_laden_by_draught() -> Column:
    """Return whether `draught_m` reaches the laden fraction of `design_draught_m`, or null if either is unknown."""
    return col("draught_m") >= LADEN_DRAUGHT_RATIO * positive_or_null(
        "design_draught_m"
    )


def with_draughts(
    events: DataFrame,
    metadata: DataFrame,
    register: DataFrame,
    max_age_seconds: int = 48 * HOUR,
) -> DataFrame:
    """Add the vessel's latest `draught_m` within `max_age_seconds` and its `design_draught_m` to each crossing."""
    draughts = metadata.select(
        "mmsi",
        col("reported_at").alias("timestamp"),
        positive_or_null("draught_m").alias("draught_m"),
    ).dropna()
    events_with_draughts = as_of_join(
        materialize(events),
        draughts,
        "mmsi",
        "timestamp",
        ["draught_m"],
        max_age_seconds,
    )
    return skew_aware_left_join(
        events_with_draughts, register.select("mmsi", "design_draught_m")
    )


def draught_laden_state(events_with_draughts: DataFrame) -> DataFrame:
    """Classify the laden state of each crossing from `with_draughts` by draught, falling back to direction."""
    return events_with_draughts.select(
        "gate",
        "mmsi",
        "timestamp",
        "direction",
        "draught_m",
        col("laden").alias("laden_by_direction"),
        coalesce(is_laden_by_draught(), "laden").alias("laden"),
        when(is_laden_by_draught().isNull(), "direction")
        .otherwise("draught")
        .alias("laden_method"),
    )


def laden_direction_audit(
    events_with_draughts: DataFrame,
    min_compared: int = 20,
    share_threshold: float = 0.7,
) -> DataFrame:
    """Validate each gate's `laden_direction` against the draughts from `with_draughts`.

    Every laden metric depends on this setting, and no other check would detect that it is reversed.
    """
    agrees = is_laden_by_draught() == col("laden")
    agreeing_share = col("agreeing_share")
    verdict = (
        when(col("compared") < min_compared, "too_few")
        .when(agreeing_share >= share_threshold, "confirmed")
        .when(1 - agreeing_share >= share_threshold, "reversed")
        .otherwise("both_ways")
    )
    counts = events_with_draughts.groupBy("gate").agg(
        count("*").alias("crossings"),
        count(agrees).alias("compared"),
        avg(agrees.cast("int")).alias("agreeing_share"),
    )
    return counts.withColumn("verdict", verdict)


def estimate_cargo_flux(events_with_draughts: DataFrame) -> DataFrame:
    """Compute draught-based and capacity-based daily energy estimates from the output of `with_draughts`.

    The load factor is interpolated linearly from ballast draught to design draught, regardless of direction.
    If the draught is unknown, a vessel is assumed full in the laden direction and empty otherwise.
    """
    draught_ratio = col("draught_m") / positive_or_null("design_draught_m")
    load_factor = (
        when(draught_ratio.isNull(), col("laden").cast("double"))
        .when(draught_ratio <= BALLAST_DRAUGHT_RATIO, 0.0)
        .otherwise(
            least(
                (draught_ratio - BALLAST_DRAUGHT_RATIO) / (1 - BALLAST_DRAUGHT_RATIO),
                lit(1.0),
            )
        )
    )
    energy = zeroifnull("energy_gj")
    return events_with_draughts.groupBy(*GATE_DAY_KEY).agg(
        count("*").alias("crossings"),
        count(draught_ratio).alias("with_draught"),
        exact_sum(energy * col("laden").cast("double"))
        .cast("double")
        .alias("capacity_energy_gj"),
        exact_sum(energy * load_factor).cast("double").alias("cargo_energy_gj"),
    )


def capacity_filled_flux(
    events: DataFrame,
    register: DataFrame,
    factors: EnergyFactors = DEFAULT_ENERGY_FACTORS,
) -> DataFrame:
    """Compute daily laden flux, imputing missing values from the vessel register, then the class median."""
    registered = register.select(
        "mmsi",
        col("vessel_class").alias("registered_class"),
        positive_or_null("capacity_dwt").alias("from_register"),
    )
    class_medians = compute_median_bounds(
        registered.dropna(), ["registered_class"], "from_register"
    ).select(
        col("registered_class").alias("vessel_class"),
        col("lower_middle").alias("from_class"),
    )
    sources = ("from_report", "from_register", "from_class")
    source = coalesce(
        *(when(col(name).isNotNull(), name) for name in sources), lit("unfilled")
    )
    # Pre-aggregate events so that a shared MMSI contributes only a few rows per day to the joins.
    imputed = (
        events.filter("laden")
        .groupBy(
            *GATE_DAY_KEY,
            "mmsi",
            "vessel_class",
            positive_or_null("capacity_dwt").alias("from_report"),
        )
        .agg(count("*").alias("events"))
        .join(registered, "mmsi", "left")
        .withColumn("vessel_class", coalesce("vessel_class", "registered_class"))
        .join(class_medians, "vessel_class", "left")
        .withColumns(
            {
                "source": source,
                "capacity_dwt": col("events") * coalesce(*sources, lit(0)),
            }
        )
    )

    def count_events_for_source(name: str) -> Column:
        return F.sum(when(col("source") == name, col("events")).otherwise(0)).alias(
            name
        )

    return (
        with_energy(imputed, factors)
        .groupBy(*GATE_DAY_KEY)
        .agg(
            *map(count_events_for_source, (*sources, "unfilled")),
            F.sum("capacity_dwt").alias("laden_capacity_dwt"),
            exact_sum(zeroifnull("energy_gj")).cast("double").alias("energy_gj"),
        )
    )


def compute_deduplicated_energy(
    buffered_crossings: DataFrame, factors: EnergyFactors = DEFAULT_ENERGY_FACTORS
) -> DataFrame:
    """Compute daily laden energy across all gates, both gross and counting each voyage only at its first gate.

    A voyage is a sequence of consecutive laden crossings by one vessel. A ballast crossing ends it.
    """
    laden_crossings = with_previous(
        buffered_crossings, CROSSING_ORDER, ["laden"], keep=col("laden")
    )
    is_voyage_start = ~col("previous.laden").eqNullSafe(True)
    energy = zeroifnull("energy_gj")
    return (
        with_energy(laden_crossings, factors)
        .groupBy(utc_date("crossed_at").alias("event_date"))
        .agg(
            count("*").alias("laden_crossings"),
            exact_sum(energy).cast("double").alias("gross_energy_gj"),
            count_if(is_voyage_start).alias("voyages"),
            exact_sum(when(is_voyage_start, energy).otherwise(0))
            .cast("double")
            .alias("unique_energy_gj"),
        )
    )
