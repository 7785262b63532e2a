"""Queries that derive crossing events from telemetry and build the crossings dataset."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs import incremental, observations
from tidegate.operators import cargo, energy, gates, refined_crossings
from tidegate.plans.inputs import Inputs
from tidegate.sources import arrivals


def signed_gate_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each report's signed distance and side relative to its gate line."""
    inputs = Inputs(spark, folder)
    return gates.compute_signed_distances(inputs.telemetry, inputs.gates)


def enriched_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Write each report with its gate distance, the previous distance and the elapsed time."""
    inputs = Inputs(spark, folder)
    return observations.store_enriched(
        inputs.telemetry, inputs.gates, inputs.scratch("enriched")
    )


def energy_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each vessel's commodity and the energy content of a full cargo."""
    return energy.estimate_vessel_energy(Inputs(spark, folder).telemetry)


def crossings_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dataset incrementally from weekly arrival batches, counting added and retracted events."""
    inputs = Inputs(spark, folder)
    batches = arrivals.iter_weekly_batches(inputs.telemetry)
    return incremental.merge_weekly(batches, inputs.gates, inputs.scratch("crossings"))


def buffered_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Detect crossings of a buffer zone around the gate line, so position jitter is not counted."""
    return Inputs(spark, folder).buffered_crossings()


def interpolated_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate the time and position at which each crossing intersects the gate line."""
    inputs = Inputs(spark, folder)
    return refined_crossings.interpolated_crossings(inputs.located(), inputs.gates)


def crossing_rule_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of each gate's crossing count to buffer width and maximum gap."""
    inputs = Inputs(spark, folder)
    return refined_crossings.sweep_rule_parameters(inputs.located(), inputs.gates)


def draught_laden_state(spark: SparkSession, folder: str) -> DataFrame:
    """Refine each crossing's laden flag using the vessel's last reported draught."""
    return cargo.draught_laden_state(Inputs(spark, folder).events_with_draughts())
