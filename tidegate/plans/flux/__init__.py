"""Queries for daily and weekly flux aggregates and their trends."""

from pyspark.sql import DataFrame, SparkSession
from tidegate.operators import cargo, flux, refined_crossings, trends
from tidegate.plans.inputs import Inputs
from tidegate.sources.arrivals import latest_arrival


def daily_flux(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate crossings, capacity and laden energy by gate and day."""
    return flux.daily_flux(Inputs(spark, folder).events())


def hardened_daily_flux(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily flux excluding duplicates, spikes, jitter, long gaps and vessels beyond the gate endpoints."""
    inputs = Inputs(spark, folder)
    return flux.daily_flux(
        refined_crossings.detect_robust_crossings(
            inputs.located_with_cargo(), inputs.gates
        )
    )


def network_total(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each day's active gates and their total laden energy."""
    return flux.network_total(daily_flux(spark, folder))


def network_unique_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily laden energy, deduplicating cargoes that cross multiple gates."""
    return cargo.compute_deduplicated_energy(Inputs(spark, folder).buffered_crossings())


def flux_by_vessel_class(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily crossings and capacity by direction and vessel class."""
    return flux.compute_flux_by_class(Inputs(spark, folder).events())


def commodity_flux_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up weekly laden energy by gate and commodity, with subtotals and shares."""
    return flux.compute_weekly_commodity_rollup(Inputs(spark, folder).events())


def capacity_filled_flux(spark: SparkSession, folder: str) -> DataFrame:
    """Compute laden flux with missing capacities imputed from the vessel register."""
    inputs = Inputs(spark, folder)
    return cargo.capacity_filled_flux(inputs.events(), inputs.vessel_register)


def draught_cargo_flux(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily cargo energy from draught, alongside the capacity-based upper estimate."""
    return cargo.estimate_cargo_flux(Inputs(spark, folder).events_with_draughts())


def flow_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily capacity per gate and direction with the mean of the preceding week."""
    inputs = Inputs(spark, folder)
    return trends.flow_vs_baseline(inputs.events(), inputs.calendar())


def intraday_flow_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each day's cumulative crossings by hour with the preceding week's same-hour mean."""
    inputs = Inputs(spark, folder)
    return trends.compute_intraday_pace(
        inputs.events(), inputs.calendar(), latest_arrival(inputs.telemetry)
    )


def disruption_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect consecutive days of abnormally low flow per gate, and compute the shortfall."""
    return trends.disruption_episodes(Inputs(spark, folder).daily_crossings())


def gate_flow_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the lagged correlation of daily crossings for each pair of gates."""
    inputs = Inputs(spark, folder)
    return trends.compute_flow_correlation(inputs.daily_crossings(), inputs.gates)
