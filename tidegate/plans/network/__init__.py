"""Queries on the network of regions, ports and gates, and the fleets that use it."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs.fleets import merge_into_sketches
from tidegate.operators import destinations, network, sketches
from tidegate.plans.inputs import Inputs


def _legs(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return network.build_gate_legs(inputs.buffered_crossings(), inputs.gates)


def region_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate vessel count and tonnage by region and day."""
    inputs = Inputs(spark, folder)
    return network.compute_region_activity(
        inputs.clean("capacity_dwt"), inputs.sea_regions
    )


def port_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each vessel's port calls."""
    inputs = Inputs(spark, folder)
    return network.port_calls(inputs.clean(), inputs.ports)


def port_to_port_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Build the origin-destination matrix of voyages and tonnage between ports."""
    return network.compute_port_flows(
        port_calls(spark, folder), Inputs(spark, folder).vessel_register
    )


def port_importance_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each port's PageRank in the graph of observed voyages."""
    return network.compute_port_page_rank(
        port_calls(spark, folder), Inputs(spark, folder).ports
    )


def declared_destination_flux(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate weekly laden flux by gate and declared destination port."""
    inputs = Inputs(spark, folder)
    declared_ports = destinations.match_declared_ports(
        inputs.vessel_metadata, inputs.ports
    )
    return destinations.compute_destination_flux(inputs.events(), declared_ports)


def gate_to_gate_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic volume and transit time between consecutive gates."""
    return network.compute_gate_flows(_legs(spark, folder))


def network_shift_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute week-over-week traffic shifts between network links."""
    return network.compute_weekly_route_shift(_legs(spark, folder))


def gate_closure_detours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the routes that each gate's closure would lengthen or disconnect."""
    return network.compute_closure_detours(_legs(spark, folder))


def approx_distinct_vessels(spark: SparkSession, folder: str) -> DataFrame:
    """Write a compact sketch per gate and day, then estimate daily and weekly distinct vessel counts from them."""
    inputs = Inputs(spark, folder)
    daily_sketches = merge_into_sketches(
        inputs.telemetry, inputs.gates, f"{inputs.scratch('fleets')}/sketches"
    )
    return sketches.distinct_vessels(daily_sketches)


def approx_fleet_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of vessels common to each pair of gates."""
    inputs = Inputs(spark, folder)
    return sketches.estimate_fleet_overlap(inputs.telemetry, inputs.gates)
