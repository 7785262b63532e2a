"""Queries that aggregate traffic on spatial grids to map flow rather than individual vessels."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators import grids
from tidegate.operators.hex_flow import compute_hex_flow
from tidegate.plans.inputs import Inputs


def flow_field_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily traffic intensity and mean velocity per grid cell."""
    return grids.compute_flow_field(Inputs(spark, folder).clean("cog"))


def flow_streamlines(spark: SparkSession, folder: str) -> DataFrame:
    """Trace streamlines through each day's flow field."""
    return grids.trace_streamlines(flow_field_grid(spark, folder))


def density_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Compute traffic density per map cell at seven zoom levels."""
    return grids.density_pyramid(Inputs(spark, folder).clean())


def hex_cell_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily traffic per H3 cell and transitions between adjacent cells."""
    return compute_hex_flow(Inputs(spark, folder).clean())


def anchorage_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected areas with stationary vessels."""
    return grids.find_anchorage_clusters(Inputs(spark, folder).clean("sog"))
