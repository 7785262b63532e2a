"""Queries that maintain the gate registry and the vessel dimension table."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs import dimensions
from tidegate.operators import gates
from tidegate.plans.inputs import Inputs
from tidegate.sources.arrivals import iter_arrival_batches


def gate_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation result for each proposed gate revision."""
    return gates.validate_revisions(Inputs(spark, folder).gate_revisions).select(
        "revision_id", "gate", "verdict"
    )


def gate_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the gate registry with all valid revisions applied, and quarantine invalid ones."""
    inputs = Inputs(spark, folder)
    output_folder = inputs.scratch("registry")
    return dimensions.revise_registry(
        inputs.gates,
        inputs.gate_revisions,
        f"{output_folder}/gates",
        f"{output_folder}/quarantine",
    )


def vessel_dimension_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert metadata batches in arrival order, keeping one current row per vessel."""
    inputs = Inputs(spark, folder)
    batches = iter_arrival_batches(inputs.vessel_metadata)
    return dimensions.upsert_vessels(
        spark, batches, f"{inputs.scratch('vessels')}/vessels"
    )
