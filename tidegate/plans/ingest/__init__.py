"""Ingestion queries for feed messages, delivered CSV files and the raw archive."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs import observations, provenance
from tidegate.plans.inputs import Inputs
from tidegate.sources import observation_csv


def telemetry_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse delivered CSV lines into typed telemetry and quarantine invalid lines."""
    inputs = Inputs(spark, folder)
    return observations.scan_deliveries(
        inputs.telemetry_lines, inputs.scratch("quarantine")
    )


def clean_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate valid reports by gate, vessel and timestamp, and quarantine invalid ones."""
    inputs = Inputs(spark, folder)
    return observations.clean_telemetry(
        inputs.telemetry, inputs.gates, inputs.scratch("quarantine")
    )


def telemetry_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned reports, then merge in CSV deliveries to backfill gaps and correct positions."""
    inputs = Inputs(spark, folder)
    output_folder = inputs.scratch("backfill")
    table_path = f"{output_folder}/observations"
    observations.store_observations(inputs.clean("capacity_dwt"), table_path)
    return observations.merge_deliveries(
        inputs.telemetry_lines, inputs.gates, table_path, f"{output_folder}/quarantine"
    )


def telemetry_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive raw telemetry by arrival date and return a summary of each chunk."""
    inputs = Inputs(spark, folder)
    return observations.archive_telemetry(inputs.telemetry, inputs.scratch("archive"))
