"""Queries that fit models to the input tables and return their estimates."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.jobs.dimensions import train_capacity_model
from tidegate.models import coverage_correction, forecast, lanes, vessels
from tidegate.operators.cleaning import get_valid_reports
from tidegate.operators.crossings import detect_crossing_events
from tidegate.operators.flux import daily_flux
from tidegate.operators.refined_crossings import interpolated_crossings
from tidegate.operators.tracks import sessionize_passages
from tidegate.plans.inputs import Inputs
from tidegate.sources.storage import materialize


def capacity_from_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each vessel's deadweight from its type and dimensions, and save the trained model."""
    inputs = Inputs(spark, folder)
    return train_capacity_model(
        inputs.vessel_metadata,
        inputs.vessel_register,
        f"{inputs.scratch('models')}/capacity",
    )


def vessel_class_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each vessel's class from its type, dimensions and draughts."""
    inputs = Inputs(spark, folder)
    examples = vessels.class_examples(inputs.vessel_metadata, inputs.vessel_register)
    return vessels.predict_class(examples, vessels.train_class(examples)).select(
        "mmsi", "split", "predicted_class"
    )


def laden_state_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a vessel is laden at each of its reported draughts."""
    inputs = Inputs(spark, folder)
    examples = vessels.laden_examples(inputs.vessel_metadata, inputs.vessel_register)
    predictions = vessels.predict_laden(examples, vessels.train_laden(examples))
    return predictions.select("mmsi", "draught_m", "split", "laden_probability")


def flow_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each gate's crossing forecast on the final week, training on the preceding weeks."""
    return forecast.backtest(Inputs(spark, folder).daily_crossings())


def traffic_lane_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster each gate's crossings into two traffic lanes, with each lane's location and dominant direction."""
    inputs = Inputs(spark, folder)
    return lanes.cluster_traffic_lanes(
        interpolated_crossings(inputs.located(), inputs.gates)
    )


def coverage_corrected_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily crossings under full reception coverage, with lower and upper bounds."""
    inputs = Inputs(spark, folder)
    valid_reports = get_valid_reports(inputs.telemetry, inputs.gates)
    return coverage_correction.estimate_corrected_flow(
        inputs.daily_crossings(), valid_reports, sessionize_passages(inputs.located())
    )
