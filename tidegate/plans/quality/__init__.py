"""Data quality queries: coverage, late-arriving data and audits."""

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators import cargo, coverage, lateness, sketches
from tidegate.plans.inputs import Inputs


def coverage_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reception coverage metrics alongside each gate's daily crossings."""
    inputs = Inputs(spark, folder)
    return coverage.compute_daily_coverage(inputs.telemetry, inputs.gates)


def flow_or_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinguish real flow changes from degraded coverage for each gate and day."""
    return coverage.flow_or_coverage(coverage_daily(spark, folder))


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how often moving vessels have reporting gaps and how often they cross during one."""
    return coverage.observation_gaps(Inputs(spark, folder).located("sog"))


def reception_gap_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate moving vessels' reporting gaps by grid cell to distinguish blind spots from inactive transponders."""
    return coverage.build_reception_grid(Inputs(spark, folder).clean("sog"))


def crossing_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily crossings by confidence level, based on the plausibility of each report pair."""
    inputs = Inputs(spark, folder)
    return coverage.crossing_confidence(inputs.telemetry, inputs.gates)


def approx_report_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate typical and worst-case reporting intervals per gate and day."""
    return sketches.estimate_interval_quantiles(Inputs(spark, folder).clean())


def approx_heavy_vessel_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter vessel IDs in each gate's feed, such as factory defaults."""
    inputs = Inputs(spark, folder)
    return sketches.find_frequent_vessel_ids(inputs.telemetry, inputs.gates)


def arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize late and out-of-order reports per gate and day."""
    return lateness.arrival_lateness(Inputs(spark, folder).telemetry)


def late_data_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Find daily metrics that late-arriving reports changed after their initial release."""
    inputs = Inputs(spark, folder)
    return lateness.find_restated_days(inputs.telemetry, inputs.gates)


def laden_direction_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each gate's laden direction checked against the draughts of the ships that crossed it."""
    return cargo.laden_direction_audit(Inputs(spark, folder).events_with_draughts())
