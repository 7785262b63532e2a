"""Aggregations of crossing events: the daily time series, its breakdowns and the JSON report."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    format_string,
    greatest,
    isnull,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidegate.functions.clock import week_start
from tidegate.functions.values import exact_sum, format_petajoules
from tidegate.operators.energy import UNKNOWN_CARGO

GATE_DAY_KEY = ["gate", "event_date"]

# Daily flux columns, in display order for reports and pages.
MEASURES = (
    "observed_crossings",
    "inbound_crossings",
    "outbound_crossings",
    "observed_capacity_dwt",
    "laden_crossings",
    "laden_capacity_dwt",
    "observed_energy_gj",
)


def filter_by_day(df: DataFrame, day: date) -> DataFrame:
    """Filter events or totals to one UTC day. Apply after deriving events, as report pairs can span midnight."""
    return df.filter(col("event_date") == lit(day.isoformat()).cast("date"))


def daily_flux(events: DataFrame, crossings_per_row: Column | int = 1) -> DataFrame:
    """Aggregate crossings, capacity and laden energy for each gate and day with at least one event.

    A sum over no values is null, e.g. on a day with only ballast crossings. `crossings_per_row`
    is the number of events each row represents, as in the output of `compute_anonymized_flux`.
    """

    def count_crossings(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, crossings_per_row)))

    def null_unless_laden(name: str) -> Column:
        return when(col("laden"), col(name))

    return events.groupBy(*GATE_DAY_KEY).agg(
        count_crossings(lit(True)).alias("observed_crossings"),
        count_crossings(col("direction") == "inbound").alias("inbound_crossings"),
        count_crossings(col("direction") == "outbound").alias("outbound_crossings"),
        F.sum("capacity_dwt").alias("observed_capacity_dwt"),
        count_crossings(col("laden")).alias("laden_crossings"),
        F.sum(null_unless_laden("capacity_dwt")).alias("laden_capacity_dwt"),
        F.round(exact_sum(null_unless_laden("energy_gj")))
        .cast("long")
        .alias("observed_energy_gj"),
    )


def network_total(flux: DataFrame) -> DataFrame:
    """Compute the daily number of gates with laden energy and the total energy across all gates."""
    energy = col("observed_energy_gj")
    daily_totals = flux.groupBy("event_date").agg(
        count_if(energy > 0).alias("active_gates"),
        F.sum(greatest(energy, lit(0))).alias("total_gj"),
    )
    status = format_string(
        "%d gates · %s PJ observed on %s",
        "active_gates",
        format_petajoules("total_gj"),
        col("event_date").cast("string"),
    )
    total_pj = col("total_gj") / 1e6
    return daily_totals.select(
        "event_date", "active_gates", total_pj.alias("total_pj"), status.alias("status")
    )


def compute_flux_by_class(events: DataFrame) -> DataFrame:
    """Aggregate daily crossings, vessels and capacity by direction and raw vessel class."""
    return events.groupBy(*GATE_DAY_KEY, "direction", "vessel_class").agg(
        count("*").alias("crossings"),
        count_distinct("mmsi").alias("vessels"),
        F.sum("capacity_dwt").alias("capacity_dwt"),
    )


def compute_anonymized_flux(events: DataFrame) -> DataFrame:
    """Aggregate by direction and commodity without vessel identifiers. Rows still roll up to every daily measure."""
    return events.groupBy(*GATE_DAY_KEY, "direction", "commodity", "laden").agg(
        count("*").alias("crossings"),
        F.sum("capacity_dwt").alias("capacity_dwt"),
        exact_sum("energy_gj").cast("double").alias("energy_gj"),
    )


def compute_weekly_commodity_rollup(events: DataFrame) -> DataFrame:
    """Roll up weekly laden energy by gate and commodity. Subtotal rows have null in the rolled-up column."""
    weekly_flux = (
        events.filter("laden")
        .fillna({"commodity": UNKNOWN_CARGO.commodity, "energy_gj": 0.0})
        .groupBy(week_start("event_date").alias("week_start"), "gate", "commodity")
        .agg(
            count("*").alias("laden_crossings"),
            exact_sum("energy_gj").alias("energy_gj"),
        )
    )
    grouping_sets = [
        ["week_start", *dimensions]
        for dimensions in (["gate", "commodity"], ["gate"], ["commodity"], [])
    ]
    totals = weekly_flux.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("laden_crossings").alias("laden_crossings"),
        F.sum("energy_gj").cast("double").alias("energy_gj"),
    )
    grand_total = when(isnull("gate") & isnull("commodity"), col("energy_gj"))
    week_total = F.max(grand_total).over(Window.partitionBy("week_start"))
    return totals.withColumn("share_of_week", try_divide("energy_gj", week_total))


def build_daily_reports(flux_with_sizes: DataFrame) -> DataFrame:
    """Build one row per `query_date`, with a `gates` map of each gate's measures and `partition_bytes`."""
    day = col("event_date").cast("string")
    entry = struct(
        "gate", struct(day.alias("event_date"), *MEASURES, "partition_bytes")
    )
    measures_by_gate = map_from_entries(sort_array(collect_list(entry)))
    return flux_with_sizes.groupBy(day.alias("query_date")).agg(
        measures_by_gate.alias("gates")
    )
