"""Declared destinations of laden vessels, used to identify the ports that depend on each gate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, trim, upper, when

from tidegate.functions.clock import DAY, week_start
from tidegate.functions.values import exact_sum
from tidegate.operators.joins import broadcast_if_small
from tidegate.operators.sequences import as_of_join
from tidegate.sources.storage import materialize

# Older declarations are likely stale values from a previous voyage.
MAX_DECLARATION_AGE_SECONDS = 7 * DAY

_CARGO_COLUMNS = ["capacity_dwt", "energy_gj"]


def _normalize_port_name(column_name: str) -> Column:
    """Uppercase a port name and trim its padding, since crews enter names inconsistently."""
    return upper(trim(column_name, lit("@ "))).alias("spelling")


def match_declared_ports(metadata: DataFrame, ports: DataFrame) -> DataFrame:
    """Match each declared destination to a `port_name`, or null if unmatched (e.g. 'FOR ORDERS')."""
    port_lookup = ports.groupBy(_normalize_port_name("port_name")).agg(
        F.min("port_name").alias("port_name")
    )
    declarations = metadata.select(
        "mmsi",
        col("reported_at").alias("timestamp"),
        _normalize_port_name("destination"),
    )
    return (
        declarations.filter("spelling != ''")
        .join(broadcast_if_small(port_lookup), "spelling", "left")
        .drop("spelling")
    )


def compute_destination_flux(
    events: DataFrame,
    declarations: DataFrame,
    max_age_seconds: int = MAX_DECLARATION_AGE_SECONDS,
) -> DataFrame:
    """Compute weekly laden flux by gate and each vessel's latest destination from `match_declared_ports`.

    `destination` is 'port', 'unrecognised' or 'undeclared', so the rows sum to the total laden flux.
    """
    laden_events = materialize(
        events.filter("laden").select(
            "gate", "mmsi", "timestamp", "event_date", *_CARGO_COLUMNS
        )
    )
    destinations = declarations.withColumn(
        "destination", when(isnull("port_name"), "unrecognised").otherwise("port")
    )
    return (
        as_of_join(
            laden_events,
            destinations,
            "mmsi",
            "timestamp",
            ["port_name", "destination"],
            max_age_seconds,
        )
        .fillna({"destination": "undeclared"})
        .fillna(0, _CARGO_COLUMNS)
        .groupBy(
            week_start("event_date").alias("week_start"),
            "gate",
            "destination",
            "port_name",
        )
        .agg(
            count("*").alias("laden_crossings"),
            F.sum("capacity_dwt").alias("laden_capacity_dwt"),
            exact_sum("energy_gj").cast("double").alias("energy_gj"),
        )
    )
