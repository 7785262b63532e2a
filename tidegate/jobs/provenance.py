"""One crossing dataset from telemetry, CSV deliveries and the live feed, which remembers its sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from tidegate.functions.clock import utc_date
from tidegate.operators.cleaning import get_valid_reports
from tidegate.operators.crossings import (
    TRACK_KEY,
    to_crossing_events,
    located_reports,
    side_changes,
)
from tidegate.operators.deliveries import REPORT_KEY, REPORT_VALUE_COLUMNS
from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.operators.joins import approx_semi_join
from tidegate.sources import storage
from tidegate.sources.crossing_dataset import write_crossings

SOURCE_COLUMNS = ["earlier_source", "later_source"]


def combine_report_sources(
    merged: DataFrame, from_feed: DataFrame, gates: DataFrame
) -> DataFrame:
    """One report per gate, vessel and time, with its `source`. The feed only fills what the others lack.

    `merged` is what `observations.merge_deliveries` returns, and `from_feed` what `feed.gate_telemetry` does.
    The merged reports are one per key already and stay where they lie. Only their keys meet the feed.
    """
    stored = merged.withColumn(
        "source", when(col("change") == "kept", "telemetry").otherwise("delivery")
    )
    live = storage.materialize(
        stored.limit(0)
        .unionByName(get_valid_reports(from_feed, gates), allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(F.min(struct(*REPORT_VALUE_COLUMNS)).alias("report"))
        .select(*REPORT_KEY, "report.*", lit("feed").alias("source"))
    )
    stored_keys, live_keys = (
        rows.select(*REPORT_KEY, utc_date("observed_at").alias("day"))
        for rows in (stored, live)
    )
    taken = approx_semi_join(stored_keys, live_keys, [*TRACK_KEY, "day"]).alias("taken")
    same_key = [
        col(f"live.{name}").eqNullSafe(col(f"taken.{name}")) for name in REPORT_KEY
    ]
    return stored.select(*live.columns).union(
        storage.materialize(live.alias("live").join(taken, same_key, "anti"))
    )


def rebuild_with_sources(
    merged: DataFrame, from_feed: DataFrame, gates: DataFrame, dataset: str
) -> DataFrame:
    """Replace the dataset with the events of the pool, each with the sources of its two reports."""
    pool = combine_report_sources(merged, from_feed, gates)
    changes = side_changes(
        located_reports(pool, gates, also=["source"]), carry=["source"]
    )
    sourced = changes.withColumns(
        dict(zip(SOURCE_COLUMNS, [col("previous.source"), col("source")]))
    )
    events = to_crossing_events(sourced, also=SOURCE_COLUMNS)
    write_crossings(events, dataset)
    return storage.read_table(gates.sparkSession, dataset, events.schema)


def flux_by_source(events: DataFrame) -> DataFrame:
    """Each day's crossings and laden energy, by the sources that they rest on."""
    return events.groupBy(*GATE_DAY_KEY, *SOURCE_COLUMNS).agg(
        count("*").alias("crossings"),
        count_if("laden").alias("laden_crossings"),
        zeroifnull(F.sum(when(col("laden"), col("energy_gj")))).alias("energy_gj"),
    )
