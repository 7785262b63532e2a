"""Streaming jobs that compute crossings and daily flux from out-of-order telemetry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidegate import schemas
from tidegate.functions.clock import utc_date
from tidegate.jobs.incremental import ReportHistory
from tidegate.operators.crossings import (
    TRACK_KEY,
    to_crossing_events,
    get_latest_reports,
    located_reports,
    side_changes,
)
from tidegate.operators.flux import daily_flux
from tidegate.sources import storage
from tidegate.sources.crossing_dataset import (
    PARTITIONS,
    read_crossings,
    write_partitions,
)
from tidegate.streaming.job import MicroBatchJob
from tidegate.streaming.monitors import GateJob
from tidegate.streaming.settling import ArrivalClock


class LiveCrossings(GateJob):
    """Maintains `results` as the crossing dataset for all reports within the allowed lateness.

    The state holds open reports, which late data may still precede, plus one earlier report per track.
    That report never expires, because consecutive reports can be any time apart, so the state grows with
    the fleet. Tracks without an open report are carried forward unchanged.

    Each batch rewrites the days that are still open, using a copy of their finalized events in the state.
    This leaves few files per day once it closes, and no data is lost if a batch fails mid-write.
    """

    def prepare(self, batch: DataFrame) -> DataFrame:
        return located_reports(batch, self.gates).withColumn("open", lit(True))

    def evaluate(self, state: DataFrame, clock: ArrivalClock) -> DataFrame:
        events_df = to_crossing_events(side_changes(_split_by_activity(state)[0]))
        return events_df.withColumn("settled", col("timestamp") < clock.observed)

    def retain(
        self, state: DataFrame, provisional: DataFrame, clock: ArrivalClock
    ) -> DataFrame:
        (active_df, inactive_df), is_final = (
            _split_by_activity(state),
            col("observed_at") < clock.observed,
        )
        latest_df = get_latest_reports(active_df.filter(is_final)).withColumn(
            "open", lit(False)
        )
        return (
            active_df.filter(~is_final)
            .unionByName(inactive_df)
            .unionByName(latest_df, allowMissingColumns=True)
        )

    def publish(
        self, results: DataFrame, clock: ArrivalClock, batch_id: int
    ) -> DataFrame:
        spark = results.sparkSession
        previous_path, current_path = (
            f"{self.state_folder(version)}/events"
            for version in (batch_id - 1, batch_id)
        )
        on_open_day = col("event_date") >= utc_date(clock.observed)
        schema = results.withColumn("on_open_day", on_open_day).schema
        published_df = storage.read_files(
            spark, [previous_path] if batch_id else [], schema
        ).filter("on_open_day")
        events_df = (
            published_df.filter("settled").drop("on_open_day").unionByName(results)
        )
        storage.replace_table(
            events_df.withColumn("on_open_day", on_open_day), current_path
        )

        events_df = storage.read_table(spark, current_path, schemas.CROSSINGS)
        stale_partitions = (
            published_df.select(*PARTITIONS)
            .subtract(events_df.select(*PARTITIONS).distinct())
            .collect()
        )
        write_partitions(events_df, self.results_path, stale_partitions)
        return results.filter("NOT settled")

    def results(self, spark: SparkSession) -> DataFrame:
        return read_crossings(spark, self.results_path)


def _split_by_activity(state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the state into rows of active tracks, which have an open report, and rows of inactive tracks."""
    open_df = state.filter("open")
    closed_df = state.filter("NOT open")
    active_keys = open_df.select(*TRACK_KEY).distinct()
    return open_df.unionByName(
        closed_df.join(active_keys, list(TRACK_KEY), "left_semi")
    ), closed_df.join(active_keys, list(TRACK_KEY), "left_anti")


class LiveDailyFlux(MicroBatchJob):
    """Maintains a daily flux table over all rows received so far, however late they arrive.

    Each batch recomputes only the days it can affect and deletes rows that no longer have crossings.
    """

    def __init__(self, gates: DataFrame, folder: str):
        super().__init__(folder)
        self.history = ReportHistory(f"{folder}/history", gates)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        revision = self.history.add(batch)
        table = self._table(batch.sparkSession)
        unaffected_df = table.read().filter(~revision.in_scope)
        table.write(unaffected_df.unionByName(daily_flux(revision.events)))

    def results(self, spark: SparkSession) -> DataFrame:
        return self._table(spark).read()

    def _table(self, spark: SparkSession) -> storage.UpsertTable:
        schema = daily_flux(storage.create_empty_df(spark, schemas.CROSSINGS)).schema
        return storage.UpsertTable(spark, self.results_path, schema)
