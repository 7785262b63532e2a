"""Streaming jobs over feed messages: capture, deduplication and metadata enrichment."""

import json
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidegate import schemas
from tidegate.functions.clock import DAY, HOUR, seconds_between, time_bucket, utc_date
from tidegate.functions.geometry import Box
from tidegate.operators import feed
from tidegate.operators.joins import broadcast_if_small
from tidegate.operators.sequences import as_of_join
from tidegate.session import unless_set
from tidegate.sources import files, observation_csv, storage
from tidegate.sources.arrivals import drain
from tidegate.streaming.job import MicroBatchJob, StreamingJob
from tidegate.streaming.settling import ArrivalClock, SettlingJob

CAPTURE_SECONDS = 60

_MAX_SKIPPED_GAPS = 15


class Capture(StreamingJob):
    """Writes decoded positions inside a bounding box to CSV, exactly once per message."""

    def __init__(self, folder: str, box: Box = feed.GULF_OF_FINLAND):
        super().__init__(folder)
        self.box = box
        self.summary_path = f"{folder}/summary.json"

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        csv_writer = feed.observations_in_box(stream, self.box).writeStream.format(
            "csv"
        )
        return csv_writer.options(**observation_csv.CSV_OPTIONS, path=self.results_path)

    def run(
        self, messages: DataFrame, seconds: float | None = CAPTURE_SECONDS
    ) -> DataFrame:
        """Capture for `seconds`, or drain the backlog if it is None, then write and return the summary."""
        if seconds is None:
            drain(self.writer(messages))
        else:
            query = self.writer(messages).start()
            try:
                query.awaitTermination(seconds)
            finally:
                query.stop()
        spark = messages.sparkSession
        summary_df = feed.capture_summary(self.results(spark))
        summary_json = json.dumps(
            {**summary_df.first().asDict(), "out": self.results_path}
        )
        files.write_text(spark, self.summary_path, f"{summary_json}\n")
        return spark.read.json(self.summary_path, summary_df.schema)

    def results(self, spark: SparkSession) -> DataFrame:
        return observation_csv.read_observations(spark, self.results_path)


def _build_hours_filter(hours: list[int]) -> Column:
    """Build a Parquet pushdown predicate that covers these hours and excludes the largest gaps between them."""
    hours = sorted(hours)
    gaps = sorted(
        (gap for gap in pairwise(hours) if gap[1] > gap[0] + 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *hours[:1],
            *hours[-1:],
            *(hour for gap in gaps[:_MAX_SKIPPED_GAPS] for hour in gap),
        ]
    )
    observed_at = col("observed_at")
    predicate = lit(False)
    for first_hour, last_hour in zip(bounds[::2], bounds[1::2]):
        start, end = (
            timestamp_seconds(lit(hour * HOUR)) for hour in (first_hour, last_hour + 1)
        )
        predicate |= (observed_at >= start) & (observed_at < end)
    return predicate


class DistinctObservations(MicroBatchJob):
    """Deduplicates decoded positions and writes them as Parquet partitioned by `observed_date`.

    Duplicates can arrive any time apart, so no watermark could bound the deduplication state. Instead, each
    batch is anti-joined against the stored rows with the same timestamps, which also makes retries idempotent.
    Files are sorted by time, so the scan skips Parquet pages outside the batch's hours.
    """

    _STORED = StructType(list(schemas.OBSERVATIONS)).add("observed_date", "date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        dated_df = feed.decode_locations(batch).withColumn(
            "observed_date", utc_date("observed_at")
        )
        incoming_df = storage.materialize(
            dated_df.select(*self._STORED.names).distinct()
        )
        hour = struct(
            time_bucket("observed_at", HOUR), col("observed_date").cast("string")
        )
        row_count, hours = incoming_df.agg(count("*"), collect_set(hour)).first()
        partition_paths = {
            storage.get_partition_path(self.results_path, observed_date=day)
            for _, day in hours
        }
        partitions_df = storage.read_partitions(
            batch.sparkSession, self.results_path, self._STORED, partition_paths
        )
        timestamps_df = broadcast_if_small(
            incoming_df.select("observed_at").distinct(),
            min(row_count, len(hours) * HOUR),
        )
        existing_df = partitions_df.filter(
            _build_hours_filter([hour for hour, _ in hours])
        ).join(timestamps_df, "observed_at", "left_semi")

        join_condition = [
            incoming_df[name].eqNullSafe(existing_df[name])
            for name in schemas.OBSERVATIONS.names
        ]
        new_df = storage.rebalance_for_write(
            incoming_df.join(existing_df, join_condition, "left_anti"),
            ["observed_date"],
            ["observed_at"],
        )
        with unless_set(
            batch.sparkSession,
            "spark.sql.parquet.outputTimestampType",
            "TIMESTAMP_MICROS",
        ):
            new_df.write.mode("append").partitionBy("observed_date").parquet(
                self.results_path
            )

    def results(self, spark: SparkSession) -> DataFrame:
        return storage.read_table(spark, self.results_path, self._STORED).drop(
            "observed_date"
        )


class PositionsWithMetadata(SettlingJob):
    """Enriches each position with the type, length and draught from its vessel's latest metadata message.

    The state holds each vessel's latest metadata until it expires, plus the last few minutes of messages.
    A stream-stream join would match every position of a shared ID with a full day of its metadata.
    """

    follows_observed_at = False
    max_age_seconds = DAY
    _POSITION = ("message_id", "mmsi", "observed_at")
    _PARTICULARS = ("metadata_id", "ship_type", "length_m", "draught_m")

    def prepare(self, batch: DataFrame) -> DataFrame:
        positions_df = feed.decode_locations(batch).select(
            *self._POSITION, "received_at"
        )
        metadata_df = feed.decode_metadata(batch).withColumnRenamed(
            "message_id", "metadata_id"
        )
        attributes_df = metadata_df.select("mmsi", "received_at", *self._PARTICULARS)
        return storage.materialize(
            positions_df.unionByName(attributes_df, allowMissingColumns=True)
        )

    def evaluate(self, state: DataFrame, clock: ArrivalClock) -> DataFrame:
        positions_df = state.filter(isnull("metadata_id")).select(
            *self._POSITION, "received_at"
        )
        metadata_df = state.filter(isnotnull("metadata_id"))
        enriched_df = as_of_join(
            positions_df,
            metadata_df,
            "mmsi",
            "received_at",
            self._PARTICULARS,
            self.max_age_seconds,
        )
        return enriched_df.withColumn(
            "settled", col("received_at") < clock.arrived
        ).drop("received_at")

    def retain(
        self, state: DataFrame, provisional: DataFrame, clock: ArrivalClock
    ) -> DataFrame:
        age_seconds = seconds_between("received_at", clock.arrived)
        latest_metadata_df = (
            state.filter(
                isnotnull("metadata_id")
                & (age_seconds > 0)
                & (age_seconds <= self.max_age_seconds)
            )
            .groupBy("mmsi")
            .agg(F.max(struct("received_at", *self._PARTICULARS)).alias("latest"))
            .select("mmsi", "latest.*")
        )
        return state.filter(age_seconds <= 0).unionByName(
            latest_metadata_df, allowMissingColumns=True
        )
