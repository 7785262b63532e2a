"""Shared framework for stateful jobs. Results are provisional until later input can no longer change them.

Spark's event-time watermark does not suit AIS. It relies on the senders' clocks, so one transponder
whose clock runs ahead would cause all other reports to be dropped as late. It also withholds open results,
and keyed state would send all of a batch's rows for a shared ID to one task. These jobs use an *arrival-time*
watermark instead and persist open state in a table, so each micro-batch is an ordinary, skew-resistant
batch query over the new rows and the state table. Its cost depends only on those two inputs.
"""

import json
from abc import abstractmethod
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from tidegate.functions.clock import (
    MIN_EPOCH_SECOND,
    MICROS,
    MINUTE,
    add_seconds,
    seconds_between,
)
from tidegate.operators.lateness import LATE_SECONDS
from tidegate.sources import files, storage
from tidegate.streaming.job import MicroBatchJob

MAX_OUT_OF_ORDER_SECONDS = 10 * MINUTE
_MIN_TIMESTAMP_MICROS = MIN_EPOCH_SECOND * MICROS


def is_too_late() -> Column:
    """Return whether a report's delay from observation to arrival exceeds the allowed lateness."""
    return seconds_between("observed_at", "received_at") > LATE_SECONDS


class ArrivalClock(NamedTuple):
    """The latest arrival time seen (`now`) and the watermark (`arrived`), a lower bound on future arrival times."""

    now: Column
    arrived: Column

    @property
    def observed(self) -> Column:
        """The event-time watermark: a lower bound on `observed_at` for future reports within the allowed lateness."""
        return add_seconds(self.arrived, -LATE_SECONDS)


class Progress(NamedTuple):
    """A job's checkpointed progress, as timestamps in epoch microseconds.

    Files that landed by `waited_for` may have arbitrarily overlapping time ranges, so the `arrived` watermark
    is held until all of them are read. Files are read in landing order, so a newer file marks the end of that backlog.
    """

    now: int = _MIN_TIMESTAMP_MICROS
    arrived: int = _MIN_TIMESTAMP_MICROS
    waited_for: int = _MIN_TIMESTAMP_MICROS

    def advanced(self, disorder_seconds: int) -> "Progress":
        """Return a copy with the watermark advanced to `disorder_seconds` before `now`. It never moves backward."""
        return self._replace(
            arrived=max(self.arrived, self.now - disorder_seconds * MICROS)
        )

    @property
    def clock(self) -> ArrivalClock:
        """The `now` and `arrived` values as timestamp columns."""
        return ArrivalClock(
            timestamp_micros(lit(self.now)), timestamp_micros(lit(self.arrived))
        )


class SettlingJob(MicroBatchJob):
    """Base class for jobs whose input is ordered by `received_at`, within a tolerance of `disorder_seconds`.

    `results` in the job folder is a plain Parquet table of all results so far. Batch n writes its
    final rows to `part=n`, overwriting the previous batch's provisional rows, and its own provisional
    rows to `part=n+1`. It reads one of two alternating state tables and writes the other. Retries are
    therefore idempotent: a replayed batch reads the same input and overwrites the same output.

    Rows that could change final results are routed to the `late` table: those behind the arrival-time
    watermark and, if `follows_observed_at` is set, those matching `is_too_late`.
    """

    follows_observed_at = True

    def __init__(self, folder: str, disorder_seconds: int = MAX_OUT_OF_ORDER_SECONDS):
        super().__init__(folder)
        self.disorder_seconds = disorder_seconds

    @abstractmethod
    def prepare(self, batch_df: DataFrame) -> DataFrame:
        """Transform new input rows into state rows."""

    @abstractmethod
    def evaluate(self, state_df: DataFrame, clock: ArrivalClock) -> DataFrame:
        """Compute results from the state, with a boolean `settled` column marking the final rows."""

    @abstractmethod
    def retain(
        self, state_df: DataFrame, provisional_df: DataFrame, clock: ArrivalClock
    ) -> DataFrame:
        """Return the state needed by later batches. It must not cause a final result to be emitted again."""

    def results(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.results_path).drop("part")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        prev_state_dir = self.state_folder(batch_id - 1)
        next_state_dir = self.state_folder(batch_id)
        progress = (
            Progress(*files.read_json(spark, f"{prev_state_dir}/clock"))
            if batch_id
            else Progress()
        )
        on_time_df, progress = self._admit(batch_df, batch_id, progress)

        state_df = self.prepare(on_time_df)
        if batch_id:
            state_df = state_df.union(
                storage.read_table(spark, f"{prev_state_dir}/rows", state_df.schema)
            )
        provisional_df = self.publish(
            storage.materialize(self.evaluate(state_df, progress.clock)),
            progress.clock,
            batch_id,
        )
        storage.replace_table(
            self.retain(state_df, provisional_df, progress.clock).select(
                *state_df.columns
            ),
            f"{next_state_dir}/rows",
        )
        files.write_text(spark, f"{next_state_dir}/clock", json.dumps(progress))

    def state_folder(self, batch_id: int) -> str:
        """Return the directory where the given batch writes its state."""
        return f"{self.folder}/state/{batch_id % 2}"

    def _admit(
        self, batch_df: DataFrame, batch_id: int, progress: Progress
    ) -> tuple[DataFrame, Progress]:
        """Write late rows to the `late` table, and return the on-time rows and the updated progress."""
        spark = batch_df.sparkSession
        has_landed_at = "landed_at" in batch_df.columns
        arrival_micros = unix_micros("received_at")
        advanced_progress = progress.advanced(self.disorder_seconds)
        is_after_backlog = (
            unix_micros("landed_at") > progress.waited_for
            if has_landed_at
            else lit(False)
        )
        is_late = arrival_micros < when(
            is_after_backlog, advanced_progress.arrived
        ).otherwise(progress.arrived)
        if self.follows_observed_at:
            is_late |= is_too_late()
        max_arrival = greatest(F.max(arrival_micros), lit(progress.now))
        max_arrival, late_count, is_backlog_drained = batch_df.agg(
            max_arrival, count_if(is_late), F.max(is_after_backlog)
        ).first()
        if late_count:
            storage.replace_table(
                batch_df.filter(is_late).drop("landed_at"),
                f"{self.folder}/late/part={batch_id}",
            )

        if not has_landed_at:
            progress = progress._replace(now=max_arrival).advanced(
                self.disorder_seconds
            )
        elif is_backlog_drained:
            marker_path = f"{self.state_folder(batch_id)}/waiting"
            files.write_text(spark, marker_path, "")
            progress = advanced_progress._replace(
                waited_for=files.get_mtime_micros(spark, marker_path)
            )
        return batch_df.filter(~is_late).drop("landed_at"), progress._replace(
            now=max_arrival
        )

    def publish(
        self, results_df: DataFrame, clock: ArrivalClock, batch_id: int
    ) -> DataFrame:
        """Write the final and provisional results to their partitions, and return the provisional rows."""
        final_df, provisional_df = (
            results_df.filter(predicate).drop("settled")
            for predicate in ("settled", "NOT settled")
        )
        for partition_id, partition_df in enumerate(
            (final_df, provisional_df), start=batch_id
        ):
            storage.replace_table(
                partition_df, f"{self.results_path}/part={partition_id}"
            )
        return provisional_df
