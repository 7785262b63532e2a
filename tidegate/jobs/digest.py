"""State for incremental processing: reports that cross a line (`crosses`) and each track's last report per day.

Read cost is independent of the history's length. Days before a cutoff (`horizon`) are compacted into a snapshot
(`floor`) with one report per track, and are only reread when a batch contains data from before the cutoff.
"""

import json
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tidegate.functions.clock import utc_date
from tidegate.operators.crossings import get_latest_reports
from tidegate.sources import files, storage

# The horizon lags incoming batches by one to two times this interval.
HORIZON_LAG = timedelta(days=7)


class DigestTable:
    """A date-partitioned, double-buffered table: each day and the snapshot alternate between two directory slots.

    A versioned manifest records the active slots. A write goes to the inactive slots and commits with the next
    manifest version, so no data is copied and an interrupted write leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        empty_manifest = {"number": 0, "turns": {}, "horizon": None, "floor": 0}
        manifests = (
            files.read_json(spark, f"{folder}/_note_{slot}") or empty_manifest
            for slot in (0, 1)
        )
        self._note = max(manifests, key=lambda manifest: manifest["number"])

    def of_days(self, days: Iterable[date | str]) -> DataFrame:
        """Read the committed rows for the given days."""
        slots = self._note["turns"]
        table_path = f"{self.folder}/days"
        paths = (
            f"{table_path}/event_date={day}/turn={slots[day]}"
            for day in map(str, days)
            if day in slots
        )
        return storage.read_files(self.spark, paths, self.schema, basePath=table_path)

    def replace_days(self, df: DataFrame, days: list[date]) -> DataFrame:
        """Overwrite the given days with `df` and return the stored rows. `df` must have rows for each day."""
        slots = {day: 1 - self._note["turns"].get(str(day), 1) for day in days}
        slot_col = (
            col("event_date").isin([day for day in days if slots[day]]).cast("int")
        )
        rebalanced = storage.rebalance_for_write(df, ["event_date"]).withColumn(
            "turn", slot_col
        )
        storage.replace_partitions(
            rebalanced, f"{self.folder}/days", ["event_date", "turn"]
        )
        self._commit(
            turns=self._note["turns"] | {str(day): slot for day, slot in slots.items()}
        )
        return self.of_days(days)

    def day_ends_from(self, start_date: date) -> DataFrame:
        """Return at least each track's last report for every day from `start_date` on, and for its last prior day."""
        horizon = self._note["horizon"]
        oldest_day = min(self._note["turns"], default=str(start_date))
        if horizon and horizon > str(start_date):
            self._commit(horizon=None)
        elif start_date - date.fromisoformat(horizon or oldest_day) >= 2 * HORIZON_LAG:
            self._raise_floor(str(start_date - HORIZON_LAG))
        return self._day_ends()

    def _day_ends(self, before: str = str(date.max)) -> DataFrame:
        horizon = self._note["horizon"] or ""
        recent = self.of_days(
            day for day in self._note["turns"] if horizon <= day < before
        ).filter("NOT crosses")
        snapshot_paths = (
            [f"{self.folder}/floor/{self._note['floor']}"] if horizon else []
        )
        return recent.union(
            storage.read_files(self.spark, snapshot_paths, self.schema)
        ).drop("crosses")

    def _raise_floor(self, horizon: str) -> None:
        snapshot = get_latest_reports(self._day_ends(before=horizon))
        slot = 1 - self._note["floor"]
        storage.replace_table(
            snapshot.withColumn("event_date", utc_date("observed_at")),
            f"{self.folder}/floor/{slot}",
        )
        self._commit(horizon=horizon, floor=slot)

    def _commit(self, **changes: object) -> None:
        self._note |= {**changes, "number": self._note["number"] + 1}
        files.write_text(
            self.spark,
            f"{self.folder}/_note_{self._note['number'] % 2}",
            json.dumps(self._note),
        )
