"""Raw telemetry archive, partitioned by arrival date, with a snapshot that lets readers skip old partitions.

Deriving crossings from a given day onward needs only the last earlier report of each track. The snapshot
in `_carry` holds those for the partitions before that day, so a nightly run scans only the newer partitions.
"""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tidegate import schemas
from tidegate.functions.clock import day_start, utc_date
from tidegate.functions.values import finite_or_null, sort_key
from tidegate.sources import files, storage


class Archive:
    """A telemetry archive in a folder. Supports one writer at a time; calling `since` counts as a write."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._note = f"{folder}/_carry/note"

    def store(self, telemetry: DataFrame) -> DataFrame:
        """Overwrite the partitions present in `telemetry` and return the full archive, including `chunk_date`."""
        dated_df = telemetry.withColumn("chunk_date", utc_date("received_at"))
        cutoff, version = self._carried()
        if cutoff and not dated_df.filter(col("chunk_date") < cutoff).isEmpty():
            files.write_text(self.spark, self._note, json.dumps([None, version]))
        rebalanced_df = storage.rebalance_for_write(
            dated_df, ["chunk_date"], ["gate", "mmsi", "observed_at"]
        )
        storage.replace_partitions(rebalanced_df, self.folder, ["chunk_date"])
        return storage.read_table(self.spark, self.folder, dated_df.schema)

    def latest(self) -> DataFrame:
        """Read the snapshot and all later partitions, which together include every track's latest reports."""
        return self._reports(*self._carried())

    def since(self, start_date: date) -> DataFrame:
        """Return at least all reports observed from `start_date` onward, plus each track's last earlier report."""
        cutoff, version = self._carried()
        if cutoff != start_date:
            history_df = self._reports(
                cutoff if cutoff and cutoff < start_date else None,
                version,
                before=start_date,
            )
            version += 1
            storage.replace_table(
                _prune_history(history_df, start_date), self._carry(version)
            )
            files.write_text(
                self.spark, self._note, json.dumps([start_date.isoformat(), version])
            )
        return self._reports(start_date, version)

    def _carry(self, version: int) -> str:
        """Return the snapshot path. Two folders alternate, so the current one is intact until the next is committed."""
        return f"{self.folder}/_carry/{version % 2}"

    def _carried(self) -> tuple[date | None, int]:
        """Return the snapshot's exclusive cutoff date (None if there is no valid snapshot) and its version."""
        cutoff, version = files.read_json(self.spark, self._note) or (None, 0)
        return cutoff and date.fromisoformat(cutoff), version

    def _reports(
        self, cutoff: date | None, version: int, before: date = date.max
    ) -> DataFrame:
        start, end = (f"chunk_date={day}" for day in (cutoff or date.min, before))
        paths = [
            f"{self.folder}/{name}"
            for name in files.entries(self.spark, self.folder)
            if start <= name < end
        ]
        return storage.read_files(
            self.spark, paths + [self._carry(version)] * bool(cutoff), schemas.TELEMETRY
        )


def _prune_history(reports: DataFrame, start_date: date) -> DataFrame:
    is_before_start = col("observed_at") < day_start(lit(start_date))
    position_cols = ["latitude", "longitude"]
    latest_df = (
        reports.filter(is_before_start)
        .withColumns({name: finite_or_null(name) for name in position_cols})
        .groupBy("mmsi", "gate")
        .agg(
            F.max(sort_key(["observed_at"], [*position_cols, "received_at"])).alias(
                "last"
            )
        )
        .select(
            "mmsi",
            "gate",
            *(
                f"last.{name}"
                for name in ("observed_at", *position_cols, "received_at")
            ),
        )
    )
    return reports.filter(~is_before_start).unionByName(
        latest_df, allowMissingColumns=True
    )
