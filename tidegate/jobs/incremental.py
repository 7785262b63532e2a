"""Keep crossings current batch by batch, however late and in whatever order reports arrive.

A new report can change the events of its own day, and those of its track's next day with reports,
whose first report may now follow a different one. Only those days of that track are derived again,
so a straggler does not send everyone else's reports of its day through another shuffle.
"""

import hashlib
import json
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    greatest,
    lag,
    lead,
    lit,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from tidegate import schemas
from tidegate.functions.clock import utc_date
from tidegate.jobs.digest import DigestTable
from tidegate.operators.crossings import (
    TRACK_KEY,
    to_crossing_events,
    get_latest_reports,
    located_reports,
    side_changes,
)
from tidegate.operators.energy import DEFAULT_ENERGY_FACTORS, EnergyFactors
from tidegate.operators.flux import GATE_DAY_KEY
from tidegate.operators.joins import semi_join, broadcast_if_small
from tidegate.operators.skew import measure_skew
from tidegate.sources import files, storage
from tidegate.sources.crossing_dataset import (
    history_folder,
    read_crossings,
    write_partitions,
)

# A batch with more reports fills its files well enough as it lies, and is filed without a shuffle.
SMALL_BATCH_ROWS = 500_000

_TRACK_DAY = [*TRACK_KEY, "event_date"]
_LEDGER = "batch_week date, gate string, added long, retracted long"


class Revision(NamedTuple):
    """What a batch may have changed: the `days`, a test for the rows `in_scope`, and their `events` now."""

    days: list[date]
    in_scope: Column
    events: DataFrame


class ReportHistory:
    """All located reports so far by day, and the `Digest` of the few among them that matter later.

    A batch is filed under a hash of its content, so filing it again overwrites it with itself. What is
    stored depends on the gates and the factors, so a history raises ValueError if it is opened with others.
    """

    def __init__(
        self,
        folder: str,
        gates: DataFrame,
        factors: EnergyFactors = DEFAULT_ENERGY_FACTORS,
    ):
        self.folder = folder
        self.gates = gates
        self.factors = factors
        self._reports = f"{folder}/reports"
        spark = gates.sparkSession
        path = f"{folder}/_rules"
        cargoes = hashlib.sha256(
            json.dumps(dict(factors), sort_keys=True).encode()
        ).hexdigest()
        rules = [gates.agg(_fingerprint(schemas.GATES.names)).first()[0], cargoes]
        if not files.exists(spark, self._reports):
            files.write_text(spark, path, json.dumps(rules))
        elif files.read_json(spark, path) != rules:
            raise ValueError(
                f"{folder} was built with other gates or factors; merge the batches into a new folder"
            )

    def add(self, batch: DataFrame) -> Revision:
        """File a batch of telemetry, and derive again what it may have changed.

        The events of the revision can be read until the next batch is added.
        """
        spark = batch.sparkSession
        located = located_reports(batch, self.gates).withColumn(
            "event_date", utc_date("observed_at")
        )
        name, count, gates, own_days = located.agg(
            _fingerprint(located.columns),
            F.count("*"),
            collect_set("gate"),
            collect_set("event_date"),
        ).first()
        if not count:
            return Revision(
                [], lit(False), storage.create_empty_df(spark, schemas.CROSSINGS)
            )
        filed = self._file(located, name, own_days, count)
        at_gates = col("gate").isin(gates)
        digest = DigestTable(
            spark,
            f"{self.folder}/digest",
            StructType(list(located.schema)).add("crosses", "boolean"),
        )

        tracks = broadcast_if_small(filed.select(*TRACK_KEY).distinct(), at_most=count)
        known = (
            digest.day_ends_from(min(own_days))
            .filter(at_gates)
            .join(tracks, list(TRACK_KEY), "left_semi")
        )
        ends = storage.materialize(_get_affected_day_ends(filed, known))
        revised = ends.filter("revised")
        days, count = revised.agg(
            sort_array(collect_set("event_date")), count_if("known")
        ).first()
        reopened = revised.filter("known").select(*_TRACK_DAY)

        # All of the batch's own reports are needed, so only those of other batches are searched.
        others = self._reports_of(
            days, like=located.withColumn("batch", lit(name))
        ).filter(col("batch") != name)
        reports = filed.unionByName(
            semi_join(others.filter(at_gates).drop("batch"), reopened, count)
        )
        unaffected = digest.of_days(days).join(
            broadcast_if_small(reopened, at_most=count), _TRACK_DAY, "left_anti"
        )
        written = digest.replace_days(
            unaffected.unionByName(_build_digest(reports, ends.drop("known"))), days
        )
        events = to_crossing_events(
            written.filter(at_gates & col("crosses")), self.factors
        )
        return Revision(days, at_gates & col("event_date").isin(days), events)

    def _file(
        self, located: DataFrame, name: str, days: list[date], count: int
    ) -> DataFrame:
        """Store the reports, and return them as stored, which are cheaper to read again."""
        # Reports in the order of their tracks compress better, in the files and in every shuffle that reads them.
        order = ["gate", "mmsi", "observed_at"]
        gathered = (
            storage.rebalance_for_write(located, ["event_date"])
            if count <= SMALL_BATCH_ROWS
            else located
        )
        filed = gathered.withColumn("batch", lit(name)).sortWithinPartitions(
            "event_date", "batch", *order
        )
        storage.replace_partitions(
            filed, self._reports, ["event_date", "batch"], compression="zstd"
        )
        return self._reports_of(days, located, batch=name)

    def _reports_of(
        self, days: list[date], like: DataFrame, **within: str
    ) -> DataFrame:
        folders = (
            storage.get_partition_path(self._reports, event_date=day, **within)
            for day in days
        )
        return storage.read_partitions(
            like.sparkSession, self._reports, like.schema, folders
        )


def _fingerprint(columns: list[str]) -> Column:
    """An aggregate that tells tables apart, whatever the order of their rows."""
    return concat_ws("_", F.count("*"), F.sum(xxhash64(*columns).cast("decimal(38)")))


def _get_affected_day_ends(new_reports: DataFrame, known_ends: DataFrame) -> DataFrame:
    """The last report of each track-day that must be `revised`, and of each that leads up to such a day.

    A track-day is `known` if it had reports before.
    """
    reports = known_ends.withColumn("new", lit(False)).unionByName(
        new_reports.withColumn("new", lit(True))
    )
    ends = get_latest_reports(
        reports, ["event_date"], new=F.max("new"), known=~F.min("new")
    )
    by_day = Window.partitionBy(*TRACK_KEY).orderBy("event_date")
    return (
        ends.withColumn("revised", col("new") | lag("new", default=False).over(by_day))
        .withColumn("leads_up", lead("new").over(by_day))
        .filter("revised OR leads_up")
        .drop("new", "leads_up")
    )


def _build_digest(reports: DataFrame, ends: DataFrame) -> DataFrame:
    """The digest of the revised track-days, from all their reports and the `_day_ends_in_reach`."""
    tracks = reports.withColumn("revised", lit(True)).unionByName(
        ends.filter("NOT revised"), allowMissingColumns=True
    )
    changes = (
        side_changes(tracks, skew=measure_skew(reports))
        .filter("revised")
        .select(*reports.columns)
    )
    day_ends = ends.filter("revised").drop("revised").withColumn("crosses", lit(False))
    return changes.withColumn("crosses", lit(True)).unionByName(
        day_ends, allowMissingColumns=True
    )


def merge_batch(
    batch: DataFrame,
    gates: DataFrame,
    dataset: str,
    factors: EnergyFactors = DEFAULT_ENERGY_FACTORS,
) -> DataFrame:
    """Bring the crossing dataset up to date with one more batch of telemetry.

    Only partitions whose events differ are rewritten. They are derived from the history kept in
    `_history`, never from the dataset itself, so a stopped merge is repaired by running it again.
    Returns the events `added` and `retracted` for each gate and day that changed.

    Raises ValueError if the dataset was built in another way, or with other gates or factors.
    """
    return _merge(batch, _open_history(dataset, gates, factors), dataset)


def _open_history(
    dataset: str, gates: DataFrame, factors: EnergyFactors = DEFAULT_ENERGY_FACTORS
) -> ReportHistory:
    spark = gates.sparkSession
    folder = history_folder(dataset)
    if files.entries(spark, dataset) and not files.exists(spark, folder):
        raise ValueError(
            f"{dataset} was not built by merging batches, so its earlier reports are unknown"
        )
    return ReportHistory(folder, gates, factors)


def _merge(batch: DataFrame, history: ReportHistory, dataset: str) -> DataFrame:
    spark = batch.sparkSession
    revision = history.add(batch)
    fresh = revision.events
    stored = read_crossings(spark, dataset, revision.days).filter(revision.in_scope)
    surplus = col("now") - col("before")
    changes = storage.materialize(
        fresh.withColumn("is_fresh", lit(True))
        .unionByName(stored.withColumn("is_fresh", lit(False)))
        .groupBy(*schemas.CROSSINGS.names)
        .agg(
            count_if("is_fresh").alias("now"),
            count_if(~col("is_fresh")).alias("before"),
        )
        .groupBy(*GATE_DAY_KEY)
        .agg(
            F.sum(greatest(surplus, lit(0))).alias("added"),
            F.sum(greatest(-surplus, lit(0))).alias("retracted"),
            (F.sum("now") == 0).alias("emptied"),
        )
        .filter("added > 0 OR retracted > 0")
    )
    emptied = changes.filter("emptied").select(*GATE_DAY_KEY).collect()
    write_partitions(fresh.join(changes, GATE_DAY_KEY, "left_semi"), dataset, emptied)
    return changes.drop("emptied")


def merge_weekly(
    batches: Iterable[tuple[date, DataFrame]], gates: DataFrame, dataset: str
) -> DataFrame:
    """Merge weekly batches into a new dataset in turn, and account for each gate's events per batch."""
    ledger = storage.create_empty_df(gates.sparkSession, StructType.fromDDL(_LEDGER))
    history = _open_history(dataset, gates)
    for week, batch in batches:
        changes = (
            gates.select("gate")
            .join(_merge(batch, history, dataset), "gate", "left")
            .fillna(0)
        )
        ledger = ledger.union(changes.select(lit(week), "gate", "added", "retracted"))
    so_far = Window.partitionBy("gate").orderBy("batch_week")
    return (
        ledger.groupBy("batch_week", "gate")
        .agg(F.sum("added").alias("added"), F.sum("retracted").alias("retracted"))
        .withColumn("stored", F.sum(col("added") - col("retracted")).over(so_far))
    )
