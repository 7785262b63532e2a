"""Measure vessel id skew in raw reports and split the days that would overload a task.

These statistics affect partitioning only, never results.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    get,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tidegate.functions.clock import DAY, time_bucket, utc_date
from tidegate.operators.joins import BROADCAST_ROWS, broadcast_if_small, fits_broadcast
from tidegate.sources import files, storage

ROWS_PER_SLICE = 500_000
# Inputs up to this size fit in a single Spark read partition.
SMALL_INPUT_BYTES = 128 * 2**20

_SAMPLED_PER_SLICE = 128
_REPEATS_AT_ONCE = 50_000
_TRACK = ("mmsi", "gate")


@dataclass(frozen=True)
class SkewProfile:
    """Split points for skewed keys. `days` has one row per (`keys`, `_day`) too large for one slice, if any.

    `_cuts` lists the seconds at which new slices start, up to `most_cuts` entries. `_crowds` lists the hot
    seconds that exceed a slice on their own, e.g. from a stuck clock or mass duplication. These cannot be
    split by time: `collapsed` aggregates the duplicates, and `sliced` splits the rest by a secondary key.
    """

    days: DataFrame | None = None
    most_cuts: int = 0
    has_crowds: bool = False
    keys: tuple[str, ...] = _TRACK

    def with_cuts(self, rows: DataFrame, time: str) -> DataFrame:
        """Join each row to the `_cuts` and `_crowds` for its key and day, which are null unless it is skewed."""
        return rows.withColumn("_day", time_bucket(time, DAY)).join(
            self.days, [*self.keys, "_day"], "left"
        )

    def collapsed(self, rows: DataFrame, time: str) -> DataFrame:
        """Deduplicate rows in hot seconds and record their count in `copies`, which is 1 for all other rows."""
        if not self.has_crowds:
            return rows.withColumn("copies", lit(1))
        annotated = self.with_cuts(rows, time)
        is_hot = _is_hot_second(time)
        regular_rows = annotated.filter(~is_hot).select(
            *rows.columns, lit(1).alias("copies")
        )
        return regular_rows.union(
            annotated.filter(is_hot).groupBy(*rows.columns).count()
        )

    def sliced(self, rows: DataFrame, time: str, band: Column) -> DataFrame:
        """Add a `_slice` column. `band` must be non-decreasing in the sort order of rows with equal timestamps."""
        if self.days is None:
            return rows.withColumn("_slice", utc_date(time))
        # Count the split points at or before each row by binary search, using one projection per step.
        indexed = self.with_cuts(rows, time).withColumn("_passed", lit(0))
        slice_index = col("_passed")
        for step in (1 << bit for bit in reversed(range(self.most_cuts.bit_length()))):
            should_advance = get("_cuts", slice_index + step - 1) <= time_bucket(
                time, 1
            )
            indexed = indexed.withColumn(
                "_passed", slice_index + when(should_advance, step).otherwise(0)
            )
        hot_second_keys = (
            [when(_is_hot_second(time), struct(time, band.isNull(), band))]
            if self.has_crowds
            else []
        )
        return indexed.select(
            *rows.columns, struct("_day", "_passed", *hot_second_keys).alias("_slice")
        )


def _is_hot_second(time: str) -> Column:
    return array_contains("_crowds", time_bucket(time, 1)).eqNullSafe(True)


def measure_skew(
    reports: DataFrame, time: str = "observed_at", keys: tuple[str, ...] = _TRACK
) -> SkewProfile:
    """Detect each track's skewed days from a small sample and choose split points at timestamp quantiles.

    Bursts get narrow slices and the rest of the day gets wide ones. Small inputs are not sampled.
    """
    if files.estimate_input_bytes(reports) <= SMALL_INPUT_BYTES:
        return SkewProfile()
    samples_per_slice = min(_SAMPLED_PER_SLICE, ROWS_PER_SLICE)
    count = col("count")
    second = col("second")
    day_window = Window.partitionBy(*keys, "_day")
    running_total = F.sum(count).over(day_window.orderBy(second))
    # Start a slice where the day's running total crosses a multiple of half a slice, and after a high-volume second.
    starts_slice = floor(2 * running_total / samples_per_slice) > floor(
        2 * (running_total - count) / samples_per_slice
    )
    split_points = sequence(
        second, second + (4 * count > samples_per_slice).cast("long")
    )
    skewed_days = storage.materialize(
        reports.select(*keys, time)
        .sample(samples_per_slice / ROWS_PER_SLICE, seed=0)
        .groupBy(
            *keys,
            time_bucket(time, DAY).alias("_day"),
            time_bucket(time, 1).alias("second"),
        )
        .count()
        .withColumn(
            "opens", starts_slice & (F.sum(count).over(day_window) > samples_per_slice)
        )
        .filter("opens")
        .groupBy(*keys, "_day")
        .agg(
            sort_array(flatten(collect_list(split_points))).alias("_cuts"),
            collect_list(when(count > samples_per_slice, second)).alias("_crowds"),
        )
    )
    total_splits, max_splits, has_hot_seconds = skewed_days.agg(
        F.sum(size("_cuts")), F.max(size("_cuts")), F.max(size("_crowds")) > 0
    ).first()
    return (
        SkewProfile(
            broadcast(skewed_days) if total_splits <= BROADCAST_ROWS else skewed_days,
            max_splits,
            has_hot_seconds,
            keys,
        )
        if total_splits
        else SkewProfile()
    )


def skew_aware_left_join(
    rows: DataFrame, lookup: DataFrame, key: str = "mmsi"
) -> DataFrame:
    """Left join to a lookup table that grows with the fleet, without letting hot keys overload a task.

    A small lookup is broadcast. For a large one, only the hot keys' entries are broadcast, so their rows
    avoid the shuffle, and the rest use a shuffle join. Adaptive query execution would not split the skewed
    partitions if a downstream step requires partitioning by id.
    """
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, "left")
    rows = storage.materialize(rows)
    hot_keys = storage.materialize(
        rows.groupBy(key).count().filter(col("count") > ROWS_PER_SLICE).select(key)
    )
    if hot_keys.isEmpty():
        return rows.join(lookup, key, "left")
    hot_keys = broadcast_if_small(hot_keys)
    hot_lookup = broadcast_if_small(
        storage.materialize(lookup.join(hot_keys, key, "left_semi"))
    )
    hot_joined = rows.join(hot_keys, key, "left_semi").join(hot_lookup, key, "left")
    return hot_joined.union(
        rows.join(hot_keys, key, "left_anti").join(lookup, key, "left")
    )


def replicate_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, in repartitioned batches so that no task generates too many copies."""
    batch_start = col("_first")
    batch_end = least(col("_first") + _REPEATS_AT_ONCE - 1, num_copies)
    return (
        rows.filter(num_copies > 0)
        .withColumn(
            "_first", explode(sequence(lit(1), num_copies, lit(_REPEATS_AT_ONCE)))
        )
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism,
            *rows.columns,
            batch_start,
        )
        .withColumn("_number", explode(sequence(batch_start, batch_end)))
        .select(*rows.columns)
    )
