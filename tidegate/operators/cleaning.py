"""Validation and deduplication of raw reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    unix_micros,
    when,
)

from tidegate.functions.clock import floor_time, utc_date
from tidegate.functions.geometry import WORLD, position
from tidegate.functions.values import finite_or_null, sort_key
from tidegate.operators.gates import filter_registered_gates
from tidegate.operators.joins import broadcast_if_small
from tidegate.operators.partitions import repartition_by_input_size
from tidegate.operators.skew import SkewProfile, measure_skew

# AIS sentinel values for 'not available'. Valid readings are in the range [0, sentinel).
NOT_AVAILABLE_SENTINELS = {"sog": 102.3, "cog": 360.0}

# Deduplication keeps the first report per key, ordered by the tiebreak columns and then the detail columns.
_DEDUP_KEY = ["observed_at", "mmsi", "gate"]
_TIEBREAK_COLUMNS = ["received_at", "latitude", "longitude"]
_DETAIL_COLUMNS = ["sog", "cog", "vessel_class", "capacity_dwt"]


def null_if_unavailable(name: str) -> Column:
    """Return the `sog` or `cog` column with sentinel and out-of-range values replaced by null."""
    value = col(name)
    return when((value >= 0) & (value < NOT_AVAILABLE_SENTINELS[name]), value)


def get_valid_reports(reports: DataFrame, gates: DataFrame) -> DataFrame:
    """Return reports with a registered gate and valid coordinates."""
    return filter_registered_gates(reports.filter(WORLD.contains(position())), gates)


def get_invalid_reports(reports: DataFrame, gates: DataFrame) -> DataFrame:
    """Return reports that fail validation, with a `reason` of 'unlisted_gate' or 'bad_position'."""
    registered_gates = broadcast_if_small(
        gates.select("gate", lit(True).alias("listed"))
    )
    has_valid_position = WORLD.contains(position()).eqNullSafe(True)
    reason = when(isnull("listed"), "unlisted_gate").when(
        ~has_valid_position, "bad_position"
    )
    validated = reports.join(registered_gates, "gate", "left").select(
        *reports.columns, reason.alias("reason")
    )
    return validated.filter(col("reason").isNotNull())


def _prepare_dedup_candidates(
    telemetry: DataFrame, gates: DataFrame, detail_columns: list[str]
) -> DataFrame:
    readings = {
        name: finite_or_null(name)
        for name in NOT_AVAILABLE_SENTINELS
        if name in detail_columns
    }
    return (
        get_valid_reports(telemetry, gates)
        .withColumns(readings)
        .select(*_DEDUP_KEY, *_TIEBREAK_COLUMNS, *detail_columns)
    )


def _min_row_per_group(
    candidates: DataFrame,
    keys: list[str],
    non_null_columns: list[str],
    detail_columns: list[str],
) -> DataFrame:
    """Return each group's minimum row and row count (`copies`). Both are partially aggregated before the shuffle."""
    groups = candidates.groupBy(*keys).agg(
        F.min(sort_key(non_null_columns, detail_columns)).alias("row"),
        count("*").alias("copies"),
    )
    return groups.select(
        *keys,
        *(f"row.{name}" for name in (*non_null_columns, *detail_columns)),
        "copies",
    )


def _select_output_columns(
    deduplicated: DataFrame, time_column: str, *detail_columns: str
) -> DataFrame:
    values = (
        (
            null_if_unavailable(name).alias(name)
            if name in NOT_AVAILABLE_SENTINELS
            else name
        )
        for name in detail_columns
    )
    return deduplicated.select(
        "gate", "mmsi", time_column, "latitude", "longitude", *values
    )


def clean_reports(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Keep the first valid report received per gate, vessel and timestamp, with the number of `copies`."""
    deduplicated = _min_row_per_group(
        _prepare_dedup_candidates(telemetry, gates, _DETAIL_COLUMNS),
        _DEDUP_KEY,
        _TIEBREAK_COLUMNS,
        _DETAIL_COLUMNS,
    )
    return _select_output_columns(
        deduplicated, "observed_at", *_DETAIL_COLUMNS, "copies"
    )


def deduplicate_fixes(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Deduplicate like `clean_reports`, but include position in the key to keep vessels that share an MMSI."""
    keys = [*_DEDUP_KEY, "latitude", "longitude"]
    deduplicated = _min_row_per_group(
        _prepare_dedup_candidates(telemetry, gates, _DETAIL_COLUMNS),
        keys,
        ["received_at"],
        _DETAIL_COLUMNS,
    )
    return _select_output_columns(deduplicated, "observed_at", *_DETAIL_COLUMNS)


def clean_tracks(
    telemetry: DataFrame,
    gates: DataFrame,
    up_to: str | None = None,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """Clean like `clean_reports`, partitioning by vessel and day so track operators avoid another shuffle.

    The output has the position, then `sog`, `cog`, `vessel_class` and `capacity_dwt`, up to and including
    the column named in `up_to`. Later columns cannot affect earlier ones, so they are pruned from the scan.

    Skewed (MMSI, day) keys that are too large for one task are first deduplicated by aggregation, which
    caps them at one report per gate and second. `skew` is measured if not provided.
    """
    detail_columns = (
        _DETAIL_COLUMNS[: _DETAIL_COLUMNS.index(up_to) + 1] if up_to else []
    )
    candidates = _prepare_dedup_candidates(telemetry, gates, detail_columns)
    skew = skew or measure_skew(telemetry)
    if skew.days is not None:
        flagged = skew.with_cuts(candidates, "observed_at")
        is_skewed = isnotnull("_cuts")
        pre_aggregated = _min_row_per_group(
            flagged.filter(is_skewed), _DEDUP_KEY, _TIEBREAK_COLUMNS, detail_columns
        ).drop("copies")
        candidates = (
            flagged.filter(~is_skewed)
            .select(*pre_aggregated.columns)
            .unionByName(pre_aggregated)
        )

    day = utc_date("observed_at")
    sort_columns = [
        "observed_at",
        *_TIEBREAK_COLUMNS,
        *map(asc_nulls_last, detail_columns),
    ]
    previous_observed_at = lag("observed_at").over(
        Window.partitionBy("mmsi", "gate", day).orderBy(*sort_columns)
    )
    deduplicated = (
        repartition_by_input_size(candidates, "mmsi", day)
        .sortWithinPartitions("mmsi", "gate", day, *sort_columns)
        .withColumn("is_repeat", previous_observed_at.eqNullSafe(col("observed_at")))
        .filter(~col("is_repeat"))
    )
    return _select_output_columns(deduplicated, "observed_at", *detail_columns)


def get_latest_clean_reports(
    telemetry: DataFrame, gates: DataFrame, period_seconds: int
) -> DataFrame:
    """Return the latest clean report per track and period (`period_start`), using a single aggregation."""
    candidates = _prepare_dedup_candidates(
        telemetry, gates, _DETAIL_COLUMNS
    ).withColumns(
        {
            "period_start": floor_time("observed_at", period_seconds),
            "age": -unix_micros("observed_at"),
        }
    )
    latest_reports = _min_row_per_group(
        candidates,
        ["mmsi", "gate", "period_start"],
        ["age", *_TIEBREAK_COLUMNS],
        _DETAIL_COLUMNS,
    )
    return _select_output_columns(latest_reports, "period_start", *_DETAIL_COLUMNS)
