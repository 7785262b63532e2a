"""Ingestion of late-arriving telemetry CSV files, each with its own column layout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    regexp_replace,
    size,
    struct,
    substring_index,
    when,
)

from tidegate.functions.clock import parse_instant, utc_date
from tidegate.functions.csv_fields import split_fields
from tidegate.functions.values import (
    evaluate_once,
    finite_or_null,
    parse_decimal,
    parse_integer,
    sort_key,
)
from tidegate.operators.cleaning import get_valid_reports
from tidegate.operators.joins import broadcast_if_small
from tidegate.operators.partitions import repartition_by_input_size
from tidegate.sources.storage import materialize

REPORT_KEY = ["gate", "mmsi", "observed_at"]
REPORT_VALUE_COLUMNS = ["latitude", "longitude", "vessel_class", "capacity_dwt"]

_REQUIRED_COLUMNS = ("observed_at", "mmsi")
_PARSERS = {
    "observed_at": parse_instant,
    "mmsi": parse_integer,
    "latitude": parse_decimal,
    "longitude": parse_decimal,
    "signed_gate_distance_nm": parse_decimal,
    "vessel_class": lambda text: text,
    "capacity_dwt": parse_integer,
}


def _parse_headers(split_lines: DataFrame) -> DataFrame:
    """Return each file's field count (`width`) and known columns' 0-based indexes (`<name>_place`, -1 if absent)."""
    column_indexes = (
        (array_position("fields", name).cast("int") - 1).alias(f"{name}_place")
        for name in _PARSERS
    )
    return split_lines.filter(col("line_no") == 1).select(
        "file_path", size("fields").alias("width"), *column_indexes
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line using its file's header, and add a rejection `reason` if it is invalid.

    Headers are joined to the lines, so a single large file is parsed in parallel across its partitions.
    Only rejected lines keep their `line_text`.
    """
    split_lines = lines.filter(col("line_text") != "").withColumn(
        "fields", split_fields(col("line_text"))
    )
    raw_values = {name: col(f"{name}_text") for name in _PARSERS}
    data_lines = (
        split_lines.filter(col("line_no") != 1)
        .join(
            broadcast_if_small(materialize(_parse_headers(split_lines))),
            "file_path",
            "left",
        )
        .withColumns(
            {
                f"{name}_text": nullif(get("fields", f"{name}_place"), lit(""))
                for name in _PARSERS
            }
        )
    )
    parsed_lines = evaluate_once(
        data_lines,
        **{name: parse(raw_values[name]) for name, parse in _PARSERS.items()},
    )

    reason = when(isnull("width"), "no_header").when(
        size("fields") != col("width"), "field_count"
    )
    for name, raw_value in raw_values.items():
        expects_value = lit(name in _REQUIRED_COLUMNS) | raw_value.isNotNull()
        reason = reason.when(expects_value & isnull(name), f"bad_{name}")
    return parsed_lines.withColumn("reason", reason).select(
        "file_path",
        "line_no",
        when(isnotnull("reason"), col("line_text")).alias("line_text"),
        regexp_replace(substring_index("file_path", "/", -1), r"\.csv\z", "").alias(
            "gate"
        ),
        *(
            finite_or_null(name).alias(name) if parse is parse_decimal else name
            for name, parse in _PARSERS.items()
        ),
        "reason",
    )


def get_accepted_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the parsed reports from lines that passed validation."""
    return validated_lines.filter(isnull("reason")).select(
        "file_path", "gate", *_PARSERS
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return lines that failed validation, with their original text and rejection reason."""
    return validated_lines.filter(col("reason").isNotNull()).select(
        "file_path", "line_no", "line_text", "reason"
    )


def get_latest_corrections(delivered_reports: DataFrame, gates: DataFrame) -> DataFrame:
    """Return one valid report per gate, vessel and timestamp, preferring the latest delivery."""
    min_report = F.min(
        sort_key(["latitude", "longitude"], ["vessel_class", "capacity_dwt"])
    )
    return (
        get_valid_reports(delivered_reports, gates)
        .groupBy(*REPORT_KEY, "file_path")
        .agg(min_report.alias("report"))
        .groupBy(*REPORT_KEY)
        .agg(max_by("report", "file_path").alias("report"))
        .select(*REPORT_KEY, *(f"report.{name}" for name in REPORT_VALUE_COLUMNS))
    )


def upsert_corrections(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rows from `get_latest_corrections` and label each `change`. Nulls never overwrite stored values.

    Both inputs are range-partitioned by day and track, so the result can be written by day without another shuffle.
    """
    partition_keys = ["day", *REPORT_KEY]
    is_stored = col("is_stored")
    row_values = struct(*REPORT_VALUE_COLUMNS)

    def tag_source(df: DataFrame, stored_flag: bool) -> DataFrame:
        day = utc_date("observed_at").alias("day")
        return df.select(
            day, *REPORT_KEY, *REPORT_VALUE_COLUMNS, lit(stored_flag).alias("is_stored")
        )

    key_window = Window.partitionBy(*partition_keys)
    match_columns = {
        "correction": F.max(when(~is_stored, row_values)).over(key_window),
        "known": F.max(is_stored).over(key_window),
    }
    merged_values = struct(
        *(
            coalesce(f"correction.{name}", name).alias(name)
            for name in REPORT_VALUE_COLUMNS
        )
    )
    change_type = (
        when(~is_stored, "inserted")
        .when(col("new") == row_values, "kept")
        .otherwise("updated")
    )
    return (
        repartition_by_input_size(
            tag_source(stored, True).union(tag_source(incoming, False)),
            *partition_keys,
            ranges=True,
        )
        .withColumns(match_columns)
        .filter(is_stored | ~col("known"))
        .withColumn("new", merged_values)
        .select(*REPORT_KEY, "new.*", change_type.alias("change"))
    )
