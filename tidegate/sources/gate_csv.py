"""Read and write telemetry as CSV with headers. Each gate has one `<gate>.csv` file or folder of part files."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from tidegate import schemas
from tidegate.functions.clock import format_timestamp
from tidegate.operators.joins import broadcast_if_small
from tidegate.sources import files, storage

_REQUIRED_COLUMNS = ("observed_at", "mmsi", "latitude", "longitude")
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_GATE_PATH_PATTERN = re.compile(
    r"/gate=(?P<partition>[^/]+)/[^/]+\Z|/(?P<name>[^/]+)\.csv(/[^/]+)?\Z"
)
_HEADER_BYTES = 1 << 14
_HEADER_READERS = 32

# An empty field is null regardless of this value. A non-empty sentinel preserves `""` as an empty string.
_NULL_SENTINEL = "\x00"


def _parse_gate_from_path(path: str) -> str:
    """Extract the gate name from `gate=<gate>/<part>`, `<gate>.csv/<part>` or `<gate>.csv`."""
    match = _GATE_PATH_PATTERN.search(path)
    return match["name"] or unquote(match["partition"])


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Read and validate the column names in the first non-blank line. Return an empty tuple for an empty file."""
    head = files.read_first_bytes(spark, path, _HEADER_BYTES).decode(
        "utf-8-sig", "replace"
    )
    header = tuple(next(csv.reader(filter(str.strip, head.splitlines())), ()))
    if missing := [name for name in _REQUIRED_COLUMNS if header and name not in header]:
        raise ValueError(f"{path} has no column {missing[0]!r}")
    return header


def _parse_csv_files(
    spark: SparkSession, headers: Mapping[str, tuple[str, ...]], multiline: bool
) -> DataFrame:
    """Parse the URIs in `headers`, adding a `file` column. Single-line mode flags malformed rows as `suspect`."""
    paths_by_header, dfs = defaultdict(list), []
    for uri, header in headers.items():
        paths_by_header[header].append(unquote(uri))
    mode = "FAILFAST" if multiline else "PERMISSIVE"
    options = {"multiLine": multiline, "mode": mode, "nullValue": _NULL_SENTINEL}
    for header, paths in paths_by_header.items():
        # Spark applies a CSV schema by position, so build it in header order.
        fields = {field.name: field for field in schemas.GATE_CSV}
        schema = StructType(
            [
                fields.pop(name, StructField(f"_{i}", StringType()))
                for i, name in enumerate(header)
            ]
        )
        df = storage.read_files(
            spark,
            paths,
            schema.add("_corrupt_record", "string"),
            "csv",
            **_CSV_OPTIONS,
            **options,
        )
        missing_cols = {
            name: lit(None).cast(field.dataType) for name, field in fields.items()
        }
        is_malformed = isnotnull("_corrupt_record") | isnull("observed_at")
        flagged_df = df.withColumns(
            {
                **missing_cols,
                "file": col("_metadata.file_path"),
                "suspect": is_malformed,
            }
        )
        dfs.append(flagged_df.select("file", "suspect", *schemas.GATE_CSV.names))
    return reduce(DataFrame.union, dfs)


def read_gate_csv(
    spark: SparkSession, folder: str, gates: DataFrame, multiline: bool = False
) -> DataFrame:
    """Parse the listed gates' CSV files and materialize them as scratch Parquet, matching columns by header name.

    Large files are split across tasks. A file that fails single-line parsing is retried in multiline mode,
    which uses one task and allows line breaks in quoted fields. Set `multiline` to read all files that way.
    A value of the wrong type fails the job. The label, class and capacity columns are optional.
    """
    # This fetches only file names, from the file index that Spark builds to plan a scan.
    uris = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).inputFiles()
    gate_names = {row.gate for row in gates.select("gate").collect()}
    gate_by_uri = {
        uri: gate
        for uri in uris
        if (gate := _parse_gate_from_path(unquote(uri))) in gate_names
    }
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        parsed_headers = pool.map(
            partial(_read_header, spark), map(unquote, gate_by_uri)
        )
        headers = {
            uri: header for uri, header in zip(gate_by_uri, parsed_headers) if header
        }
    if not headers:
        return storage.create_empty_df(
            spark, StructType([schemas.TELEMETRY["gate"], *schemas.GATE_CSV])
        )

    # Normalize the join key: a URI without an authority has one slash in a scan but three in the listing.
    lookup_table = pa.table(
        {"uri": list(gate_by_uri), "gate": list(gate_by_uri.values())}
    )
    lookup_df = spark.createDataFrame(lookup_table).withColumn(
        "file", regexp_replace("uri", r"^(\w+):///", "$1:/")
    )

    def stage_files(
        file_headers: Mapping[str, tuple[str, ...]], use_multiline: bool
    ) -> DataFrame:
        df = _parse_csv_files(spark, file_headers, use_multiline).join(
            broadcast_if_small(lookup_df, len(gate_by_uri)), "file", "left"
        )
        gate = coalesce(
            "gate", raise_error(concat(lit("No gate is known for "), "file"))
        ).alias("gate")
        suspect_uri = when(col("suspect"), col("uri")).alias("suspect")
        return storage.materialize(
            df.select(
                gate,
                *schemas.GATE_CSV.names,
                xxhash64("uri").alias("file"),
                suspect_uri,
            )
        )

    df = stage_files(headers, multiline)
    suspect_files_df = (
        df.filter(isnotnull("suspect")).select("suspect", "file").distinct()
    )
    if retry_headers := (
        {}
        if multiline
        else {uri: headers[uri] for uri, _ in suspect_files_df.collect()}
    ):
        df = df.join(
            broadcast_if_small(suspect_files_df, len(retry_headers)),
            "file",
            "left_anti",
        ).unionByName(stage_files(retry_headers, True))
    return df.select("gate", *schemas.GATE_CSV.names)


def write_gate_csv(telemetry: DataFrame, folder: str) -> None:
    """Export telemetry as `gate=<gate>/part-*.csv`, keeping nulls, empty strings and whitespace distinct."""
    df = telemetry.select("gate", *schemas.GATE_CSV.names).withColumn(
        "observed_at", format_timestamp("observed_at")
    )
    storage.replace_table(df, folder, ["gate"], "csv", **_CSV_OPTIONS)
