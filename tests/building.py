"""Helpers for building small test tables."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidegate import schemas

BASE_TIMESTAMP = datetime(2026, 7, 17, tzinfo=UTC)


def at_hour(hours: float) -> datetime:
    """Return the timestamp `hours` after 2026-07-17 00:00 UTC, rounded to the second."""
    return BASE_TIMESTAMP + timedelta(seconds=round(hours * 3600))


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or mappings. Missing columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_equator_gates(
    spark: SparkSession, *names: str, laden: str = "outbound"
) -> DataFrame:
    """Build gates from (0, 0) to (0, 1), so a report's distance to the gate is exactly 60 times its latitude."""
    return make_df(
        spark,
        schemas.GATES,
        [(name, 0.0, 0.0, 0.0, 1.0, laden) for name in names or ["g"]],
    )


def report(
    hours: float, latitude: float | None, delay_hours: float = 0, **columns: object
) -> dict:
    """Build a position report, defaulting to a tanker at gate 'g'."""
    defaults = {
        "gate": "g",
        "mmsi": 1,
        "longitude": 0.5,
        "vessel_class": "crude_tanker",
        "capacity_dwt": 1000,
    }
    timestamps = {
        "observed_at": at_hour(hours),
        "received_at": at_hour(hours + delay_hours),
    }
    return {**defaults, **timestamps, "latitude": latitude, **columns}


def telemetry(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    """Build a telemetry DataFrame from position reports."""
    return make_df(spark, schemas.TELEMETRY, reports)


def write_fleet_telemetry(
    spark: SparkSession, output_dir: Path, vessels: int, hours: int
) -> DataFrame:
    """Write and read back Parquet telemetry in which each vessel reports hourly from alternating sides of the gate."""
    reports = (
        report(hour, (-1) ** hour / 10, mmsi=mmsi)
        for hour in range(hours)
        for mmsi in range(vessels)
    )
    telemetry(spark, reports).write.parquet(f"{output_dir}/fleet")
    return spark.read.parquet(f"{output_dir}/fleet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order: scalars for one column, otherwise tuples. Timestamps are in UTC."""
    records = df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    return [
        record[columns[0]] if len(columns) == 1 else tuple(record.values())
        for record in records
    ]


def get_file_mtimes(root_dir: Path | str) -> dict[str, int]:
    """Return the modification time of each non-hidden file under `root_dir`, keyed by relative path."""
    paths = {
        path.relative_to(root_dir): path
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }
    visible_paths = (
        name
        for name in paths
        if not any(part.startswith(("_", ".")) for part in name.parts)
    )
    return {str(name): paths[name].stat().st_mtime_ns for name in visible_paths}
