"""Input tables, stored as `<name>.parquet` files or folders under one root folder."""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate import schemas

# Two default straits: name, start point, end point and laden direction. The coordinates are illustrative.
DEFAULT_GATES = [
    ("strait_of_hormuz", 26.60, 56.19, 26.55, 56.25, "outbound"),
    ("strait_of_malacca", 2.60, 101.20, 2.40, 101.45, "outbound"),
]


def create_default_gates(spark: SparkSession) -> DataFrame:
    """Create the fallback gate registry, used when there is no gates table."""
    rows = [dict(zip(schemas.GATES.names, gate)) for gate in DEFAULT_GATES]
    return spark.createDataFrame(pa.Table.from_pylist(rows), schemas.GATES)


class Tables:
    """Lazily loads each input table with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @cached_property
    def telemetry(self) -> DataFrame:
        """Raw position reports collected for each gate."""
        return self._read("telemetry", schemas.TELEMETRY)

    @cached_property
    def shared_id_reports(self) -> DataFrame:
        """Position reports for IDs used by several vessels at once, as telemetry without class or capacity."""
        return self._read("shared_id_reports", schemas.TELEMETRY)

    @cached_property
    def telemetry_lines(self) -> DataFrame:
        """Numbered lines from late-delivered CSV files."""
        return self._read("telemetry_lines", schemas.TELEMETRY_LINES)

    @cached_property
    def feed_messages(self) -> DataFrame:
        """Raw live feed messages, each with a topic and a JSON payload."""
        return self._read("feed_messages", schemas.FEED_MESSAGES)

    @cached_property
    def vessel_metadata(self) -> DataFrame:
        """Raw static and voyage reports, as entered by crews."""
        return self._read("vessel_metadata", schemas.VESSEL_METADATA)

    @cached_property
    def vessel_register(self) -> DataFrame:
        """Certified vessel attributes, one row per registered vessel."""
        return self._read("vessel_register", schemas.VESSEL_REGISTER)

    @cached_property
    def gates(self) -> DataFrame:
        """The gate registry: directed lines with the outbound side on the left."""
        return self._read("gates", schemas.GATES)

    @cached_property
    def gate_revisions(self) -> DataFrame:
        """Proposed edits to the gate registry."""
        return self._read("gate_revisions", schemas.GATE_REVISIONS)

    @cached_property
    def sea_regions(self) -> DataFrame:
        """Named bounding boxes, some of which feed a gate."""
        return self._read("sea_regions", schemas.SEA_REGIONS)

    @cached_property
    def ports(self) -> DataFrame:
        """Ports, modeled as circular geofences."""
        return self._read("ports", schemas.PORTS)
