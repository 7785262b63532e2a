"""Schemas for the input tables and persisted datasets.

Timestamps are in UTC, angles in degrees and speeds in knots; `nm` is nautical miles.
`mmsi` is the vessel ID, `dwt` is deadweight tonnes, and `sog` and `cog` are speed and course over ground.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_BOOLEAN = BooleanType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DATE = DateType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TELEMETRY = _build_schema(
    mmsi=_LONG,
    observed_at=_INSTANT,
    gate=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    signed_gate_distance_nm=_DOUBLE,
    vessel_class=_TEXT,
    capacity_dwt=_LONG,
    sog=_DOUBLE,
    cog=_DOUBLE,
    received_at=_INSTANT,
)

GATE_CSV = _build_schema(
    observed_at=_INSTANT,
    mmsi=_LONG,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    signed_gate_distance_nm=_DOUBLE,
    vessel_class=_TEXT,
    capacity_dwt=_LONG,
)

TELEMETRY_LINES = _build_schema(file_path=_TEXT, line_no=_LONG, line_text=_TEXT)

FEED_MESSAGES = _build_schema(
    message_id=_LONG, topic=_TEXT, payload=_TEXT, received_at=_INSTANT
)

OBSERVATIONS = _build_schema(
    observed_at=_INSTANT,
    mmsi=_LONG,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    sog=_DOUBLE,
    cog=_DOUBLE,
)

VESSEL_METADATA = _build_schema(
    mmsi=_LONG,
    reported_at=_INSTANT,
    vessel_name=_TEXT,
    ship_type=_INT,
    length_m=_INT,
    beam_m=_INT,
    draught_m=_DOUBLE,
    destination=_TEXT,
    received_at=_INSTANT,
)

VESSEL_REGISTER = _build_schema(
    mmsi=_LONG, vessel_class=_TEXT, capacity_dwt=_LONG, design_draught_m=_DOUBLE
)

GATES = _build_schema(
    gate=_TEXT,
    start_lat=_DOUBLE,
    start_lon=_DOUBLE,
    end_lat=_DOUBLE,
    end_lon=_DOUBLE,
    laden_direction=_TEXT,
)

GATE_REVISIONS = _build_schema(
    revision_id=_LONG,
    gate=_TEXT,
    revised_at=_INSTANT,
    start_lat=_DOUBLE,
    start_lon=_DOUBLE,
    end_lat=_DOUBLE,
    end_lon=_DOUBLE,
    laden_direction=_TEXT,
    retired=_BOOLEAN,
)

GATE_METADATA = _build_schema(
    name=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
    laden_direction=_TEXT,
    outbound_bearing_deg=_DOUBLE,
)

SEA_REGIONS = _build_schema(
    region_name=_TEXT,
    lat_min=_DOUBLE,
    lat_max=_DOUBLE,
    lon_min=_DOUBLE,
    lon_max=_DOUBLE,
    gate=_TEXT,
)

PORTS = _build_schema(
    port_id=_LONG,
    port_name=_TEXT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    radius_nm=_DOUBLE,
)

CROSSINGS = _build_schema(
    gate=_TEXT,
    timestamp=_INSTANT,
    event_date=_DATE,
    mmsi=_LONG,
    direction=_TEXT,
    vessel_class=_TEXT,
    capacity_dwt=_LONG,
    laden=_BOOLEAN,
    laden_method=_TEXT,
    commodity=_TEXT,
    energy_gj=_DOUBLE,
)
