"""Gate registry geometry, validation and revisions.

A gate is a directed line. Distances are measured in a local planar projection at the gate's latitude,
and are positive on the outbound side, which is the left when looking from start to end.
"""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    atan2,
    bround,
    coalesce,
    col,
    collect_list,
    cos,
    degrees,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    radians,
    sqrt,
    struct,
    when,
)

from tidegate import schemas
from tidegate.functions.geometry import (
    NM_PER_DEGREE,
    WORLD,
    Point,
    point,
    position,
    side,
)
from tidegate.functions.values import finite_or_null
from tidegate.operators.joins import broadcast_if_small

DIRECTIONS = ("inbound", "outbound")
_ENDPOINT_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")
_VALIDATION_MESSAGES = {
    "no_name": "no name",
    "repeated_name": "more than one definition",
    "missing_coordinate": "a missing coordinate",
    "out_of_range": "a coordinate out of range",
    "zero_length": "zero length: its endpoints coincide",
    "bad_direction": "a laden direction other than 'inbound' or 'outbound'",
}

# Gate count of each validated registry. DataFrames are immutable, so each only needs validating once.
_validation_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _is_zero_length() -> Column:
    return (col("start_lat") == col("end_lat")) & (col("start_lon") == col("end_lon"))


def _first_validation_error() -> Column:
    """Return the first validation error code for a gate definition, or null if it is valid."""
    has_missing_coordinate = array_contains(
        array(*(finite_or_null(name).isNull() for name in _ENDPOINT_COLUMNS)), True
    )
    in_range = WORLD.contains(point("start_lat", "start_lon")) & WORLD.contains(
        point("end_lat", "end_lon")
    )
    return (
        when(has_missing_coordinate, "missing_coordinate")
        .when(~in_range, "out_of_range")
        .when(_is_zero_length(), "zero_length")
        .when(
            ~col("laden_direction").isin(*DIRECTIONS).eqNullSafe(True), "bad_direction"
        )
    )


def validate_registry(gates: DataFrame) -> int:
    """Return the gate count, raising ValueError unless every gate has a unique name and a valid definition."""
    if gates not in _validation_cache:
        error_code = (
            when(isnull("gate"), "no_name")
            .when(F.count("*") > 1, "repeated_name")
            .otherwise(F.min(_first_validation_error()))
        )
        results = gates.coalesce(1).groupBy("gate").agg(error_code.alias("fault"))
        count, first_error = results.agg(
            F.count("*"), F.min(when(isnotnull("fault"), struct("*")))
        ).first()
        if first_error:
            raise ValueError(
                f"Gate {first_error.gate!r} has {_VALIDATION_MESSAGES[first_error.fault]}"
            )
        _validation_cache[gates] = count
    return _validation_cache[gates]


def _midpoint() -> Point:
    return Point(
        (col("start_lat") + col("end_lat")) / 2, (col("start_lon") + col("end_lon")) / 2
    )


def _offset_from_start(location: Point) -> tuple[Column, Column]:
    """Return the east and north offsets from the gate's start, in nautical miles."""
    east = (location.lon - col("start_lon")) * col("nm_per_lon")
    return east, (location.lat - col("start_lat")) * NM_PER_DEGREE


def _with_local_projection(gates: DataFrame) -> DataFrame:
    """Precompute each gate's local projection to avoid per-report trigonometry."""
    east, north = _offset_from_start(point("end_lat", "end_lon"))
    return gates.withColumn(
        "nm_per_lon", NM_PER_DEGREE * cos(radians(_midpoint().lat))
    ).withColumns(
        {
            "span_east": east,
            "span_north": north,
            "span_squared": east * east + north * north,
        }
    )


def distance_from_line(location: Point) -> Column:
    """Return the signed distance in nm from the gate's infinite line. Requires columns from `join_gates`."""
    east, north = _offset_from_start(location)
    return (col("span_east") * north - col("span_north") * east) / sqrt("span_squared")


def fraction_along_line(location: Point) -> Column:
    """Return the position along the gate (0 at its start, 1 at its end). Requires columns from `join_gates`."""
    east, north = _offset_from_start(location)
    return (col("span_east") * east + col("span_north") * north) / col("span_squared")


def filter_registered_gates(reports: DataFrame, gates: DataFrame) -> DataFrame:
    """Keep reports whose `gate` exactly matches a name in the registry."""
    return reports.join(
        broadcast_if_small(gates.select("gate"), _validation_cache.get(gates)),
        "gate",
        "left_semi",
    )


def join_gates(reports: DataFrame, gates: DataFrame) -> DataFrame:
    """Inner join reports to their gate's definition and local projection.

    Raises ValueError if the registry fails `validate_registry`.
    """
    gate_count = validate_registry(gates)
    return reports.join(
        broadcast_if_small(
            _with_local_projection(gates.select(*schemas.GATES.names)), gate_count
        ),
        "gate",
    )


def with_gate_distance(reports: DataFrame, gates: DataFrame) -> DataFrame:
    """Add `distance_nm` from the report's gate, and `laden`: whether its side matches the laden direction.

    Reports for unregistered gates are dropped. Non-finite coordinates become null.
    """
    sanitized = reports.withColumns(
        {name: finite_or_null(name) for name in ("latitude", "longitude")}
    )
    return (
        join_gates(sanitized, gates)
        .withColumn("distance_nm", finite_or_null(distance_from_line(position())))
        .withColumn("laden", side(col("distance_nm")) == col("laden_direction"))
        .select(*reports.columns, "distance_nm", "laden")
    )


def compute_signed_distances(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Return every raw report for a registered gate with its signed distance and side of the line."""
    distance = finite_or_null(distance_from_line(position())).alias("distance_nm")
    with_distance = join_gates(telemetry, gates).select(
        "gate", "mmsi", "observed_at", "latitude", "longitude", distance
    )
    return with_distance.withColumn("side", side(col("distance_nm")))


def build_gate_metadata(gates: DataFrame) -> DataFrame:
    """Return each gate's midpoint and outbound compass bearing for map display."""
    bearing = pmod(degrees(atan2(-col("span_north"), col("span_east"))), lit(360.0))
    midpoint = _midpoint()
    return _with_local_projection(gates).select(
        col("gate").alias("name"),
        midpoint.lat.alias("lat"),
        midpoint.lon.alias("lon"),
        "laden_direction",
        bround(bearing, 1).alias("outbound_bearing_deg"),
    )


def build_gate_pairs(gates: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Return all ordered pairs of distinct gate names, as the keys of a gate-by-gate matrix.

    The output is quadratic in the number of gates and independent of telemetry volume.
    """
    names = gates.agg(collect_list("gate")).scalar()
    return (
        gates.select(col("gate").alias(first_col), names.alias(second_col))
        .withColumn(second_col, explode(second_col))
        .filter(col(first_col) != col(second_col))
    )


def validate_revisions(revisions: DataFrame) -> DataFrame:
    """Add a `verdict` to each proposed revision: 'ok', or its first validation error code."""
    return revisions.withColumn(
        "verdict",
        coalesce(when(col("retired"), "ok"), _first_validation_error(), lit("ok")),
    )


def apply_revisions(gates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply valid revisions to the registry, recording the `revision_id` that last updated each gate.

    Each revision is a full definition or a retirement, so only the latest one per gate matters.
    """
    valid_revisions = validate_revisions(revisions).filter(col("verdict") == "ok")
    versions = gates.withColumn("retired", lit(False)).unionByName(
        valid_revisions, allowMissingColumns=True
    )
    definition_columns = (*_ENDPOINT_COLUMNS, "laden_direction")
    return (
        versions.groupBy("gate")
        .agg(
            F.max(
                struct("revised_at", "revision_id", "retired", *definition_columns)
            ).alias("latest")
        )
        .filter(~col("latest.retired"))
        .select(
            "gate", *(f"latest.{name}" for name in (*definition_columns, "revision_id"))
        )
    )
