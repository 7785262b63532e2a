"""The flow network: ports and regions as nodes, and voyages and gate-to-gate legs as links."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    lag,
    sequence,
    try_divide,
    zeroifnull,
)

from tidegate.functions.clock import (
    HOUR,
    hours_between,
    seconds_between,
    utc_date,
    week_start,
)
from tidegate.functions.geometry import great_circle_nm, point
from tidegate.operators.distributions import compute_median_bounds
from tidegate.operators.gates import build_gate_metadata, build_gate_pairs
from tidegate.operators.graphs import find_shortest_paths, page_rank
from tidegate.operators.joins import broadcast_if_small
from tidegate.operators.sequences import SequenceSpec, summarize_runs, with_previous
from tidegate.operators.skew import skew_aware_left_join
from tidegate.operators.spatial import join_boxes, with_port
from tidegate.operators.tracks import (
    MAX_KNOTS,
    VESSEL_ORDER,
    VISIT_GAP_SECONDS,
    within_seconds,
)
from tidegate.sources.storage import materialize

CROSSING_ORDER = SequenceSpec(("mmsi",), "crossed_at", ties=("gate",))
_LINK_KEY = ["from_gate", "to_gate"]


def _traffic_aggregates(count_alias: str) -> list[Column]:
    return [
        count("*").alias(count_alias),
        count_distinct("mmsi").alias("vessels"),
        F.sum(zeroifnull("capacity_dwt")).alias("capacity_dwt"),
    ]


def compute_region_activity(reports: DataFrame, regions: DataFrame) -> DataFrame:
    """Aggregate cleaned reports, vessels and tonnage per region and day. Each vessel's tonnage counts once."""
    return (
        join_boxes(reports, regions, "region_name")
        .groupBy("region_name", utc_date("observed_at").alias("event_date"), "mmsi")
        .agg(
            count("*").alias("reports"),
            zeroifnull(F.max("capacity_dwt")).alias("capacity_dwt"),
        )
        .groupBy("region_name", "event_date")
        .agg(
            F.sum("reports").alias("reports"),
            count("*").alias("vessels"),
            F.sum("capacity_dwt").alias("capacity_dwt"),
        )
    )


def port_calls(
    reports: DataFrame, ports: DataFrame, min_stay_seconds: int = HOUR
) -> DataFrame:
    """Sessionize each vessel's cleaned reports, across all gates, into stays within a port's radius."""
    meets_min_stay = (
        seconds_between("first.observed_at", "last.observed_at") >= min_stay_seconds
    )
    stays = summarize_runs(
        with_port(reports, ports),
        VESSEL_ORDER,
        ["port_id"],
        continues=lambda a, b: a["port_id"].eqNullSafe(b["port_id"])
        & within_seconds(VISIT_GAP_SECONDS)(a, b),
        keep=col("first.port_id").isNotNull() & meets_min_stay,
    )
    return stays.select(
        "mmsi",
        col("first.observed_at").alias("arrived_at"),
        col("last.observed_at").alias("departed_at"),
        "first.port_id",
        col("rows").alias("reports"),
    )


def build_voyages(port_calls: DataFrame) -> DataFrame:
    """Pair consecutive calls at different ports into voyages, with the `hours` at sea.

    Port calls are long and never overlap, so each MMSI's window partition stays small regardless of report volume.
    """
    vessel_window = Window.partitionBy("mmsi").orderBy("arrived_at")
    return port_calls.select(
        "mmsi",
        lag("port_id").over(vessel_window).alias("from_port_id"),
        col("port_id").alias("to_port_id"),
        hours_between(lag("departed_at").over(vessel_window), "arrived_at").alias(
            "hours"
        ),
    ).filter("from_port_id != to_port_id")


def compute_port_flows(port_calls: DataFrame, vessel_register: DataFrame) -> DataFrame:
    """Compute the origin-destination matrix: voyages, vessels, tonnage and mean hours between ports."""
    return (
        skew_aware_left_join(build_voyages(port_calls), vessel_register)
        .groupBy("from_port_id", "to_port_id")
        .agg(*_traffic_aggregates("voyages"), avg("hours").alias("mean_hours"))
    )


def compute_port_page_rank(port_calls: DataFrame, ports: DataFrame) -> DataFrame:
    """Compute every port's PageRank `score` in the network of observed voyages."""
    edges = (
        build_voyages(port_calls)
        .groupBy("from_port_id", "to_port_id")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(ports.select(col("port_id").alias("node")), edges).toDF(
        "port_id", "score"
    )


def build_gate_legs(crossings: DataFrame, gates: DataFrame) -> DataFrame:
    """Pair each vessel's consecutive buffered crossings at different gates, where the implied speed is plausible."""
    midpoints = build_gate_metadata(gates).select(
        col("name").alias("gate"), "lat", "lon"
    )
    with_midpoints = crossings.join(broadcast_if_small(midpoints), "gate")
    hours = hours_between("previous.crossed_at", "crossed_at")
    distance_nm = great_circle_nm(
        point("previous.lat", "previous.lon"), point("lat", "lon")
    )
    is_valid_leg = (col("previous.gate") != col("gate")) & (
        distance_nm < MAX_KNOTS * hours
    )
    return with_previous(
        with_midpoints,
        CROSSING_ORDER,
        ["gate", "crossed_at", "lat", "lon"],
        keep=is_valid_leg,
    ).select(
        col("previous.gate").alias("from_gate"),
        col("gate").alias("to_gate"),
        "mmsi",
        "crossed_at",
        "capacity_dwt",
        hours.alias("hours"),
    )


def _compute_median_hours(legs: DataFrame) -> DataFrame:
    median = (col("lower_middle") + col("upper_middle")) / 2
    return compute_median_bounds(legs, _LINK_KEY, "hours").select(
        *_LINK_KEY, median.alias("median_hours")
    )


def compute_gate_flows(legs: DataFrame) -> DataFrame:
    """Aggregate legs, vessels, tonnage and exact median hours for each gate-to-gate link."""
    legs = materialize(legs)
    return (
        legs.groupBy(*_LINK_KEY)
        .agg(*_traffic_aggregates("legs"))
        .join(_compute_median_hours(legs), _LINK_KEY)
    )


def compute_weekly_route_shift(legs: DataFrame) -> DataFrame:
    """Compare each link's leg count and share of its origin gate's departures week over week."""
    weekly_counts = materialize(
        legs.groupBy(
            *_LINK_KEY, week_start(utc_date("crossed_at")).alias("week_start")
        ).agg(count("*").alias("legs"))
    )
    weeks = weekly_counts.agg(
        sequence(F.min("week_start"), F.max("week_start"), expr("INTERVAL 1 WEEK"))
    ).scalar()
    departures = F.sum("legs").over(Window.partitionBy("from_gate", "week_start"))
    link_window = Window.partitionBy(*_LINK_KEY).orderBy("week_start")
    return (
        weekly_counts.select(*_LINK_KEY)
        .distinct()
        .withColumn("weeks", weeks)
        .select(*_LINK_KEY, explode("weeks").alias("week_start"))
        .join(weekly_counts, [*_LINK_KEY, "week_start"], "left")
        .fillna(0)
        .withColumn("share", try_divide("legs", departures))
        .select(
            *_LINK_KEY,
            "week_start",
            "legs",
            (col("legs") - lag("legs").over(link_window)).alias("legs_change"),
            "share",
            lag("share").over(link_window).alias("previous_share"),
        )
    )


def compute_closure_detours(legs: DataFrame) -> DataFrame:
    """Compute the shortest travel time between connected gates, both normally and with each other gate closed."""
    edges = materialize(
        _compute_median_hours(materialize(legs)).toDF("source", "target", "cost")
    )
    connected_gates = edges.select(
        explode(array("source", "target")).alias("gate")
    ).distinct()
    closures = build_gate_pairs(connected_gates, "origin", "avoiding")
    origins = closures.unionByName(
        connected_gates.toDF("origin"), allowMissingColumns=True
    )
    paths = find_shortest_paths(edges, materialize(origins))
    baseline = paths.filter(isnull("avoiding")).select(
        "origin", "node", col("cost").alias("normal_hours")
    )
    return (
        baseline.join(closures, "origin")
        .filter("avoiding != node")
        .join(paths, ["origin", "avoiding", "node"], "left")
        .select("avoiding", "origin", "node", "normal_hours", "cost")
        .toDF("closed_gate", *_LINK_KEY, "normal_hours", "detour_hours")
    )
