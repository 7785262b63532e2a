"""Detect vessel ids used by several ships at once and split their reports into per-ship tracks."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    radians,
    row_number,
    sin,
    unix_micros,
    when,
    xxhash64,
)

from tidegate.functions.clock import HOUR, utc_date
from tidegate.functions.geometry import great_circle_nm, opposite_sides, position, side
from tidegate.operators.crossings import TRACK_KEY
from tidegate.operators.graphs import connected_components
from tidegate.operators.joins import broadcast_if_small
from tidegate.operators.sequences import SequenceSpec, with_previous
from tidegate.operators.successors import find_best_successors
from tidegate.operators.tracks import (
    FIX_COLUMNS,
    MAX_KNOTS,
    VESSEL_ORDER,
    seconds_since_previous,
)
from tidegate.sources.storage import materialize, release_materialized


def flag_shared_ids(
    reports: DataFrame,
    tolerance_nm: float = 1.0,
    min_jumps: int = 5,
    max_moves_per_jump: int = 5,
) -> DataFrame:
    """Count each id's moves between cleaned reports and flag it as `suspect` if many are too fast for one ship."""
    max_distance_nm = tolerance_nm + MAX_KNOTS * seconds_since_previous() / HOUR
    is_jump = great_circle_nm(position("previous"), position()) > max_distance_nm
    jump_count = col("impossible_moves")
    return (
        with_previous(reports, VESSEL_ORDER, FIX_COLUMNS, keep=isnotnull("previous"))
        .groupBy("mmsi")
        .agg(count("*").alias("moves"), count_if(is_jump).alias("impossible_moves"))
        .withColumn(
            "suspect",
            (jump_count >= min_jumps)
            & (jump_count * max_moves_per_jump >= col("moves")),
        )
    )


def with_crossing_counts(ids: DataFrame, events: DataFrame) -> DataFrame:
    """Add a `crossings` column with the number of crossing events for each id."""
    counts = events.groupBy("mmsi").agg(count("*").alias("crossings"))
    return ids.join(counts, "mmsi", "left").fillna({"crossings": 0})


def _match_successors(fixes: DataFrame) -> DataFrame:
    """Match fixes to successors one-to-one. A track ends only if no feasible successor is unmatched.

    Each fix proposes to its lowest-cost unmatched successor, which accepts its lowest-cost proposal. Rejected
    fixes retry until none is rejected. Every iteration with a rejection also adds an edge, so the loop terminates.
    """
    is_accepted = (
        row_number().over(Window.partitionBy("other").orderBy("cost", "node")) == 1
    )
    candidates = fixes.withColumns({"seeking": lit(True), "free": lit(True)})
    edge_batches = []
    while True:
        proposals = materialize(
            find_best_successors(candidates).withColumn("won", is_accepted)
        )
        edge_batches.append(proposals.filter("won").drop("won"))
        rejected = proposals.filter("NOT won").select(
            "node", lit(True).alias("refused")
        )
        if rejected.isEmpty():
            return reduce(DataFrame.union, edge_batches)
        matched = edge_batches[-1].select(
            col("other").alias("node"), lit(True).alias("taken")
        )
        flag_updates = {
            "seeking": isnotnull("refused"),
            "free": col("free") & isnull("taken"),
        }
        updated = (
            candidates.join(matched, "node", "left")
            .join(rejected, "node", "left")
            .withColumns(flag_updates)
        )
        previous_candidates = candidates
        candidates = materialize(
            updated.filter("seeking OR free").select(candidates.columns)
        )
        if len(edge_batches) > 1:
            release_materialized(previous_candidates)


def get_suspect_reports(telemetry: DataFrame, id_flags: DataFrame) -> DataFrame:
    """Return the reports for ids that `flag_shared_ids` marked as suspect."""
    return telemetry.join(
        broadcast_if_small(materialize(id_flags.filter("suspect").select("mmsi"))),
        "mmsi",
        "left_semi",
    )


def split_tracks(located_reports: DataFrame) -> DataFrame:
    """Split the distinct fixes of shared ids into tracks that are feasible for a single ship.

    Fixes with the same vessel class and capacity are linked by dead reckoning; each connected component is a
    track. Every fix is returned with its `track_id` and the direction of the `crossing` it completes, if any.
    """
    fixes = materialize(
        located_reports.select(
            "gate",
            "mmsi",
            "observed_at",
            "latitude",
            "longitude",
            "distance_nm",
            xxhash64(*TRACK_KEY, "observed_at", "latitude", "longitude").alias("node"),
            xxhash64(*TRACK_KEY, "vessel_class", "capacity_dwt").alias("sender"),
            unix_micros("observed_at").alias("micros"),
            (col("sog") * sin(radians("cog"))).alias("east_knots"),
            (col("sog") * cos(radians("cog"))).alias("north_knots"),
        )
    )
    edges = _match_successors(fixes.drop(*TRACK_KEY, "observed_at", "distance_nm"))
    components = connected_components(edges, block=[col("block")])
    track_id = coalesce("component", "node").alias("track_id")
    distance = col("distance_nm")
    track_fixes = fixes.join(components, "node", "left").select(
        "gate", "mmsi", track_id, "observed_at", "latitude", "longitude", distance
    )
    crossing = when(
        opposite_sides(col("previous.distance_nm"), distance), side(distance)
    )
    fix_pairs = with_previous(
        track_fixes,
        SequenceSpec(("track_id", *TRACK_KEY), "observed_at"),
        ["distance_nm"],
    )
    return fix_pairs.select(*track_fixes.columns, crossing.alias("crossing"))


def count_daily_ship_crossings(track_fixes: DataFrame, min_fixes: int = 3) -> DataFrame:
    """Aggregate `split_tracks` output by gate and day. Fixes on tracks shorter than `min_fixes` are `stray_fixes`."""
    track_flags = track_fixes.groupBy("track_id").agg(
        (count("*") >= min_fixes).alias("is_ship")
    )
    is_ship = col("is_ship")
    crossing = col("crossing")
    return (
        track_fixes.join(track_flags, "track_id")
        .groupBy("gate", utc_date("observed_at").alias("event_date"))
        .agg(
            count("*").alias("fixes"),
            count_if(~is_ship).alias("stray_fixes"),
            count_distinct(when(is_ship, col("track_id"))).alias("tracks"),
            count_if(is_ship & (crossing == "inbound")).alias("inbound_crossings"),
            count_if(is_ship & (crossing == "outbound")).alias("outbound_crossings"),
        )
    )
