"""The crossing rule: a vessel crosses a gate when two consecutive reports lie on opposite sides.

The rule is deliberately plain. It reads raw reports, allows any gap, takes the gate's line as
unbounded, and sees no crossing through a report that is exactly on the line or has no position.
`tidegate.operators.refined_crossings` has stricter variants.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, rint, struct

from tidegate import schemas
from tidegate.functions.clock import day_start, utc_date, whole_seconds_between
from tidegate.functions.geometry import opposite_sides, side
from tidegate.functions.values import sort_key
from tidegate.operators.energy import DEFAULT_ENERGY_FACTORS, EnergyFactors, with_energy
from tidegate.operators.gates import with_gate_distance
from tidegate.operators.sequences import SequenceSpec, with_previous
from tidegate.operators.skew import SkewProfile, measure_skew, replicate_rows

# The id comes first because Spark's sort compares a prefix of the first key before whole rows.
TRACK_KEY = ("mmsi", "gate")
_POSITION = ("latitude", "longitude")
_TIEBREAK_COLUMNS = (*_POSITION, "vessel_class", "capacity_dwt")


def _with_skew_slices(reports: DataFrame, skew: SkewProfile) -> DataFrame:
    return skew.sliced(
        reports.drop("copies"), "observed_at", band=rint(col("latitude") * 10_000)
    )


def located_reports(
    telemetry: DataFrame, gates: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """The columns that the rule needs, and `also`, with the distance from the report's gate.

    Class and capacity may be absent, as they are from live observations.
    """
    absent = [
        schemas.TELEMETRY[name]
        for name in _TIEBREAK_COLUMNS
        if name not in (*telemetry.columns, *_POSITION)
    ]
    complete = telemetry.withColumns(
        {column.name: lit(None).cast(column.dataType) for column in absent}
    )
    return with_gate_distance(
        complete.select(*TRACK_KEY, "observed_at", *_TIEBREAK_COLUMNS, *also), gates
    )


def side_changes(
    located: DataFrame,
    also_by: Sequence[str] = (),
    skew: SkewProfile | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The located reports that complete a crossing, each with the report before it as `previous`.

    `also_by` names further columns that tell tracks apart, and `carry` further ones for `previous`.
    `skew` is measured unless it is given.
    """
    skew = skew or measure_skew(located)
    # Copies are neighbours on one side, so their number changes no crossing.
    reports = _with_skew_slices(skew.collapsed(located, "observed_at"), skew)
    order = SequenceSpec(
        (*TRACK_KEY, *also_by), "observed_at", _TIEBREAK_COLUMNS, col("_slice")
    )
    changed = opposite_sides(col("previous.distance_nm"), col("distance_nm"))
    return with_previous(
        reports, order, ["observed_at", *_POSITION, "distance_nm", *carry], keep=changed
    )


def to_crossing_events(
    changes: DataFrame,
    factors: EnergyFactors = DEFAULT_ENERGY_FACTORS,
    also: Sequence[str] = (),
) -> DataFrame:
    """Turn the reports that complete crossings into rows of the crossing dataset, and `also`."""
    described = changes.withColumns(
        {
            "timestamp": col("observed_at"),
            "event_date": utc_date("observed_at"),
            "direction": side(col("distance_nm")),
            "laden_method": lit("direction"),
        }
    )
    return with_energy(described, factors).select(*schemas.CROSSINGS.names, *also)


def detect_crossing_events(
    telemetry: DataFrame,
    gates: DataFrame,
    factors: EnergyFactors = DEFAULT_ENERGY_FACTORS,
    skew: SkewProfile | None = None,
) -> DataFrame:
    """One event each time a vessel changes sides at a listed gate, described by the later report."""
    return to_crossing_events(
        side_changes(located_reports(telemetry, gates), skew=skew), factors
    )


def get_latest_reports(
    located: DataFrame, also_by: Sequence[str] = (), **measures: Column
) -> DataFrame:
    """Each track's last report in the rule's order: all that later reports need to know of the past.

    `measures` are further aggregates over the track's reports.
    """
    last = F.max(sort_key(["observed_at"], [*_POSITION, "distance_nm"]))
    return (
        located.groupBy(*TRACK_KEY, *also_by)
        .agg(
            last.alias("last"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select(
            *TRACK_KEY,
            *also_by,
            "last.observed_at",
            "last.latitude",
            "last.longitude",
            "last.distance_nm",
            *measures,
        )
    )


def detect_crossing_events_between(
    telemetry: DataFrame,
    gates: DataFrame,
    first_day: date,
    last_day: date,
    factors: EnergyFactors = DEFAULT_ENERGY_FACTORS,
) -> DataFrame:
    """The `crossing_events` of a range of UTC days, both included.

    Later reports are filtered in the scan, and earlier ones are reduced to one per track before they
    are shuffled. A pair whose first report is months older still counts.
    """
    start = day_start(lit(first_day))
    end = day_start(date_add(lit(last_day), 1))
    time = col("observed_at")
    located = located_reports(telemetry.filter(time < end), gates)
    reports = located.filter(time >= start)
    tracks = reports.unionByName(
        get_latest_reports(located.filter(time < start)), allowMissingColumns=True
    )
    return to_crossing_events(side_changes(tracks, skew=measure_skew(reports)), factors)


def enriched_observations(telemetry: DataFrame, gates: DataFrame) -> DataFrame:
    """Every report with its distance, that of the track's report before, and the seconds between."""
    located = with_gate_distance(
        telemetry.select(*TRACK_KEY, "observed_at", *_POSITION), gates
    ).drop("laden")
    skew = measure_skew(located)
    reports = skew.collapsed(located, "observed_at")
    looked_up = ["observed_at", "distance_nm"]
    paired = with_previous(
        _with_skew_slices(reports, skew),
        SequenceSpec(TRACK_KEY, "observed_at", _POSITION, col("_slice")),
        looked_up,
    )
    if skew.has_crowds:
        # A report's further copies each follow one just like themselves.
        further = replicate_rows(reports, col("copies") - 1).drop("copies")
        paired = paired.unionByName(further.withColumn("previous", struct(*looked_up)))
    return paired.select(
        "gate",
        "mmsi",
        "observed_at",
        "distance_nm",
        col("previous.distance_nm").alias("previous_distance_nm"),
        whole_seconds_between("previous.observed_at", "observed_at").alias(
            "gap_seconds"
        ),
    )
