"""A constant-velocity Kalman filter over each passage's distance from the gate line.

Filtering is sequential, and a passage can be unbounded because a shared id reports almost continuously.
Each report is therefore converted to a *scan element*, using the formulation of Särkkä and
García-Fernández, "Temporal Parallelization of Bayesian Smoothers" (2021). Combining elements is
associative, so each day of a track can be filtered by a separate task with exact results:

1. combine the elements within each day;
2. scan the daily elements of each track to get the state at each day's first report;
3. filter each day starting from that state.

An element is the paper's tuple (A, C, J, b, eta), packed into a 2 x 8 matrix.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from tidegate.functions.clock import HOUR, add_seconds, seconds_between, utc_date
from tidegate.functions.workers import register_pickle_by_value
from tidegate.operators.crossings import TRACK_KEY
from tidegate.operators.partitions import repartition_by_input_size
from tidegate.operators.tracks import TRACK_ORDER, VISIT_GAP_SECONDS

register_pickle_by_value(__name__)

_IDENTITY_ELEMENT = np.eye(2, 8).ravel().tolist()
_SORT_COLUMNS = [*TRACK_KEY, "_slice", "observed_at"]


class KalmanNoise(NamedTuple):
    """Distance measurement variance (nm²), initial rate variance (kn²) and process noise (kn²/h)."""

    measurement: float = 0.01
    initial_rate: float = 400.0
    process: float = 25.0


def _unpack_elements(elements: np.ndarray) -> list[np.ndarray]:
    """Return views of A, C, J, b and eta. The last axis indexes the reports."""
    return np.split(elements, [2, 4, 6, 7], axis=1)


def _batch_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[:, :1] * right[:1] + left[:, 1:] * right[1:]


def _combine_elements(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    a1, c1, j1, b1, eta1 = _unpack_elements(earlier)
    a2, c2, j2, b2, eta2 = _unpack_elements(later)
    (p, q), (r, s) = np.eye(2)[..., None] + _batch_matmul(c1, j2)
    inverse = np.array([[s, -q], [-r, p]]) / (p * s - q * r)
    forward = _batch_matmul(a2, inverse)
    backward = _batch_matmul(inverse, a1).swapaxes(0, 1)
    blocks = [
        _batch_matmul(forward, a1),
        _batch_matmul(_batch_matmul(forward, c1), a2.swapaxes(0, 1)) + c2,
        _batch_matmul(_batch_matmul(backward, j2), a1) + j1,
        _batch_matmul(forward, b1 + _batch_matmul(c1, eta2)) + b2,
        _batch_matmul(backward, eta2 - _batch_matmul(j2, b1)) + eta1,
    ]
    return np.concatenate(blocks, axis=1)


def _build_scan_elements(
    hours: np.ndarray, distance: np.ndarray, noise: KalmanNoise
) -> np.ndarray:
    """Build elements that predict `hours` ahead and apply a measurement. NaN hours reset the filter for a new passage."""
    zero = np.zeros_like(distance)
    one = np.ones_like(distance)
    transition = np.array([[one, hours], [zero, one]])
    process_cov = noise.process * np.array(
        [[hours**3 / 3, hours**2 / 2], [hours**2 / 2, hours]]
    )
    innovation_var = process_cov[0, 0] + noise.measurement
    gain = process_cov[:, :1] / innovation_var
    weight = transition[:1].swapaxes(0, 1) / innovation_var
    blocks = [
        transition - gain * transition[:1],
        process_cov - gain * process_cov[:1],
        weight * transition[:1],
        gain * distance,
        weight * distance,
    ]

    initial_elements = np.zeros((2, 8, len(distance)))
    _, covariance, _, state, _ = _unpack_elements(initial_elements)
    covariance[0, 0], covariance[1, 1], state[0, 0] = (
        noise.measurement,
        noise.initial_rate,
        distance,
    )
    return np.where(np.isnan(hours), initial_elements, np.concatenate(blocks, axis=1))


def _segmented_scan(elements: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan by recursively combining adjacent pairs, restarting where `opens` is set."""
    if len(opens) < 2:
        return elements

    def extend_prefixes(preceding: np.ndarray, positions: slice) -> np.ndarray:
        following = elements[..., positions]
        return np.where(
            opens[positions],
            following,
            _combine_elements(preceding[..., : following.shape[-1]], following),
        )

    odd, even = slice(1, None, 2), slice(2, None, 2)
    prefixes = elements.copy()
    prefixes[..., odd] = _segmented_scan(
        extend_prefixes(elements[..., ::2], odd), opens[:-1:2] | opens[odd]
    )
    prefixes[..., even] = extend_prefixes(prefixes[..., odd], even)
    return prefixes


def _run_kalman_filter(
    steps: DataFrame,
    sort_cols: list[str],
    output_cols: list[str],
    noise: KalmanNoise,
    whole: bool,
) -> DataFrame:
    """Scan each segment, starting at rows where `opens` is set; a `given` element overrides the row's own.

    A segment must be contained in one partition. Returns `output_cols` and `effect`, which holds
    the full element matrix if `whole` is true and only the state otherwise.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = np.zeros((2, 8, 1))
        for batch in batches:
            hours, distance, opens, has_override = (
                values.to_numpy(zero_copy_only=False)
                for values in (
                    batch["hours"],
                    batch["distance_nm"],
                    batch["opens"],
                    batch["given"].is_valid(),
                )
            )
            elements = _build_scan_elements(hours, distance, noise)
            elements[..., has_override] = (
                batch["given"].flatten().to_numpy().reshape(-1, 2, 8).transpose(1, 2, 0)
            )
            prefixes = _segmented_scan(
                np.concatenate([carry, elements], axis=2), np.append(True, opens)
            )
            carry = prefixes[..., -1:]
            output = (
                (prefixes if whole else _unpack_elements(prefixes)[3])
                .reshape(-1, len(opens) + 1)
                .T[1:]
            )
            offsets = np.arange(0, output.size + 1, output.shape[1], dtype=np.int32)
            yield batch.select(output_cols).append_column(
                "effect", pa.ListArray.from_arrays(offsets, output.ravel())
            )

    schema = steps.select(
        *output_cols, col("given").alias("effect")
    ).schema.toNullable()
    input_cols = dict.fromkeys([*output_cols, "hours", "distance_nm", "opens", "given"])
    return (
        steps.sortWithinPartitions(*sort_cols)
        .select(*input_cols)
        .mapInArrow(scan_partition, schema)
    )


def _hours_in_passage(start_time: Column, end_time: str) -> Column:
    seconds = seconds_between(start_time, end_time)
    return when(seconds <= VISIT_GAP_SECONDS, seconds / HOUR)


def _build_daily_steps(reports: DataFrame, initial_element: Column) -> DataFrame:
    """Convert reports to filter steps, with one segment per track and day."""
    previous_time = lag("observed_at").over(TRACK_ORDER.within_slice())
    starts_segment = previous_time.isNull()
    hours = _hours_in_passage(previous_time, "observed_at")
    return reports.withColumns(
        {
            "hours": hours,
            "opens": starts_segment,
            "given": when(starts_segment, initial_element),
        }
    )


def _compute_daily_elements(reports: DataFrame, noise: KalmanNoise) -> DataFrame:
    """Return each track-day's first report, last timestamp, and combined element (`effect`) of all later reports.

    That element is only needed if the day's last passage can continue past midnight. Otherwise the
    intermediate reports are skipped, since the filter resets the next day and discards the element.
    """
    day_window = TRACK_ORDER.within_slice().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_cols = {
        "first_at": first("observed_at").over(day_window),
        "first_nm": first("distance_nm").over(day_window),
        "last_at": last("observed_at").over(day_window),
    }
    may_cross_midnight = utc_date(add_seconds("last_at", VISIT_GAP_SECONDS)) > col(
        "_slice"
    )
    is_last = col("observed_at") == col("last_at")
    steps = (
        _build_daily_steps(reports, lit(_IDENTITY_ELEMENT))
        .withColumns(boundary_cols)
        .filter(may_cross_midnight | col("opens") | is_last)
    )
    return _run_kalman_filter(
        steps, _SORT_COLUMNS, [*_SORT_COLUMNS, *boundary_cols], noise, whole=True
    ).filter(is_last)


def _compute_carryover_states(
    daily_elements: DataFrame, noise: KalmanNoise
) -> DataFrame:
    """Return the state after the first report of each day that continues a passage, as a `resumed` map keyed by gate."""
    previous_last_at = lag("last_at").over(
        Window.partitionBy(*TRACK_KEY).orderBy("_slice")
    )
    is_rest_of_day = col("is_rest")
    sort_cols = [*TRACK_KEY, "_slice", "is_rest"]
    steps = (
        repartition_by_input_size(daily_elements, *TRACK_KEY)
        .withColumn("before", previous_last_at)
        .withColumn("is_rest", explode(lit([False, True])))
        .withColumns(
            {
                "hours": _hours_in_passage(col("before"), "first_at"),
                "distance_nm": col("first_nm"),
                "opens": isnull("before") & ~is_rest_of_day,
                "given": when(is_rest_of_day, col("effect")),
            }
        )
    )
    # Group by vessel and day to match the partitioning of cleaned tracks, so the join needs no extra shuffle.
    return (
        _run_kalman_filter(steps, sort_cols, [*sort_cols, "hours"], noise, whole=True)
        .filter(~is_rest_of_day & isnotnull("hours"))
        .groupBy("mmsi", "_slice")
        .agg(map_from_entries(collect_list(struct("gate", "effect"))).alias("resumed"))
    )


def smooth_distances(
    located_reports: DataFrame, noise: KalmanNoise = KalmanNoise()
) -> DataFrame:
    """Return the Kalman-filtered distance from the gate line and speed across it after each cleaned report."""
    reports = TRACK_ORDER.sliced(
        located_reports.select(*TRACK_KEY, "observed_at", "distance_nm")
    )
    with_states = reports.join(
        _compute_carryover_states(_compute_daily_elements(reports, noise), noise),
        ["mmsi", "_slice"],
        "left",
    )
    steps = _build_daily_steps(with_states, try_element_at("resumed", col("gate")))
    return _run_kalman_filter(
        steps, _SORT_COLUMNS, [*TRACK_KEY, "observed_at"], noise, whole=False
    ).select(
        "gate",
        "mmsi",
        "observed_at",
        F.round(col("effect")[0], 6).alias("smoothed_nm"),
        F.round(col("effect")[1], 6).alias("rate_knots"),
    )
