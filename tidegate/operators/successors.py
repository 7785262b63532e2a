"""For each fix with a shared id, find the later fix most likely to come from the same ship.

A pair's cost depends only on its two fixes, and each search covers all reachable candidates, so the
result is independent of partitioning and of the id's reports at other times and locations.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    cos,
    explode,
    floor,
    least,
    lit,
    pmod,
    radians,
    sequence,
    transform,
    try_divide,
    xxhash64,
)

from tidegate.functions.clock import HOUR, MICROS, MINUTE
from tidegate.functions.geometry import NM_PER_DEGREE
from tidegate.functions.workers import register_pickle_by_value
from tidegate.operators.tracks import MAX_KNOTS

register_pickle_by_value(__name__)

# A ship's position is predicted from its last speed and course, with tolerances for position error and
# manoeuvring. Its track times out after a period without reports.
FIX_ERROR_NM = 0.1
MANOEUVRE_KNOTS = 8.0
LOST_AFTER_SECONDS = 30 * MINUTE

# Fixes are bucketed into space-time cells of these dimensions, which are hashed into groups of about this size.
CELL_DEGREES = 2
PERIOD_SECONDS = 2 * HOUR
FIXES_PER_GROUP = 100_000

_REACH_DEGREES = (
    FIX_ERROR_NM + MAX_KNOTS * LOST_AFTER_SECONDS / HOUR
) / NM_PER_DEGREE + 1e-6
_SLOT_SECONDS = 5 * MINUTE
_CROWDED_INSTANT = 256
_PAIRS_AT_ONCE = 500_000


def _time_gap_penalty(hours: np.ndarray) -> np.ndarray:
    """Return a penalty in nm that makes a ship's next fix cost less than the one after, at any reporting rate."""
    return 2 * hours + 0.03 * np.log1p(hours * HOUR)


class _FixIndex:
    """An index of the fixes in a group of cells, sorted by time slot and then latitude."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("place", "ascending"), ("micros", "ascending")])
        cell_ids = table["place"].to_numpy()
        micros = table["micros"].to_numpy()
        # Put all cells on one timeline, separated by gaps longer than the timeout to prevent cross-cell matches.
        gap_micros = 2 * LOST_AFTER_SECONDS * MICROS
        timeline = np.cumsum(
            np.append(
                0,
                np.where(
                    cell_ids[1:] == cell_ids[:-1],
                    np.minimum(np.diff(micros), gap_micros),
                    gap_micros,
                ),
            )
        )
        _, time_index, time_counts = np.unique(
            timeline, return_inverse=True, return_counts=True
        )
        # Give each hot timestamp its own slot so that its fixes need not be compared with each other.
        slot_keys = np.where(
            time_counts[time_index] > _CROWDED_INSTANT,
            -1 - time_index,
            timeline // (_SLOT_SECONDS * MICROS),
        )
        starts_slot = np.append(True, slot_keys[1:] != slot_keys[:-1])
        self.slot_first = timeline[starts_slot]
        self.slot_last = timeline[np.roll(starts_slot, -1)]
        sort_keys = 1000 * (np.cumsum(starts_slot) - 1) + table["latitude"].to_numpy()
        order = np.argsort(sort_keys)
        self.index = sort_keys[order]
        self.clock = timeline[order]
        columns = (
            "node",
            "owned",
            "latitude",
            "longitude",
            "east_knots",
            "north_knots",
        )
        self.node, self.owned, self.lat, self.lon, east, north = (
            table[name].to_numpy()[order] for name in columns
        )
        self.velocity = east + 1j * north
        self.free = table["free"].to_numpy()[order]

    def costs(self, sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each pair's forward and backward dead-reckoning error plus time gap penalty, or infinity if infeasible."""
        hours = (self.clock[targets] - self.clock[sources]) / (HOUR * MICROS)
        east = ((self.lon[targets] - self.lon[sources] + 180) % 360 - 180) * np.cos(
            np.radians(self.lat[targets])
        )
        displacement = NM_PER_DEGREE * (
            east + 1j * (self.lat[targets] - self.lat[sources])
        )
        v_src, v_dst = self.velocity[sources], self.velocity[targets]
        v_src, v_dst = np.where(np.isnan(v_src), v_dst, v_src), np.where(
            np.isnan(v_dst), v_src, v_dst
        )
        forward_error, backward_error = (
            np.abs(displacement - np.nan_to_num(velocity) * hours)
            for velocity in (v_src, v_dst)
        )
        tolerance_knots = np.nan_to_num(
            MANOEUVRE_KNOTS + np.abs(v_dst - v_src) / 2, nan=MAX_KNOTS
        )
        excess_nm = np.maximum(
            (forward_error + backward_error) / 2 - tolerance_knots * hours,
            np.abs(displacement) - MAX_KNOTS * hours,
        )
        cost = forward_error + backward_error + _time_gap_penalty(np.abs(hours))
        return np.where(
            (hours > 0)
            & (hours <= LOST_AFTER_SECONDS / HOUR)
            & (excess_nm <= FIX_ERROR_NM),
            cost,
            np.inf,
        )

    def _ranges(
        self, sources: np.ndarray, max_cost: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each source and later slot, return the index range (start, length) of fixes that may be within `max_cost`."""
        first_slot = np.searchsorted(self.slot_last, self.clock[sources], "right")
        slot_counts = (
            np.searchsorted(
                self.slot_first,
                self.clock[sources] + LOST_AFTER_SECONDS * MICROS,
                "right",
            )
            - first_slot
        )
        sources, slot = np.repeat(sources, slot_counts), _concat_ranges(
            first_slot, slot_counts
        )
        time_gaps = (
            np.stack([self.slot_first[slot], self.slot_last[slot]])
            - self.clock[sources]
        )
        hours = np.maximum(time_gaps, 0) / (HOUR * MICROS)
        error_budget = max_cost - _time_gap_penalty(hours[0])
        max_distance_nm = FIX_ERROR_NM + MAX_KNOTS * hours[1]
        north_nm = self.velocity[sources].imag * hours
        bounds = (
            np.fmax(north_nm.min(axis=0) - error_budget, -max_distance_nm) - 1e-3,
            np.fmin(north_nm.max(axis=0) + error_budget, max_distance_nm) + 1e-3,
        )
        start, end = (
            np.searchsorted(
                self.index, 1000 * slot + self.lat[sources] + nm / NM_PER_DEGREE
            )
            for nm in bounds
        )
        return (
            sources,
            start,
            np.where(error_budget >= 0, np.maximum(end - start, 0), 0),
        )

    def cheapest(
        self, sources: np.ndarray, max_cost: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each source with its lowest-cost unmatched target, omitting sources with none within `max_cost`."""
        sources, starts, counts = self._ranges(sources, max_cost)
        source_offsets = np.flatnonzero(np.diff(sources, prepend=-1))
        batch_ids = (np.cumsum(counts) - counts)[source_offsets] // _PAIRS_AT_ONCE
        matches = [np.zeros((2, 0), int)]
        for begin, end in pairwise(
            [*source_offsets[np.diff(batch_ids, prepend=-1) > 0], len(sources)]
        ):
            src = np.repeat(sources[begin:end], counts[begin:end])
            dst = _concat_ranges(starts[begin:end], counts[begin:end])
            cost = self.costs(src, dst)
            eligible = np.flatnonzero((cost <= max_cost) & self.free[dst])
            ranked = eligible[
                np.lexsort([self.node[dst[eligible]], cost[eligible], src[eligible]])
            ]
            best = ranked[np.diff(src[ranked], prepend=-1) > 0]
            matches.append(np.stack([src[best], dst[best]]))
        return tuple(np.concatenate(matches, axis=1))


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def _search_successors(table: pa.Table) -> pa.Table:
    """Search for successors with increasing cost limits, which keeps the search local in dense traffic."""
    fix_index, matches = _FixIndex(table), []
    unmatched = np.flatnonzero(fix_index.owned)
    for max_cost in (0.5, 1.0, 2.0, 4.0):
        src, dst = fix_index.cheapest(unmatched, max_cost)
        matches.append((src, dst))
        unmatched = np.setdiff1d(unmatched, src, assume_unique=True)
    src, dst = np.concatenate([*matches, fix_index.cheapest(unmatched, 1e9)], axis=1)
    columns = {
        "node": fix_index.node[src],
        "other": fix_index.node[dst],
        "cost": fix_index.costs(src, dst),
    }
    return pa.table(columns).join(
        table.filter(table["owned"]).select(["node", "block"]), "node"
    )


def _cells_within_margin(degrees: Column, margin: Column | float) -> Column:
    return sequence(
        floor((degrees - margin) / CELL_DEGREES),
        floor((degrees + margin) / CELL_DEGREES),
    )


def find_best_successors(fixes: DataFrame) -> DataFrame:
    """For each `seeking` `node`, return the lowest-cost `free` later fix (`other`) of its `sender` and the edge `cost`.

    Each fix is owned by one space-time cell and replicated to the cells from which a ship could reach it.
    `block` is a coarser key of sender and time range; most edges stay within one block.
    """
    lat = col("latitude")
    lon = col("longitude")
    micros = col("micros")
    num_lon_cells = 360 // CELL_DEGREES
    period = floor(micros / (PERIOD_SECONDS * MICROS))
    lat_cell = _cells_within_margin(lat, 0)[0]
    lon_cell = _cells_within_margin(lon, 0)[0]
    nearby_lon_cells = _cells_within_margin(
        lon, least(lit(180.0), try_divide(lit(_REACH_DEGREES), cos(radians(lat))))
    )
    earliest_period = floor(
        (micros - LOST_AFTER_SECONDS * MICROS) / (PERIOD_SECONDS * MICROS)
    )
    owner_cell = xxhash64("sender", period, lat_cell, pmod(lon_cell, num_lon_cells))
    replicated = (
        fixes.withColumn("period", explode(sequence(earliest_period, period)))
        .withColumn("row", explode(_cells_within_margin(lat, _REACH_DEGREES)))
        .withColumn(
            "column",
            explode(
                array_distinct(
                    transform(nearby_lon_cells, lambda cell: pmod(cell, num_lon_cells))
                )
            ),
        )
        .select(
            *fixes.columns, xxhash64("sender", "period", "row", "column").alias("place")
        )
        .withColumn("owned", col("seeking") & (col("place") == owner_cell))
        .withColumn("block", xxhash64("sender", floor(period / 12)))
        .filter("owned OR free")
    )
    num_groups = (
        fixes.count() // FIXES_PER_GROUP
        + fixes.sparkSession.sparkContext.defaultParallelism
    )
    grouped = replicated.groupBy(pmod("place", num_groups).alias("group"))
    return grouped.applyInArrow(
        _search_successors, "node long, other long, cost double, block long"
    )
