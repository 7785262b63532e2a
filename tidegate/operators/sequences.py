"""Order-dependent operations that scale under heavy key skew.

A window partitioned by vessel would send a factory-default id's entire history to one task, and
random salting would separate adjacent rows. Each sequence is therefore split into time slices that
are processed in parallel. Only the slice boundaries are regrouped by key, to resolve dependencies
across slices. The results match those of an unsliced window for any slice width.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    greatest,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tidegate.functions.clock import seconds_between, time_bucket, utc_date
from tidegate.operators.skew import measure_skew

PairPredicate = Callable[[Column, Column], Column]

# Number of hash buckets per side that an as-of join can use to split rows with the same timestamp.
_BANDS = 256


@dataclass(frozen=True)
class SequenceSpec:
    """Defines one sequence per value of `keys`, sorted ascending by timestamp `time`, then `ties` (nulls last).

    `slices` may be any column that is non-decreasing within a sequence. It defaults to the UTC date.
    """

    keys: tuple[str, ...]
    time: str
    ties: tuple[str, ...] = ()
    slices: Column | None = None

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add a `_slice` column identifying each row's slice."""
        return rows.withColumn(
            "_slice", utc_date(self.time) if self.slices is None else self.slices
        )

    def within_slice(self) -> WindowSpec:
        """Return an ordered window partitioned by the sequence keys and slice."""
        tiebreakers = map(asc_nulls_last, self.ties)
        return Window.partitionBy(*self.keys, "_slice").orderBy(self.time, *tiebreakers)


def _slice_boundary_flags(order: SequenceSpec) -> dict[str, Column]:
    window = order.within_slice()
    return {
        "_opens": lag("_slice").over(window).isNull(),
        "_closes": lead("_slice").over(window).isNull(),
    }


def _group_slice_boundaries(rows: DataFrame, keep: Column) -> DataFrame:
    """Assign boundary rows to the null `_group`; interior rows matching `keep` stay grouped by slice."""
    is_boundary = col("_opens") | col("_closes")
    return rows.filter(is_boundary | keep).withColumn(
        "_group", when(~is_boundary, col("_slice"))
    )


def with_previous(
    rows: DataFrame,
    order: SequenceSpec,
    columns: Sequence[str],
    keep: Column | None = None,
    and_next: bool = False,
) -> DataFrame:
    """Add a `previous` struct with the preceding row's `columns`, or null on a sequence's first row.

    `and_next` also adds a `next` struct. `keep` filters the result and may reference both. Prefer it to a
    downstream `where`: it is also applied before slice boundaries are resolved, reducing the second shuffle.
    """
    keep = lit(True) if keep is None else keep
    values = struct(*columns)
    offset_specs = [("previous", lag, "_opens")]
    if and_next:
        offset_specs.append(("next", lead, "_closes"))

    neighbour_cols = {
        name: offset_fn(values).over(order.within_slice())
        for name, offset_fn, _ in offset_specs
    }
    sliced = _group_slice_boundaries(
        order.sliced(rows).withColumns(
            {**neighbour_cols, **_slice_boundary_flags(order)}
        ),
        keep,
    )

    boundary_window = Window.partitionBy(*order.keys, "_group").orderBy(
        "_slice", "_closes"
    )
    resolved_cols = {
        name: when(col(flag), offset_fn(values).over(boundary_window)).otherwise(
            col(name)
        )
        for name, offset_fn, flag in offset_specs
    }
    return (
        sliced.withColumns(resolved_cols)
        .filter(keep)
        .drop("_slice", "_opens", "_closes", "_group")
    )


def summarize_runs(
    rows: DataFrame,
    order: SequenceSpec,
    columns: Sequence[str],
    continues: PairPredicate,
    keep: Column | None = None,
    counts: Mapping[str, Column] | None = None,
    pair_counts: Mapping[str, PairPredicate] | None = None,
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each maximal run of rows in which all adjacent pairs satisfy `continues(earlier, later)`.

    Predicates receive structs of the timestamp, tiebreakers and `columns`. Each output row has the keys,
    the `first` and `last` row structs, the row count (`rows`), and one column per metric:
    `counts` counts matching rows, `pair_counts` counts matching adjacent pairs, and `minima` takes minimums.
    `keep` filters the runs and is applied as early as possible.
    """
    keep = lit(True) if keep is None else keep
    counts, pair_counts, minima = (
        {"rows": lit(True), **(counts or {})},
        pair_counts or {},
        minima or {},
    )

    def assign_run_ids(window: WindowSpec) -> Column:
        return count_if(~col("_joins")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    def count_matching_pairs(predicate: PairPredicate, current_col: str) -> Column:
        return count_if(col("_joins") & predicate(col("_before"), col(current_col)))

    partial_runs = (
        order.sliced(rows)
        .withColumn("_row", struct(order.time, *order.ties, *columns))
        .withColumns(
            {
                "_before": lag("_row").over(order.within_slice()),
                **_slice_boundary_flags(order),
            }
        )
        .withColumn(
            "_joins",
            ~col("_opens") & continues(col("_before"), col("_row")).eqNullSafe(True),
        )
        .withColumn("_piece", assign_run_ids(order.within_slice()))
        .groupBy(*order.keys, "_slice", "_piece")
        .agg(
            F.min("_row").alias("first"),
            F.max("_row").alias("last"),
            F.max("_opens").alias("_opens"),
            F.max("_closes").alias("_closes"),
            *(count_if(condition).alias(name) for name, condition in counts.items()),
            *(
                count_matching_pairs(predicate, "_row").alias(name)
                for name, predicate in pair_counts.items()
            ),
            *(F.min(value).alias(name) for name, value in minima.items()),
        )
    )

    boundary_window = Window.partitionBy(*order.keys, "_group").orderBy(
        "_slice", "_piece"
    )
    is_boundary = col("_opens") & col("_before").isNotNull()
    return (
        _group_slice_boundaries(partial_runs, keep)
        .withColumn("_before", lag("last").over(boundary_window))
        .withColumn(
            "_joins",
            is_boundary & continues(col("_before"), col("first")).eqNullSafe(True),
        )
        .withColumn("_run", assign_run_ids(boundary_window))
        .groupBy(*order.keys, "_group", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in counts),
            *(
                (F.sum(name) + count_matching_pairs(predicate, "first")).alias(name)
                for name, predicate in pair_counts.items()
            ),
            *(F.min(name).alias(name) for name in minima),
        )
        .filter(keep)
        .drop("_group", "_run")
    )


def with_running_max(
    rows: DataFrame, order: SequenceSpec, value: Column, name: str
) -> DataFrame:
    """Add the running maximum of `value` per sequence, including the current row and ignoring nulls.

    Each slice is seeded with the maximum of the preceding slices. The join that adds this seed and the
    window within the slice share one shuffle. `rows` is read twice.
    """
    sliced = order.sliced(rows)
    slice_keys = [*order.keys, "_slice"]
    preceding_window = (
        Window.partitionBy(*order.keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = (
        sliced.groupBy(*slice_keys)
        .agg(F.max(value).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_window))
    )
    running_max = F.max(value).over(
        order.within_slice().rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = sliced.join(preceding_maxima, slice_keys, "left")
    return joined.withColumn(name, greatest(running_max, "_carried")).drop(
        "_slice", "_carried"
    )


def as_of_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    time: str,
    columns: Sequence[str],
    max_age_seconds: int,
) -> DataFrame:
    """Add `columns` from the latest `lookup` record with the same key at or before each row's `time`.

    The columns are null if there is no match or it is older than `max_age_seconds`. Timestamp ties are
    broken by the greatest `columns`, compared in order. Both sides are unioned into one sequence to
    avoid join fan-out. Slices are based on measured skew, so bursts and repeated timestamps from a
    stuck clock are also split. Both sides are read twice, and large inputs are sampled first.
    """
    lookup_structs = lookup.select(key, time, struct(time, *columns).alias("_fact"))
    unioned = rows.unionByName(lookup_structs, allowMissingColumns=True).withColumn(
        "_is_row", isnull("_fact")
    )
    # Lookup records sort first at equal timestamps. Order within either side does not affect the result.
    bucket = col("_is_row").cast("int") * _BANDS + pmod(
        xxhash64(*unioned.columns), lit(_BANDS)
    )
    sliced = measure_skew(unioned, time, (key,)).sliced(unioned, time, bucket)
    order = SequenceSpec((key,), time, ("_is_row",), slices=col("_slice"))
    within_max_age = seconds_between(f"_latest.{time}", time) <= max_age_seconds
    return (
        with_running_max(sliced, order, col("_fact"), "_latest")
        .filter("_is_row")
        .select(
            *rows.columns,
            *(
                when(within_max_age, col("_latest")[name]).alias(name)
                for name in columns
            ),
        )
    )


def spans(
    rows: DataFrame, keys: Sequence[str], time: str, max_gap_seconds: int
) -> DataFrame:
    """Aggregate rows into spans (`started_at`, `ended_at`, `reports`) for `merge_spans`.

    Rows in one time bucket of `max_gap_seconds` cannot exceed that gap, so a plain aggregation is
    enough. It yields at most one span per key and bucket, regardless of row count.
    """
    return (
        rows.groupBy(*keys, time_bucket(time, max_gap_seconds).alias("_period"))
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            count("*").alias("reports"),
        )
        .drop("_period")
    )


def merge_spans(
    rows: DataFrame, keys: Sequence[str], max_gap_seconds: int
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `max_gap_seconds` apart."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.withColumn(
            "_after_gap",
            seconds_between(max_previous_end, "started_at") > max_gap_seconds,
        )
        .withColumn("_span", count_if("_after_gap").over(window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reports").alias("reports"),
        )
        .drop("_span")
    )
