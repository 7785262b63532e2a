"""Tests that time-bucketed sequence operations match single-pass references at any bucket width."""

import random
import statistics
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import col

from tests.building import at_hour, make_df, values
from tidegate.functions.clock import HOUR, time_bucket
from tidegate.operators.distributions import compute_median_bounds
from tidegate.operators.sequences import (
    SequenceSpec,
    as_of_join,
    merge_spans,
    summarize_runs,
    spans,
    with_previous,
    with_running_max,
)

_RNG = random.Random(1)
ROWS = sorted(
    (
        _RNG.choice([1, 1, 1, 2, 3]),
        at_hour(_RNG.randint(-90, 90) / 2),
        tiebreaker,
        _RNG.choice([None, 1, 1, 1, 2, 2, 5]),
    )
    for tiebreaker in range(300)
) + [(4, at_hour(0), 300, 1)]
SEQUENCES = [list(rows) for _, rows in groupby(ROWS, key=lambda row: row[0])]


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "key long, time timestamp, tie long, value long",
        _RNG.sample(ROWS, len(ROWS)),
    )


@pytest.fixture(params=[1, 2 * HOUR, None, 10**12])
def order(request):
    return SequenceSpec(
        ("key",),
        "time",
        ("tie",),
        time_bucket("time", request.param) if request.param else None,
    )


def test_with_previous_finds_adjacent_rows_across_buckets(rows, order):
    expected = []
    for sequence in SEQUENCES:
        tiebreakers = [None, *(row[2] for row in sequence), None]
        expected += zip(tiebreakers[1:], tiebreakers, tiebreakers[2:])
    actual = with_previous(rows, order, ["tie"], and_next=True)
    flattened = actual.select(
        "tie", col("previous.tie").alias("before"), col("next.tie").alias("after")
    )
    assert values(flattened, "tie", "before", "after") == sorted(expected)


def test_early_filter_preserves_pairs_at_bucket_boundaries(rows, order):
    expected = [
        b[2]
        for sequence in SEQUENCES
        for a, b in pairwise(sequence)
        if a[3] and b[3] and b[3] > a[3]
    ]
    actual = with_previous(
        rows, order, ["value"], keep=col("value") > col("previous.value")
    )
    assert values(actual, "tie") == sorted(expected)


def test_runs_are_merged_across_buckets(rows, order):
    expected = []
    for sequence in SEQUENCES:
        for has_value, run in groupby(sequence, key=lambda row: row[3] is not None):
            _, _, tiebreakers, run_values = zip(*run)
            if has_value and len(run_values) >= 3:
                changes = sum(a != b for a, b in pairwise(run_values))
                expected.append(
                    (
                        tiebreakers[0],
                        tiebreakers[-1],
                        len(run_values),
                        run_values.count(5),
                        changes,
                        min(tiebreakers),
                    )
                )
    actual = summarize_runs(
        rows,
        order,
        ["value"],
        continues=lambda a, b: a["value"] + b["value"] > 0,
        keep=col("rows") >= 3,
        counts={"fives": col("value") == 5},
        pair_counts={"changes": lambda a, b: a["value"] != b["value"]},
        minima={"least": col("tie")},
    ).withColumns({"start": col("first.tie"), "end": col("last.tie")})
    assert values(
        actual, "start", "end", "rows", "fives", "changes", "least"
    ) == sorted(expected)


def test_running_max_propagates_across_buckets(rows, order):
    tiebreakers = [[row[2] for row in sequence] for sequence in SEQUENCES]
    expected = [
        pair
        for sequence in tiebreakers
        for pair in zip(sequence, accumulate(sequence, max))
    ]
    assert values(
        with_running_max(rows, order, col("tie"), "most"), "tie", "most"
    ) == sorted(expected)


def test_as_of_join_matches_latest_row_within_tolerance(spark):
    right_df = make_df(
        spark,
        "key long, time timestamp, level long",
        [(1, at_hour(0), 7), (1, at_hour(0), 8), (1, at_hour(5), None)],
    )
    left_df = make_df(
        spark,
        "key long, time timestamp",
        [*((1, at_hour(h)) for h in (-1, 0, 0, 2, 2.01, 6)), (2, at_hour(1))],
    )
    actual = values(
        as_of_join(left_df, right_df, "key", "time", ["level"], 2 * HOUR),
        "key",
        "time",
        "level",
    )
    assert [level for _, _, level in actual] == [None, 8, 8, 8, None, None, None]


def test_spans_split_only_when_gap_exceeds_threshold(spark):
    times = make_df(
        spark,
        "key long, time timestamp",
        [(1, at_hour(h)) for h in (0, 0, 4, 8, 12.001, 13)],
    )
    merged = merge_spans(spans(times, ["key"], "time", 4 * HOUR), ["key"], 4 * HOUR)
    assert values(merged, "started_at", "ended_at", "reports") == [
        (at_hour(0), at_hour(8), 4),
        (at_hour(12.001), at_hour(13), 2),
    ]


def test_median_bounds_match_exact_low_and_high_medians(spark):
    groups = {
        size: [_RNG.choice([3, 50_000, _RNG.randint(1, 10**6)]) for _ in range(size)]
        for size in (1, 2, 7, 200)
    }
    df = make_df(
        spark,
        "key long, value long",
        [(key, value) for key, group in groups.items() for value in group],
    )
    expected = [
        (key, statistics.median_low(group), statistics.median_high(group))
        for key, group in groups.items()
    ]
    assert (
        values(
            compute_median_bounds(df, ["key"], "value"),
            "key",
            "lower_middle",
            "upper_middle",
        )
        == expected
    )
