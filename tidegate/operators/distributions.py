"""Exact order statistics of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, log, when


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    band: Column,
    sum_columns: Sequence[str],
) -> DataFrame:
    """For each of `sum_columns`, add `running_<name>` by ascending `value_column` and the group's `total_<name>`.

    `band` buckets the rows and must be a coarse, non-decreasing function of `value_column`. A task processes
    either one band's rows or one row per band of a group, never a whole group. `df` is read twice.
    """
    banded = df.withColumn("_band", band)
    band_keys = [*keys, "_band"]
    group_window = Window.partitionBy(*keys)
    preceding_bands_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    band_totals = (
        banded.groupBy(*band_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .select(
            *band_keys,
            *(
                coalesce(F.sum(name).over(preceding_bands_window), lit(0)).alias(
                    f"running_{name}"
                )
                for name in sum_columns
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in sum_columns
            ),
        )
    )
    band_window = (
        Window.partitionBy(*band_keys)
        .orderBy(value_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(name).over(band_window)
        for name in sum_columns
    }
    return banded.join(band_totals, band_keys).withColumns(running_totals)


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's `lower_middle` and `upper_middle` of a positive column; they are equal for odd counts.

    The built-in exact `median` would hold all of a group's distinct values in one task's memory.
    """
    histogram = df.groupBy(*keys, value_column).agg(count("*").alias("rows"))
    cumulative_histogram = with_running_totals(
        histogram, keys, value_column, floor(log(value_column) * 1024), ["rows"]
    )
    doubled_running_count = 2 * col("running_rows")
    total_count = col("total_rows")
    return cumulative_histogram.groupBy(*keys).agg(
        F.min(when(doubled_running_count >= total_count, col(value_column))).alias(
            "lower_middle"
        ),
        F.min(when(doubled_running_count > total_count, col(value_column))).alias(
            "upper_middle"
        ),
    )
