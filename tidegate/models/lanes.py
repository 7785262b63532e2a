"""Infer the two traffic lanes through each gate by clustering crossing positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    inline,
    lit,
    max_by,
    struct,
)

from tidegate.operators.distributions import with_running_totals
from tidegate.sources.storage import materialize

_SUM_COLUMNS = ("crossings", "outbound", "moment")
_NUM_BUCKETS = 16_384


def cluster_traffic_lanes(
    interpolated_crossings: DataFrame, min_crossings: int = 10
) -> DataFrame:
    """Split each gate's crossings into two clusters by `gate_fraction`, minimizing within-cluster sum of squares.

    In one dimension, optimal 2-means clustering is a split of the sorted values, so running totals can
    score all splits at once. This finds the global optimum, which iterative k-means does not guarantee.
    """
    position_counts = materialize(
        interpolated_crossings.filter("within_gate")
        .groupBy("gate", "gate_fraction")
        .agg(
            count("*").alias("crossings"),
            count_if(col("direction") == "outbound").alias("outbound"),
        )
        .withColumn("moment", col("gate_fraction") * col("crossings"))
    )
    candidate_splits = with_running_totals(
        position_counts,
        ["gate"],
        "gate_fraction",
        floor(col("gate_fraction") * _NUM_BUCKETS),
        _SUM_COLUMNS,
    )

    def build_lane_struct(
        lane_number: int, crossings: Column, outbound: Column, position_sum: Column
    ) -> Column:
        return struct(
            lit(lane_number).alias("lane"),
            (position_sum / crossings).alias("centre_fraction"),
            crossings.alias("crossings"),
            (outbound / crossings).alias("outbound_share"),
        )

    lower_lane = build_lane_struct(
        1, *(col(f"running_{name}") for name in _SUM_COLUMNS)
    )
    upper_lane = build_lane_struct(
        2, *(col(f"total_{name}") - col(f"running_{name}") for name in _SUM_COLUMNS)
    )
    separation = (
        (upper_lane["centre_fraction"] - lower_lane["centre_fraction"]) ** 2
        * lower_lane["crossings"]
        * upper_lane["crossings"]
    )
    total = col("total_crossings")
    return (
        candidate_splits.filter(
            (total >= min_crossings) & (col("running_crossings") < total)
        )
        .groupBy("gate", total.alias("gate_crossings"))
        .agg(
            max_by(
                array(lower_lane, upper_lane), struct(separation, "gate_fraction")
            ).alias("lanes")
        )
        .select("gate", inline("lanes"), "gate_crossings")
    )
