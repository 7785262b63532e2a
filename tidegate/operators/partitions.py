"""Repartitioning that scales the partition count with input size to keep per-task memory bounded.

Adaptive query execution never adds partitions for a sort or an aggregation, and it coalesces them by
compressed size, which is only a fraction of their in-memory size.
"""

from pyspark.sql import Column, DataFrame

from tidegate.sources import files

# About half a million reports stored as Parquet.
INPUT_BYTES_PER_TASK = 16 * 2**20

_UNKNOWN_BYTES = 2**60


def estimate_partition_count(rows: DataFrame) -> int | None:
    """Estimate a partition count from the stored input size. Return None if that size is small or unknown."""
    spark = rows.sparkSession
    input_bytes = files.estimate_input_bytes(rows)
    num_partitions = input_bytes // INPUT_BYTES_PER_TASK + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if input_bytes >= _UNKNOWN_BYTES or num_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    # With fewer partitions than spark.sql.shuffle.partitions, a downstream join would shuffle again.
    return max(num_partitions, shuffle_partitions)


def repartition_by_input_size(
    rows: DataFrame, *keys: Column | str, ranges: bool = False
) -> DataFrame:
    """Hash partition by `keys`, or range partition if `ranges` is set, scaling the partition count with input size."""
    repartition = rows.repartitionByRange if ranges else rows.repartition
    num_partitions = estimate_partition_count(rows)
    return repartition(num_partitions, *keys) if num_partitions else repartition(*keys)
