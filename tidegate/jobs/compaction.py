"""In-place compaction of the small files created by appends to the crossing dataset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, greatest, lit, pmod, row_number, zeroifnull

from tidegate import schemas
from tidegate.operators.joins import broadcast_if_small
from tidegate.sources import files, storage
from tidegate.sources.crossing_dataset import (
    PARTITIONS,
    partition_sizes,
    read_crossings,
)

TARGET_FILE_BYTES = 128 * 2**20


def _assign_output_files(
    spark: SparkSession, dataset: str, plan: DataFrame
) -> DataFrame:
    """Read the partitions in `plan` and assign each event an output `file` ID.

    File IDs are consecutive within a partition. Each input file's rows are distributed round-robin, starting
    one position after the previous file, so the output files are balanced and none is empty.
    """
    # Only partition values are collected to the driver, comparable to Spark's own file listing for a scan.
    paths = (
        storage.get_partition_path(dataset, **row.asDict())
        for row in plan.select(*PARTITIONS).collect()
    )
    events = storage.read_files(spark, paths, schemas.CROSSINGS, basePath=dataset)
    indexed = events.select(
        "*",
        col("_metadata.file_name").alias("origin"),
        col("_metadata.row_index").alias("row"),
    )
    offset = row_number().over(Window.partitionBy(*PARTITIONS).orderBy("origin"))
    input_files = (
        indexed.select(*PARTITIONS, "origin")
        .distinct()
        .withColumn("turn", offset)
        .join(plan, PARTITIONS)
    )
    file_id = F.hash(*PARTITIONS).cast("long") + (col("turn") + col("row")) % col(
        "wanted"
    )
    with_offsets = indexed.join(
        broadcast_if_small(storage.materialize(input_files)), [*PARTITIONS, "origin"]
    )
    return with_offsets.select(
        *schemas.CROSSINGS.names, "wanted", file_id.alias("file")
    )


def _apply_staged(spark: SparkSession, dataset: str, staging_path: str) -> None:
    """Overwrite partitions with their staged events, if any. This is idempotent."""
    if (
        not files.exists(spark, f"{staging_path}/status")
        or files.read_text(spark, f"{staging_path}/status") != "staged"
    ):
        return
    staged = spark.read.parquet(f"{staging_path}/events")
    # Use at least as many tasks as any partition has output files, so each of its files gets a separate task.
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        staged.agg(F.max("wanted")).first()[0] or 0,
    )
    repartitioned = staged.repartitionById(
        num_tasks, pmod("file", num_tasks).cast("int")
    ).select(*schemas.CROSSINGS.names)
    sorted_events = repartitioned.sortWithinPartitions(*PARTITIONS, "timestamp")
    storage.replace_partitions(sorted_events, dataset, PARTITIONS, maxRecordsPerFile=0)
    files.write_text(spark, f"{staging_path}/status", "applied")
    storage.replace_table(
        storage.create_empty_df(spark, staged.schema), f"{staging_path}/events"
    )


def compact_dataset(
    spark: SparkSession,
    dataset: str,
    cutoff_date: date,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact each partition dated before `cutoff_date` into the fewest files of `target_bytes` that can hold it.

    Other partitions, and those already at or below their target file count, are skipped. Events are staged in
    `_compaction` first, so a run interrupted while overwriting partitions is completed by the next one.
    Returns every partition's `files_before`, `files_after` and `crossings`, counted from storage.
    """
    if target_bytes < 1:
        raise ValueError(f"Cannot aim for files of {target_bytes} bytes")
    staging_path = f"{dataset}/_compaction"
    _apply_staged(spark, dataset, staging_path)
    stats_before = storage.materialize(
        partition_sizes(spark, dataset).withColumnRenamed("files", "files_before")
    )
    targets = stats_before.withColumn(
        "wanted", greatest(ceil(col("partition_bytes") / target_bytes), lit(1))
    )
    plan = targets.filter(
        (col("event_date") < cutoff_date) & (col("wanted") < col("files_before"))
    )
    if not plan.isEmpty():
        storage.replace_table(
            _assign_output_files(spark, dataset, plan), f"{staging_path}/events"
        )
        files.write_text(spark, f"{staging_path}/status", "staged")
        _apply_staged(spark, dataset, staging_path)

    stats_after = partition_sizes(spark, dataset).select(
        *PARTITIONS, col("files").alias("files_after")
    )
    row_counts = read_crossings(spark, dataset).groupBy(*PARTITIONS).count()
    summary = stats_before.join(stats_after, PARTITIONS).join(
        row_counts, PARTITIONS, "left"
    )
    return summary.select(
        *PARTITIONS,
        "files_before",
        "files_after",
        zeroifnull("count").alias("crossings"),
    )
