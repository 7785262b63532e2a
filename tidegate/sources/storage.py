"""Parquet table helpers with idempotent writes, so that jobs are safe to rerun."""

import re
from collections.abc import Iterable, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidegate.session import unless_set
from tidegate.sources import files

ROWS_PER_FILE = 10_000_000

# Characters that Spark percent-encodes in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_GLOB_CHARACTERS = re.compile(r"[*?\\{}\[\]]")

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with this schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def get_partition_path(table_path: str, **values: object) -> str:
    """Build the path of a partition, using Spark's naming and escaping rules."""
    escaped = (
        _PARTITION_ESCAPE_PATTERN.sub(lambda m: f"%{ord(m[0]):02X}", str(v))
        for v in values.values()
    )
    segments = (
        f"{key}={value or '__HIVE_DEFAULT_PARTITION__'}"
        for key, value in zip(values, escaped)
    )
    return "/".join([table_path, *segments])


def _read_files(
    spark: SparkSession,
    paths: list[str],
    form: str,
    schema: StructType,
    **options: object,
) -> DataFrame:
    # By default Spark launches one listing task per folder, and the overhead exceeds the cost of the listing.
    parallelism = spark.sparkContext.defaultParallelism
    with unless_set(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    ):
        return spark.read.load(paths, form, schema, **options).select(*schema.names)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an existing Parquet table, with partition columns typed and ordered as in `schema`."""
    return _read_files(spark, [path], "parquet", schema)


def read_files(
    spark: SparkSession,
    paths: Iterable[str],
    schema: StructType,
    form: str = "parquet",
    **options: object,
) -> DataFrame:
    """Read exactly these existing files or folders, escaping any glob characters in their paths."""
    escaped_paths = [_GLOB_CHARACTERS.sub(r"\\\g<0>", path) for path in paths]
    return (
        _read_files(spark, escaped_paths, form, schema, **options)
        if escaped_paths
        else create_empty_df(spark, schema)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_paths: Iterable[str],
    form: str = "parquet",
) -> DataFrame:
    """Read the given partition folders or globs, skipping missing ones, without listing the rest of the table."""
    existing_paths = [
        pattern for pattern in partition_paths if files.has_glob_match(spark, pattern)
    ]
    if not existing_paths:
        return create_empty_df(spark, schema)
    # Otherwise Spark looks for a streaming commit log under the glob and logs a stack trace when it finds none.
    with unless_set(spark, "spark.sql.streaming.fileStreamSink.ignoreMetadata", True):
        return _read_files(spark, existing_paths, form, schema, basePath=path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch space and read them back, which truncates lineage and survives executor loss."""
    folder = files.create_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(f"{folder}/table")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/table"
    )
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        files.delete_scratch_folder(df.sparkSession, _materialized_paths.pop(df))


def rebalance_for_write(
    rows: DataFrame, cluster_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort rows for writing. AQE coalesces small partitions and splits large ones by actual size."""
    rebalanced_df = rows.hint("rebalance", *cluster_by)
    return (
        rebalanced_df.sortWithinPartitions(*cluster_by, *sort_by)
        if cluster_by or sort_by
        else rebalanced_df
    )


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    form: str,
    **options: object,
) -> None:
    # Every file has a fixed overhead, so avoid coalescing many small partitions into one task.
    min_partition_size = "16k" if partition_by else "1m"
    with unless_set(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        min_partition_size,
    ):
        rows.write.save(
            path,
            form,
            "overwrite",
            list(partition_by),
            **{"maxRecordsPerFile": ROWS_PER_FILE, **options},
        )


def replace_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    form: str = "parquet",
    **options: object,
) -> None:
    """Overwrite the entire table at `path` with `rows`.

    Raises FileExistsError if the folder contains unrelated entries, to guard against a mistyped path.
    """
    expected_prefix = f"{partition_by[0]}=" if partition_by else "part-"
    unexpected = [
        name
        for name in files.entries(rows.sparkSession, path)
        if not name.startswith(expected_prefix)
    ]
    if unexpected:
        raise FileExistsError(
            f"Refusing to replace {path}: {unexpected[0]} is no part of this table"
        )
    _overwrite(
        rows, path, partition_by, form, partitionOverwriteMode="static", **options
    )


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str], **options: object
) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    _overwrite(
        rows, path, partition_by, "parquet", partitionOverwriteMode="dynamic", **options
    )


class UpsertTable:
    """A plain Parquet table that supports read-modify-write updates.

    Overwriting in place would lose rows if the job failed midway. New rows are first staged in
    `<path>.staged`, where a status file records that an overwrite of the table is in progress.
    Reading the table first completes any interrupted overwrite. Only one writer may run at a time.
    `options` are passed to Spark's Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        **options: object,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._options = options
        self._staged = f"{self.path}.staged/rows"
        self._note = f"{self.path}.staged/status"

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame before the first write."""
        self._recover()
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return read_table(self.spark, self.path, self.schema)

    def write(self, rows: DataFrame, arranged: bool = False) -> DataFrame:
        """Overwrite the partitions present in `rows`, or the whole table if it is unpartitioned.

        Set `arranged` to skip the shuffle when tasks are already well sized and each writes few partitions.
        Returns the staged rows, including any columns not in the table schema, valid until the next write.
        """
        self._recover()
        replace_table(
            rows if arranged else rebalance_for_write(rows, self.partition_by),
            self._staged,
            **self._options,
        )
        files.write_text(self.spark, self._note, "staged")
        self._apply()
        return read_table(self.spark, self._staged, rows.schema)

    def rebuild(self, rows: DataFrame) -> None:
        """Overwrite the whole table without staging. `rows` must not depend on the table."""
        self._recover()
        replace_table(
            rebalance_for_write(rows, self.partition_by),
            self.path,
            self.partition_by,
            **self._options,
        )

    def _recover(self) -> None:
        if (
            files.exists(self.spark, self._note)
            and files.read_text(self.spark, self._note) != "applied"
        ):
            self._apply()

    def _apply(self) -> None:
        overwrite_fn = replace_partitions if self.partition_by else replace_table
        overwrite_fn(
            read_table(self.spark, self._staged, self.schema),
            self.path,
            self.partition_by,
            **self._options,
        )
        files.write_text(self.spark, self._note, "applied")
