"""Read tables in arrival order, either as a stream or replayed in batches by `received_at`."""

from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    lit,
    sort_array,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tidegate.functions.clock import day_start, utc_date, week_start

REPLAY_BATCHES = 3


def read_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a landing folder. A backlog is one micro-batch unless `batch_bytes` splits it.

    Batches are split by file, not by row arrival time. A size-limited stream therefore adds `landed_at`, the
    file's modification time, which tells a watermarked job how long to wait for the rest of the backlog.
    """
    # Spark can only stream a single file through a glob pattern, so wrap the file name in braces.
    parent, _, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent or '.'}/{{{name}}}" if name.endswith(".parquet") else path
    if batch_bytes is None:
        return spark.readStream.schema(schema).parquet(pattern)
    df = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(pattern)
    )
    return df.withColumn("landed_at", col("_metadata.file_modification_time"))


def latest_arrival(df: DataFrame) -> Column:
    """Return the maximum `received_at` as a scalar subquery."""
    return df.agg(F.max("received_at")).scalar()


def filter_received_before(df: DataFrame, day: date) -> DataFrame:
    """Keep the rows received before the start of the given UTC day."""
    return df.filter(col("received_at") < day_start(lit(day)))


def iter_arrival_batches(
    df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> Iterator[DataFrame]:
    """Yield all rows in `num_batches` batches that cover equal intervals of arrival time."""
    arrival = col("received_at")
    first, last = df.agg(
        *(zeroifnull(unix_micros(agg_fn(arrival))) for agg_fn in (F.min, F.max))
    ).first()
    bounds = [
        timestamp_micros(lit(first + (last + 1 - first) * i // num_batches))
        for i in range(num_batches + 1)
    ]
    for start, end in zip(bounds, bounds[1:]):
        yield df.filter((arrival >= start) & (arrival < end))


def iter_weekly_batches(df: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield a (Monday, batch) pair for each UTC week in which rows arrived."""
    mondays = df.agg(
        sort_array(collect_set(week_start(utc_date("received_at"))))
    ).first()[0]
    for monday in mondays:
        start, end = (day_start(date_add(lit(monday), days)) for days in (0, 7))
        yield monday, df.filter(
            (col("received_at") >= start) & (col("received_at") < end)
        )


def drain(writer: DataStreamWriter) -> None:
    """Run a streaming job until it has processed all currently available data."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    landing_path: str,
    make_writer: Callable[[DataFrame], DataStreamWriter],
    batches: int = REPLAY_BATCHES,
) -> None:
    """Replay historical data through a streaming job, as in a backfill.

    Each batch is appended to `landing_path` in turn, and the job resumes from its checkpoint to process it.
    """
    for batch in iter_arrival_batches(df, batches):
        batch.write.mode("append").parquet(landing_path, compression="zstd")
        drain(
            make_writer(
                df.sparkSession.readStream.schema(df.schema).parquet(landing_path)
            )
        )
