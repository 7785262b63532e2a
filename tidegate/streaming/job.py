"""Base classes for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidegate.sources.files import scratch_scope


class StreamingJob(ABC):
    """A streaming job that stores its checkpoint, state and `results` in a dedicated folder."""

    def __init__(self, folder: str):
        self.folder = folder
        self.results_path = f"{folder}/results"

    @abstractmethod
    def sink(self, stream: DataFrame) -> DataStreamWriter:
        """Define the stream's transformations and output sink."""

    @abstractmethod
    def results(self, spark: SparkSession) -> DataFrame:
        """Return the results for all rows processed so far."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return the stream writer with its checkpoint location set. The caller sets a trigger and starts it."""
        return self.sink(stream).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )


class MicroBatchJob(StreamingJob):
    """A job that applies each micro-batch to stored tables."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because the last batch may be replayed after a restart."""

    def sink(self, stream: DataFrame) -> DataStreamWriter:
        def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                self.process(batch, batch_id)

        return stream.writeStream.foreachBatch(process_with_cleanup)
