"""Base class for streaming jobs, with checkpointing and exactly-once micro-batch semantics.

Arbitrarily late rows must still be processed, so a watermark could never evict state. Jobs
therefore keep state in their output tables rather than in executor memory. Spark replays an
interrupted micro-batch with the same batch ID, and tables skip IDs they have already committed.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunetie.sources.stages import short_lived_stages


class StreamJob(ABC):
    """A streaming job that stores both its output and its checkpoint under `folder`."""

    # Names of the streaming input tables, in the order `start` expects them.
    tables: tuple[str, ...] = ("asset_export",)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its output. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to `process`."""
        [stream] = streams
        return stream

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        `every` is the trigger interval. Without it, the query processes available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.combine(*streams)
            .writeStream.foreachBatch(self._process_and_tidy)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the stored output."""
        self.start(*streams).awaitTermination()
        return self.read()

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages(self.spark):
            self.process(batch_df, batch_id)
