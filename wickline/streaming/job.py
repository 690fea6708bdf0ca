"""Base class for the streaming jobs.

Late data and corrections are accepted regardless of age, so a watermark could never evict state.
The jobs therefore keep their history in stored tables, and each micro-batch reads only the part
it affects.

Spark replays an interrupted micro-batch on restart, so every ``apply`` must be idempotent, whether
the batch is reapplied in whole or in part.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.sources.files import StorageDirectory
from wickline.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Maintains a stored table from a stream. The job must be the only writer to its tables.

    ``columns`` is the output schema for jobs that write nothing until their first micro-batch.
    """

    columns: str | None = None

    def __init__(self, warehouse: Warehouse, name: str):
        self.checkpoint = warehouse.stream_checkpoint(name)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one prepared micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        ``every`` is the processing-time trigger interval, such as ``"1 minute"``. If it is
        omitted, the query processes all available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        if (
            self.columns
            and not StorageDirectory(
                stream.sparkSession, f"{self.checkpoint}/commits"
            ).names()
        ):
            return stream.sparkSession.createDataFrame([], self.columns)
        return self.read()
