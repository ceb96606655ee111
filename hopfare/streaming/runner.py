"""Run a streaming query that commits each micro-batch as one version of its stored tables.

After a restart, Spark replays an unfinished micro-batch with the same batch id and rows, and a stored
table skips any version it has already committed. Together, these give exactly-once writes.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hopfare.runtime import scratch_scope
from hopfare.sources.stored import OutputFolder


class StreamJob(NamedTuple):
    """A running streaming query and a function that reads the current state of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def for_each_version(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output: OutputFolder,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its version. Version 0 is reserved for initial snapshots.

    A micro-batch is triggered every ``interval``. If unset, the query processes all available input and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            write_batch(batch, batch_id + 1)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=output.path("_checkpoint"))
