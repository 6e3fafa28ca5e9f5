"""Stream execution with exactly-once commits of each micro-batch to a store.

Late data must never be dropped, so no watermark could ever evict state. The streams therefore keep
their state in partitioned tables, and each batch reads and rewrites only the partitions it affects.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadledger.sources.store import PendingVersion, Store, Version, create_empty_df


@dataclass(frozen=True)
class StreamRun:
    """A stream's output location, checkpoint location (``progress``) and trigger interval.

    With an ``interval`` such as ``"5 minutes"`` the stream runs until stopped; without one it processes
    all available data and then stops.
    """

    output: str
    progress: str
    interval: str | None = None

    def process(
        self,
        stream: DataFrame,
        process_batch: Callable[[PendingVersion, DataFrame], None],
    ) -> Version:
        """Call ``process_batch`` for every micro-batch, and return the latest version.

        The batch id is committed atomically with the batch's output, so a batch that Spark replays after
        a restart is detected and skipped.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Store(batch_df.sparkSession, self.output).commit() as pending:
                last_batch_id = pending.notes.get("batch_id", -1)
                if pending.notes.get(
                    "progress", self.progress
                ) != self.progress or batch_id - last_batch_id not in (0, 1):
                    raise ValueError(
                        f"{self.progress} is not the progress of the stream that writes {self.output}"
                    )
                if batch_id > last_batch_id:
                    process_batch(pending, batch_df)
                    pending.notes.update(batch_id=batch_id, progress=self.progress)

        writer = stream.writeStream.foreachBatch(commit_batch).option(
            "checkpointLocation", self.progress
        )
        triggered_writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        triggered_writer.start().awaitTermination()

        with Store(stream.sparkSession, self.output).commit() as pending:
            if not pending.datasets:
                # No data has arrived yet, but readers expect the tables to exist.
                process_batch(
                    pending, create_empty_df(stream.sparkSession, stream.schema)
                )
        return pending
