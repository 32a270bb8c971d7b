"""A streaming query wrapper with background and run-to-completion modes."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdover.session import temporary_settings
from holdover.sinks.delivery import Sink
from holdover.storage import Folder, is_local, scratch_scope

# For state that grows with key cardinality: keep it on disk, checkpoint only changes, and avoid a read on each write.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings are session-wide, so jobs on different threads must start one at a time.
_START_LOCK = threading.Lock()


class StreamJob:
    """Writes the micro-batches of a stream to a sink.

    Args:
        folder: Location of the job's checkpoint. A job restarted with the same folder resumes
            where the previous run stopped.
        output_mode: Structured Streaming output mode.
        settings: Session settings to apply when starting the query.
    """

    def __init__(
        self,
        df: DataFrame,
        sink: Sink,
        folder: str,
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = df.sparkSession
        self._rows = df
        self._sink = sink
        self._output_mode = output_mode
        self._settings = dict(settings or {})
        if is_local(self.spark):
            # Adaptive query execution does not coalesce state store partitions.
            self._settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        self._folder = Folder(self.spark, folder)
        self._identity = self._first_value("identity", uuid.uuid4().hex[:12])

    def start(self, every: str = "10 seconds") -> StreamingQuery:
        """Run in the background until the returned query is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> StreamingQuery:
        """Process all currently available input, then stop. All state is kept for the next run."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return query

    def finish(self) -> None:
        """Process a bounded input to completion."""
        self.catch_up()

    def _start(self, **trigger) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self._process(batch_df, batch_id)

        writer = (
            self._rows.writeStream.outputMode(self._output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _START_LOCK, temporary_settings(self.spark, self._settings):
            return writer.option(
                "checkpointLocation", self._folder / "checkpoint"
            ).start()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sink(batch_df, self._label(batch_id))

    def _label(self, number: int) -> str:
        """Build a batch label. Numbering restarts in every job, so the job ID prevents collisions in a shared table."""
        return f"job-{self._identity}-{number:010d}"

    def _require_unchanged(self, name: str, value: str) -> None:
        """Raise if a setting that the stored state depends on has changed since the first run."""
        if (stored_value := self._first_value(name, value)) != value:
            raise ValueError(
                f"the job in {self._folder.path} was started with {name} {stored_value}, not {value}"
            )

    def _first_value(self, name: str, value: str) -> str:
        """Return the value stored under ``name`` in the job folder, initialising it to ``value`` if absent."""
        if not self._folder.has(name):
            self._folder.create_text(name, value)
        return self._folder.read_text(name)
