"""Exactly-once streaming sink for the ledger."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scenelake.operators.joins import Batch
from scenelake.session import session_defaults, session_settings
from scenelake.sources.ledger import Change, Ledger, Note, retry_on_conflict
from scenelake.sources.tables import SMALL_FILE_OPEN_COST_BYTES

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"

# Late events are never dropped, so state grows with the number of granules. RocksDB keeps it on disk, off the heap.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LedgerStream:
    """A stream that commits each micro-batch of ``rows`` to the ledger.

    Each micro-batch passes through the optional ``reduce`` and is materialized. ``changes_for`` converts it to changes,
    which are committed together with the batch ID. If Spark replays the last batch after a restart, the ID identifies
    it as already committed. The checkpoint is stored in the ledger under the stream's ``name``, so restarting the same
    stream resumes it. Other jobs may commit to the same ledger and tables concurrently.

    ``portions`` splits a micro-batch into bounded chunks that are committed separately. It must exclude rows that are
    already committed, because the batch ID alone cannot identify a partially committed batch.
    """

    name: str
    ledger: Ledger
    rows: DataFrame
    changes_for: Callable[[Batch], Sequence[Change]]
    reduce: Callable[[DataFrame], DataFrame] | None = None
    portions: Callable[[Batch], Iterable[Batch]] | None = None

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. ``"1 minute"``. By default, stop once caught up."""
        writer = (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.ledger.root}/_streams/{self.name}")
            .foreachBatch(self._commit)
        )
        with session_defaults(
            self.rows.sparkSession,
            _STATE_STORE_DEFAULTS
            | {_FILE_OPEN_COST_KEY: str(SMALL_FILE_OPEN_COST_BYTES)},
        ):
            return (
                writer.trigger(processingTime=every)
                if every
                else writer.trigger(availableNow=True)
            ).start()

    @contextmanager
    def running(self, every: str = "100 milliseconds") -> Iterator[Callable[[], None]]:
        """Run the query within a ``with`` block, yielding a function that blocks until all input is processed."""
        query = self.start(every)

        def wait_until_processed() -> None:
            # The first call may return on a source poll that started before the call; the second cannot.
            for _ in range(2):
                query.processAllAvailable()

        try:
            yield wait_until_processed
        finally:
            query.stop()

    def catch_up(self) -> Ledger:
        """Process all available input, then stop."""
        spark = self.rows.sparkSession
        # By default, Spark launches one listing task per pending file just to get its size.
        with session_defaults(
            spark,
            {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)},
        ):
            self.start().awaitTermination()
        return self.ledger

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = Note(f"stream.{self.name}.last_batch", batch_id)
        # Stateful streams run with adaptive query execution disabled; re-enable it for the batch queries below.
        with session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            # An already committed batch must still be computed, because computing it advances the stream's state.
            batch = Batch.of(self.reduce(batch_df) if self.reduce else batch_df)
            self.ledger.refresh()
            if batch.max_rows and self.portions:
                for chunk in self.portions(batch):
                    self._save(chunk, commit_marker)
            elif batch.max_rows and batch_id > self.ledger.notes.get(
                commit_marker.name, -1
            ):
                self._save(batch, commit_marker)

    @retry_on_conflict
    def _save(self, batch: Batch, commit_marker: Note) -> None:
        self.ledger.commit(*self.changes_for(batch), commit_marker)
