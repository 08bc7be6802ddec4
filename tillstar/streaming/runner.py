"""Structured Streaming job runner with exactly-once micro-batch commits."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.errors import JobError
from tillstar.sources.batches import split_evenly
from tillstar.sources.tables import SCHEMAS, read_table
from tillstar.storage.retention import DEFAULT_RETENTION, reclaim_space
from tillstar.storage.store import Store, Table, to_ddl
from tillstar.storage.workspace import new_folder

# The arrival timestamp column of each feed.
_ARRIVAL_COLUMNS = {
    "oltp_transactions": "ingested_at",
    "marketplace_lines": "received_at",
}

_REPLAY_BATCHES = 3
_BATCHES_PER_CLEANUP = 25


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of a feed to a store.

    Attributes:
        feed: Name of the input table that defines the schema of the incoming files.
        stage: Stages a micro-batch's changes in a store, which is then committed.
        tables: Output tables, compacted before each micro-batch.
        retention: How long a running stream retains folders superseded by compaction.
    """

    name: str
    feed: str
    stage: Callable[[Store, DataFrame], None]
    tables: Sequence[Table]
    retention: timedelta = DEFAULT_RETENTION

    def start(
        self,
        spark: SparkSession,
        landing_dir: str,
        target: str,
        every: str | None = None,
        max_batch_bytes: int = 64 * 2**30,
    ) -> StreamingQuery:
        """Stream files from ``landing_dir``, resuming from the checkpoint under ``target``.

        Args:
            every: Processing-time trigger interval, such as ``"5 minutes"``. If omitted, the
                query processes all available files and then stops.
            max_batch_bytes: Input size limit per trigger. Larger backlogs span several batches.
        """
        reader = spark.readStream.schema(to_ddl(SCHEMAS[self.feed]))
        file_reader = reader.options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            file_reader.parquet(landing_dir)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(batch_df, batch_id, target)
            )
            .option("checkpointLocation", f"{target}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def apply(self, batch_df: DataFrame, batch_id: int, target: str) -> None:
        """Commit a micro-batch idempotently, skipping a retry of the last committed batch."""
        store = Store(batch_df.sparkSession, target)
        state_key = f"{self.name}_batch_id"
        last_batch_id = store.state.get(state_key, -1)
        if batch_id < last_batch_id:
            raise JobError(f"The saved progress of {self.name} is older than {target}")
        if batch_id > last_batch_id:
            store.state[state_key] = batch_id
            # Compact before staging the batch, because a load issues its own commit.
            for table in self.tables:
                store.compact(table)
            self.stage(store, batch_df)
            store.commit()
            if (batch_id + 1) % _BATCHES_PER_CLEANUP == 0:
                reclaim_space(store, self.retention)

    def replay(self, spark: SparkSession, data_dir: str) -> Store:
        """Replay the feed's table into a new store, simulating scheduled incremental runs.

        The rows are written to the landing directory in a few batches, in arrival order. After
        each batch, the query resumes from its checkpoint, processes the new files and stops.
        """
        work_dir = new_folder(spark, self.name)
        landing_dir = f"{work_dir}/landing"
        target = f"{work_dir}/store"
        feed_df = read_table(spark, data_dir, self.feed)
        batches = split_evenly(feed_df, _ARRIVAL_COLUMNS[self.feed], _REPLAY_BATCHES)
        for index, batch_df in enumerate(batches):
            batch_df.write.parquet(f"{landing_dir}/delivery-{index}")
            self.start(spark, landing_dir, target).awaitTermination()
        return Store(spark, target)
