"""Base class for streaming jobs: startup, checkpoint recovery and exactly-once batch writes.

Billing rows can arrive weeks late and must still be counted, so no job uses a watermark. State is
kept on disk rather than in memory: RocksDB for running aggregates, Parquet tables otherwise.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardledger.operators.sizing import largest_input_bytes
from wardledger.session import session_settings
from wardledger.sources.batch_tables import AppendTable
from wardledger.sources.folders import scratch_scope
from wardledger.sources.warehouse import Source, open_warehouse
from wardledger.streaming.feeds import REPLAY_BATCHES, Feed, create_replay_feed

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
REPLAY_BYTES_PER_PARTITION = 16 * 2**20

# Defaults; values set on the session take precedence.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains a target table.

    The job folder holds the table and the query checkpoint. A new job on the same folder resumes
    from that checkpoint: Spark retries an unfinished batch with its original batch ID, and the
    table commits each ID only once.

    Spark creates one state store per shuffle partition and never coalesces small ones.
    ``max_partitions`` caps the shuffle partition count for jobs whose state is known to be small.
    """

    feed_tables: tuple[str, ...] = ("billing_transactions",)
    output_mode = "append"
    max_partitions: int | None = None
    table: AppendTable

    def __init__(self, spark: SparkSession, source: Source, folder: str | None = None):
        self.spark = spark
        self.warehouse = open_warehouse(spark, source)
        self.rules = self.warehouse.rules
        self.folder = self.warehouse.output_folder(folder, "stream")

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, given one input stream per feed table."""
        return streams[0]

    @abstractmethod
    def store(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write one transformed micro-batch. The write to ``table`` must come last."""

    def start(self, *feeds: Feed, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``) or ``availableNow``."""
        writer = (
            self.transform(*(feed.read(self.spark) for feed in feeds))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._store_once)
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        settings = {
            name: self.spark.conf.get(name, value)
            for name, value in STATE_STORE_CONFIG.items()
        }
        if self.max_partitions is not None:
            num_partitions = min(
                self.max_partitions, int(self.spark.conf.get(SHUFFLE_PARTITIONS_KEY))
            )
            settings[SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
        with session_settings(self.spark, settings):
            return writer.trigger(**trigger).start()

    def catch_up(self, *feeds: Feed) -> DataFrame:
        """Process all data currently available in the feeds and return the target table."""
        query = self.start(*feeds)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()

    def replay_history(self, num_batches: int = REPLAY_BATCHES) -> DataFrame:
        """Backfill by replaying the warehouse tables through the job; return the target table."""
        input_bytes = sum(
            largest_input_bytes(self.warehouse[table]) for table in self.feed_tables
        )
        num_partitions = max(
            input_bytes // REPLAY_BYTES_PER_PARTITION,
            self.spark.sparkContext.defaultParallelism,
        )
        self.max_partitions = self.max_partitions or num_partitions
        return self.catch_up(
            *(
                create_replay_feed(
                    self.warehouse, table, f"{self.folder}/replay/{table}", num_batches
                )
                for table in self.feed_tables
            )
        )

    def _store_once(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        # Table batch 0 is reserved for the initial snapshot.
        batch_id = micro_batch_id + 1
        if self.table.has_batch(batch_id):
            # Spark commits a batch's aggregation state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope(self.spark):
                self.store(batch_id, batch_df)
