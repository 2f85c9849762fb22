"""Base class for streaming jobs, covering startup, checkpoint recovery and micro-batch dispatch."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart.files import Location
from ordermart.workspace import default_settings, scratch_scope

# Store state that grows with the number of orders on executor disks instead of on the heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The row count is used only in progress reports, and tracking it costs an extra lookup per row written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``folder``.

    On restart, Spark replays the uncommitted batch with the same id and rows. ``on_batch`` must therefore be
    idempotent for every event to take effect exactly once.
    """

    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self.checkpoint_path = (self.folder / "checkpoint").path

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to ``on_batch``."""
        return stream

    @abstractmethod
    def on_batch(self, batch: DataFrame, batch_id: int) -> None: ...

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.on_batch(batch, batch_id)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, such as ``processingTime``, it stops once caught up."""
        with default_settings(stream.sparkSession, self.settings):
            return (
                self.transform(stream)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self.checkpoint_path)
                .trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(self._run_batch)
                .start()
            )
