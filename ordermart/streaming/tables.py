"""Output and state tables for streaming jobs. Writes are idempotent, so a batch can safely be retried."""

import json
from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import LongType, StructType

from ordermart.files import SUCCESS_MARKER, Location
from ordermart.schema import to_struct_type, extend_schema
from ordermart.sinks.partitioned import repartition_by_day, read_partitions
from ordermart.workspace import create_local_dataframe

# Maximum number of join keys to broadcast, at 12 bytes per (date, bigint) key.
MAX_BROADCAST_KEYS = 1_000_000


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    """Semi-join ``df`` with ``keys_df`` on ``keys``. ``max_rows`` is an upper bound on the row count of ``keys_df``.

    Up to ``MAX_BROADCAST_KEYS`` rows, the keys are broadcast to avoid shuffling ``df``.
    """
    keys_df = keys_df.select(*keys)
    return df.join(
        broadcast(keys_df) if max_rows <= MAX_BROADCAST_KEYS else keys_df.distinct(),
        list(keys),
        "semi",
    )


class BatchTable:
    """A Parquet table partitioned by batch ID. A retried batch overwrites its own partition."""

    def __init__(self, folder: Location, schema: StructType | str):
        self.folder = folder
        self.schema = to_struct_type(schema)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        batch_dir = self.folder / f"batch_id={batch_id}"
        rows.to(self.schema).write.parquet(batch_dir.path, mode="overwrite")
        batch_dir.mark_complete()

    def read(self) -> DataFrame:
        """Read all fully written batches, including the ``batch_id`` column."""
        batch_dirs = self.folder.children("batch_id=*", holding=SUCCESS_MARKER)
        return read_partitions(
            self.folder, batch_dirs, extend_schema(self.schema, batch_id=LongType())
        )


class DayTable:
    """A Parquet table of orders that later batches look up by business date.

    It is partitioned by date and then by batch ID, so lookup cost does not grow with the age of the stream. A retried
    batch overwrites its own partitions.
    """

    def __init__(
        self, folder: Location, schema: StructType | str, sorted_by: str = "order_id"
    ):
        self.folder = folder
        self.schema = extend_schema(schema, batch_id=LongType())
        self.sorted_by = sorted_by

    def write(
        self, rows: DataFrame, batch_id: int, day_sizes: Mapping[date, int]
    ) -> None:
        rows = repartition_by_day(
            rows.withColumn("batch_id", lit(batch_id)).to(self.schema),
            day_sizes,
            self.sorted_by,
        )
        sorted_df = rows.sortWithinPartitions(
            "business_date", "batch_id", self.sorted_by
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.folder.path,
            mode="overwrite",
            partitionBy=["business_date", "batch_id"],
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for ``days`` (all by default), including the ``batch_id`` column."""
        pattern = "*" if days is None else f"{{{','.join(map(str, days))}}}"
        return read_partitions(
            self.folder, self.folder.children(f"business_date={pattern}"), self.schema
        )


class BatchMetadata:
    """A small JSON object persisted between batches. The first batch reads ``initial``."""

    def __init__(self, folder: Location, initial: dict):
        self.folder = folder
        self.initial = initial

    def write(self, metadata: dict, batch_id: int) -> None:
        """Write ``metadata`` and mark the batch complete. This must be the last step of a batch."""
        batch_dir = self.folder / f"batch={batch_id:09d}"
        (batch_dir / "note.json").write_text(json.dumps(metadata))
        batch_dir.mark_complete()

    def next_batch(self) -> int:
        last_batch_dir = self.folder.last_complete_child("batch")
        return last_batch_dir.number + 1 if last_batch_dir else 0

    def read(self, batch_id: int | None = None) -> dict:
        """Read the metadata of the batch before ``batch_id``, or of the last completed batch by default."""
        batch_id = self.next_batch() if batch_id is None else batch_id
        if batch_id == 0:
            return dict(self.initial)
        return json.loads(
            (self.folder / f"batch={batch_id - 1:09d}/note.json").read_text()
        )


class BatchStateTable:
    """State rows carried over from one batch to the next.

    Writes alternate between two directories (double buffering), so a retried batch still has its input intact. Rows
    that are not carried over are removed from storage two batches later.
    """

    def __init__(self, folder: Location, schema: StructType | str):
        self.folder = folder
        self.schema = to_struct_type(schema)

    def _slot(self, batch_id: int) -> Location:
        return self.folder / f"slot_{batch_id % 2}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        rows.to(self.schema).write.parquet(self._slot(batch_id).path, mode="overwrite")

    def read(self, batch_id: int) -> DataFrame:
        """Read the state written by the batch before ``batch_id``."""
        if batch_id == 0:
            return create_local_dataframe(self.folder.spark, [], self.schema)
        return self.folder.spark.read.schema(self.schema).parquet(
            self._slot(batch_id - 1).path
        )
