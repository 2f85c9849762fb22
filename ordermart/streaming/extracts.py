"""Streaming jobs that process staged extracts as they land. Each extract overwrites its own window in the marts."""

import time

from pyspark.sql import DataFrame, SparkSession

from ordermart.files import SUCCESS_MARKER, Location
from ordermart.plans.staged import process_extract, summarise_extracts
from ordermart.sinks.extract import EXTRACT_PREFIX
from ordermart.sinks.marts import publish
from ordermart.sources.staged_csv import parse_records, read_extract, unsound_records
from ordermart.streaming.summaries import MartStream
from ordermart.streaming.tables import BatchTable
from ordermart.workspace import cached

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class ExtractStream(MartStream):
    """Processes a stream of CSV records, one per row. Expects complete extracts in ascending process date order."""

    @property
    def rejects(self) -> BatchTable:
        return BatchTable(
            self.folder / "rejects",
            "file_name string, line_no bigint, verdict string, csv_text string",
        )

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        process_dates = [
            day for (day,) in batch.select("process_date").distinct().collect()
        ]
        with cached(parse_records(batch)) as records:
            self.rejects.write(unsound_records(records), batch_id)
            publish(
                *summarise_extracts(records, process_dates, self.lookback_days),
                self.marts,
            )


def stream_landed_files(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Stream the ``path`` of each CSV file that lands in an extract directory under ``staging_dir``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
    )
    return reader.load(f"{staging_dir}/{EXTRACT_PREFIX}*").select("path")


class StagingFolderStream(MartStream):
    """Processes the extracts discovered by ``stream_landed_files``, and reprocesses any that are restaged.

    An extract is read once its directory has Spark's success marker. Invalid records go to the job's ``rejects``.
    """

    PATIENCE_SECONDS = 600

    def on_batch(self, batch: DataFrame, batch_id: int) -> None:
        extract_dirs = batch.selectExpr(
            "regexp_replace(path, '/[^/]*$', '')"
        ).distinct()
        for (path,) in sorted(extract_dirs.collect()):
            extract = Location(self.spark, path)
            self._wait_until_complete(extract)
            records = read_extract(self.spark, path)
            process_date = extract.name.removeprefix(EXTRACT_PREFIX)
            process_extract(
                records,
                self.marts,
                (self.folder / "rejects").path,
                process_date,
                self.lookback_days,
            )

    def _wait_until_complete(self, extract: Location) -> None:
        deadline = time.monotonic() + self.PATIENCE_SECONDS
        while not (extract / SUCCESS_MARKER).exists():
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"the extract {extract.path} has files but was never completed"
                )
            time.sleep(1)
