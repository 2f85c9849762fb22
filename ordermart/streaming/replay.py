"""Replay historical data through a streaming job for bootstrapping or reprocessing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from ordermart.files import Location
from ordermart.operators.parsing import with_columns_evaluated_once
from ordermart.streaming.job import StreamJob
from ordermart.workspace import (
    default_settings,
    is_local_mode,
    create_scratch_folder,
    scratch_scope,
)

DEFAULT_BATCHES = 3


def _split_into_batches(
    df: DataFrame, sort_key: Column, num_batches: int, folder: Location
) -> list[Location]:
    keyed_df = with_columns_evaluated_once(df, _place=sort_key.cast("bigint"))
    (bounds,) = keyed_df.select(
        percentile_approx(
            "_place", [n / num_batches for n in range(1, num_batches + 1)], 100
        )
    ).first()
    bound_checks = [f"IF(_place > {bound}, 1, 0)" for bound in (bounds or [])[:-1]]
    batched_df = keyed_df.selectExpr(
        "* EXCEPT (_place)", f"{' + '.join(bound_checks) or 0} AS batch"
    )
    batched_df.write.parquet(folder.path, partitionBy="batch")
    return sorted(folder.children("batch=*"), key=lambda batch_dir: batch_dir.number)


def process_available(stream_df: DataFrame, job: StreamJob) -> None:
    """Run ``job`` on all data currently available in ``stream_df``."""
    spark = stream_df.sparkSession
    # Every shuffle partition opens a state store in every batch, and Spark's default is far too many for one machine.
    num_cores = str(spark.sparkContext.defaultParallelism)
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": num_cores} if is_local_mode(spark) else {},
    ):
        query = job.start(stream_df)
    query.awaitTermination()


def replay(
    df: DataFrame, job: StreamJob, sort_key: Column, num_batches: int = DEFAULT_BATCHES
) -> None:
    """Run a new ``job`` over ``df`` in ``num_batches`` roughly equal batches, by ascending ``sort_key``, nulls first.

    Each batch lands as a multi-file directory that the job reads as a file stream. Rows with the same key stay in the
    same batch. The job stops after every batch, so it never reads a partially landed one. Ordering the rows requires
    copying them; jobs that accept any order should call ``process_available`` on the source files instead.
    """
    if num_batches < 1:
        raise ValueError(f"a replay needs at least one batch, got {num_batches}")
    spark = df.sparkSession
    with scratch_scope():
        folder = Location(spark, create_scratch_folder(spark, "replay"))
        landing_dir = folder / "landing"
        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        for batch_dir in _split_into_batches(
            df, sort_key, num_batches, folder / "waiting"
        ):
            batch_dir.move_to(landing_dir / batch_dir.name)
            process_available(reader.parquet(landing_dir.path), job)
