"""Helpers for storing intermediate results so that they survive executor loss.

Anything that truncates lineage writes to the shared directory configured in ``spark.checkpoint.dir``.
"""

import re
import tempfile
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.files import Location
from ordermart.schema import to_struct_type

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    path = (
        spark.conf.get(CHECKPOINT_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
        path = spark.sparkContext.getCheckpointDir()
    return Location(spark, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories and checkpoints on exit. Results used later must not depend on them."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory under the shared directory and return its path.

    It lasts until the enclosing ``scratch_scope`` exits or, without one, until the application ends.
    """
    root = get_shared_folder(spark)
    scope = _scope.get()
    label = f"ordermart-{label}"
    return (
        scope.enter_context(root.temporary_folder(label))
        if scope
        else root.new_scratch_folder(label)
    ).path


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a path that does not exist yet, inside a new scratch directory."""
    return f"{create_scratch_folder(spark, name)}/{name}"


def materialise_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` once and truncate the lineage."""
    if _scope.get():
        # Use a scratch table, because the scope cannot clean up Spark's own checkpoint files.
        return create_scratch_table(rows)
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark).path)
    return rows.checkpoint()


def create_scratch_table(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a scratch Parquet table. Prefer this to ``checkpoint`` before a join.

    Spark then has accurate size statistics: it broadcasts the table if it is under the broadcast threshold, and
    otherwise plans a regular shuffle join, whose skewed partitions adaptive query execution can split.
    """
    return materialise_table(rows, make_scratch_path(rows.sparkSession, "table"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce the output. Otherwise even a small result is cached with the full shuffle partition count.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small or empty DataFrame from local rows, using Arrow to avoid Python workers."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
