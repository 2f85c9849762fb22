"""Corpus table readers, and a lookup join that avoids shuffling document text where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct, to_json

from ordermart.files import Location
from ordermart.operators.skew import salted_join
from ordermart.sources.tables import table_path

MAX_BROADCAST_BYTES = 16 << 20
SMALL_TABLE_BYTES = 32 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. A single small file is repartitioned, as it would otherwise use only one core."""
    documents = read_corpus_table(spark, data_dir, "documents")
    files = documents.inputFiles()
    if (
        len(files) == 1
        and Location(spark, table_path(data_dir, "documents")).size()
        <= SMALL_TABLE_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def with_lookup_column(
    rows: DataFrame, key: Column, lookup: DataFrame, name: str, salt_by: Column
) -> DataFrame:
    """Add the column ``name``: the second column of ``lookup`` where its first equals ``key``, or null if unmatched.

    Keys in ``lookup`` must be unique, and the join is null-safe. ``lookup`` is measured first, and broadcast if its
    size is at most ``MAX_BROADCAST_BYTES``. Otherwise a shuffle join is used, with hot keys salted by ``salt_by``.
    """
    lookup = lookup.toDF("key", "value")
    packed = rows.select(
        struct("*").alias("row"), key.alias("key"), salt_by.alias("spread")
    )
    size_bytes = lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    if size_bytes <= MAX_BROADCAST_BYTES:
        joined = packed.join(
            broadcast(lookup.toDF("found", "value")), expr("key <=> found"), "left"
        )
    else:
        joined = salted_join(packed, lookup, ["key"], ["spread"])
    return joined.select("row.*", col("value").alias(name))
