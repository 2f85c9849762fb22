"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

# A word is a run of non-whitespace characters. Spark's regular expressions only recognise ASCII whitespace.
WORD_PATTERN = r"\S+"
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, id: bigint, content: bigint>"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, scanning left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a document key that handles null and non-unique ids. Duplicate rows share a key; null ids sort last."""
    doc_id = col("doc_id").cast("long")
    return struct(doc_id.isNull(), coalesce(doc_id, lit(0)), xxhash64("text")).cast(
        DOCUMENT_KEY_TYPE
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inlined in an array lambda, it is evaluated per element."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers by stride doubling: O(n log n) instead of O(n^2)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), log2(size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def temp_column_name() -> str:
    """Generate a random temporary column name to avoid collisions with input columns."""
    return f"_{uuid4().hex[:12]}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct passes through ``explode``, so it is evaluated once per row regardless of downstream filters.
    """
    temp_col = temp_column_name()
    exploded_df = df.select("*", explode(array(struct_col)).alias(temp_col))
    return (
        exploded_df.drop(*exploded_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
