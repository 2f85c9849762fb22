"""Parallel parsing of CSV files into records, with support for line breaks inside quoted fields.

Files are read line by line in input splits. A line that opens a quoted field is merged with the following lines only
if together they form a well-formed record. Otherwise it is emitted as a malformed record and parsing resumes at the
next line, so a record truncated inside quotes affects no others, unless the next quote happens to make it valid CSV.

A first pass counts each split's lines and inspects its first and last quotes. Only splits whose boundary may fall
inside a record are shuffled into the same partition; the rest are processed without a shuffle.
"""

import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, coalesce, expr, raise_error
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.schema import EVENT_COLUMNS
from ordermart.workspace import create_local_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# RFC 4180 patterns, valid in Java and Python. Possessive quantifiers prevent regex stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+'
RECORD_PATTERN = (
    rf"(?:(?:{FIELD_PATTERN}),){{{len(EVENT_COLUMNS) - 1}}}(?:{FIELD_PATTERN})"
)
_UNCLOSED_QUOTE_PATTERN = rf'(?:(?:{FIELD_PATTERN}),)*+"{_QUOTED_TEXT_PATTERN}'
_CLOSING_QUOTE_PATTERN = rf'{_QUOTED_TEXT_PATTERN}"(?:,|\r?\z)'
_LEADING_ID_PATTERN = r'"?-?\d+"?,'

_RECORDS_PER_BATCH = 10_000
_GROUP_START_SCHEMA = "stretch bigint, file_name string, first_line bigint"
_SPLIT_MAPPING_SCHEMA = "file_name string, split struct<start: bigint, length: bigint>, stretch bigint, splits int"
_ASSEMBLED_RECORD_SCHEMA = pa.schema(
    {"stretch": pa.int64(), "offset": pa.int64(), "record": pa.binary()}
)


def assemble_records(lines: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Assemble consecutive lines into CSV records, yielding each with the offset of its first line."""
    ends_in_quotes, is_record = (
        re.compile(pattern.encode()).fullmatch
        for pattern in (_UNCLOSED_QUOTE_PATTERN, rf"{RECORD_PATTERN}\r?")
    )
    buffer, start_offset = [], 0
    for offset, line in enumerate(lines):
        if buffer:
            if ends_in_quotes(b'"' + line):
                buffer.append(line)
                continue
            parts, buffer = buffer, []
            if is_record(record := b"\n".join([*parts, line])):
                yield start_offset, record
                continue
            yield from enumerate(parts, start_offset)
        if b'"' in line and ends_in_quotes(line):
            buffer, start_offset = [line], offset
        else:
            yield offset, line
    yield from enumerate(buffer, start_offset)


def _assemble_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    columns = (
        [column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns]
        for batch in batches
    )
    lines = (
        line
        for group_ids, texts in columns
        for line in zip(group_ids, texts, strict=True)
    )
    records = (
        (group_id, offset, record.removesuffix(b"\r"))
        for group_id, group_lines in groupby(lines, itemgetter(0))
        for offset, record in assemble_records(map(itemgetter(1), group_lines))
    )
    while rows := list(islice(records, _RECORDS_PER_BATCH)):
        yield pa.record_batch(list(zip(*rows, strict=True)), _ASSEMBLED_RECORD_SCHEMA)


@dataclass
class _SplitGroup:
    """Consecutive splits of a file that together start and end on record boundaries."""

    file_name: str
    first_line: int
    splits: list[Row]


def _inspect_splits(lines: DataFrame) -> list[Row]:
    """Collect the line count and the header and quote flags of each split.

    The result has only one row per split in Spark's scan. Quote flags are null if the split has no unescaped quote.
    """
    has_unescaped_quote = (
        """contains(value, '"') AND contains(replace(value, '""', ''), '"')"""
    )
    unclosed_regex = rf"r'\A{_UNCLOSED_QUOTE_PATTERN}\z'"
    flagged_lines = lines.withColumn(
        "quoted_row", expr(f"IF({has_unescaped_quote}, row, NULL)")
    ).withColumns(
        {
            "may_continue": expr(
                rf"IF(quoted_row IS NULL, NULL, value RLIKE r'\A{_CLOSING_QUOTE_PATTERN}')"
            ),
            "may_stay_open": expr(
                f"""IF(quoted_row IS NULL, NULL, value RLIKE {unclosed_regex} OR concat('"', value) RLIKE {unclosed_regex})"""
            ),
        }
    )
    split_stats = flagged_lines.groupBy("file_name", "split").agg(
        expr("count(*) AS lines"),
        expr(
            rf"min_by(split.start = 0 AND value RLIKE r'\A{_LEADING_ID_PATTERN}', row) AS lacks_header"
        ),
        expr("min_by(may_continue, quoted_row) AS may_continue"),
        expr("max_by(may_stay_open, quoted_row) AS may_stay_open"),
    )
    return sorted(split_stats.collect())


def _group_splits(splits: list[Row]) -> list[_SplitGroup]:
    groups = []
    for file_name, file_splits in groupby(splits, itemgetter("file_name")):
        line_no, open_group_id = 1, None
        for split in file_splits:
            groups.append(_SplitGroup(file_name, line_no, [split.split]))
            line_no += split.lines
            if split.may_continue and open_group_id is not None:
                groups[open_group_id].splits += [
                    member
                    for group in groups[open_group_id + 1 :]
                    for member in group.splits
                ]
                del groups[open_group_id + 1 :]
            if split.may_stay_open is not None:
                open_group_id = len(groups) - 1 if split.may_stay_open else None
    return groups


def _partition_by_split_group(lines: DataFrame, groups: list[_SplitGroup]) -> DataFrame:
    """Return ``stretch`` (the split group id) and ``line``, with each group's lines ordered in one partition."""
    split_mapping = [
        (group.file_name, split, group_id, len(group.splits))
        for group_id, group in enumerate(groups)
        for split in group.splits
    ]
    mapped_lines = lines.join(
        broadcast(
            create_local_dataframe(
                lines.sparkSession, split_mapping, _SPLIT_MAPPING_SCHEMA
            )
        ),
        ["file_name", "split"],
        "left",
    )
    # Spark recomputes the splits if the files or cluster size change between passes. Fail rather than drop lines.
    splits_changed_error = raise_error(
        "the splits of the extract changed while it was read; read it again"
    )
    mapped_lines = mapped_lines.withColumn(
        "stretch", coalesce("stretch", splits_changed_error)
    )
    if len(groups) < len(split_mapping):
        shuffled_lines = (
            mapped_lines.where("splits > 1")
            .repartition("stretch")
            .sortWithinPartitions("stretch", "split", "row")
        )
        mapped_lines = mapped_lines.where("coalesce(splits, 1) = 1").union(
            shuffled_lines
        )
    return mapped_lines.selectExpr("stretch", "binary(value) AS line")


def read_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``line_no`` (where the record starts) and ``csv_text`` for each record, skipping headers.

    Raises ``ValueError`` if the input is empty, or if a file starts with an event instead of a header.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_name",
        "struct(_metadata.file_block_start AS start, _metadata.file_block_length AS length) AS split",
        "monotonically_increasing_id() AS row",
        "value",
    )
    splits = _inspect_splits(lines)
    if not splits or any(split.lacks_header for split in splits):
        raise ValueError(
            f"{path} is no extract: it needs CSV files that each start with a header"
        )
    groups = _group_splits(splits)
    records = _partition_by_split_group(lines, groups).mapInArrow(
        _assemble_record_batches, from_arrow_schema(_ASSEMBLED_RECORD_SCHEMA)
    )
    group_starts = create_local_dataframe(
        spark,
        [
            (group_id, group.file_name, group.first_line)
            for group_id, group in enumerate(groups)
        ],
        _GROUP_START_SCHEMA,
    )
    columns = [
        "file_name",
        "first_line + offset AS line_no",
        "string(record) AS csv_text",
    ]
    return (
        records.join(broadcast(group_starts), "stretch")
        .selectExpr(*columns)
        .where("line_no > 1")
    )
