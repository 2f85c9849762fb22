"""Deduplicate multi-line passages across a corpus, such as footers, licences and syndicated paragraphs.

Texts are split using content-defined chunking. A rolling hash is computed over the line hashes, and a chunk ends at
each strict local minimum. A boundary therefore depends only on nearby lines, so the interior of a passage is chunked
the same way wherever it appears. Chunks have at least two lines, and three on average. The first and last lines of a
passage may share a chunk with the surrounding text, and a short passage may contain no complete chunk. Every pair of
consecutive lines is therefore compared too, which covers all lines of a passage regardless of chunk boundaries.

Only digests are counted corpus-wide. The bytes of a chunk or line pair are shuffled only if its digest is duplicated,
and it is removed only if they exactly match an earlier span. Both steps share a single shuffle of the texts.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_union,
    ceil,
    col,
    collect_set,
    expr,
    inline,
    length,
    lit,
    pmod,
    rank,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh64_intdigest

from ordermart.llm.batches import make_batched_udf
from ordermart.llm.columns import (
    DOCUMENT_KEY_TYPE,
    document_key,
    let,
    temp_column_name,
    with_struct_fields,
)
from ordermart.operators.skew import salted_join
from ordermart.workspace import create_scratch_table

HASH_BITS = 64
# Bits to shift the rolling hash per line, so each line drops out of the hash after two steps.
ROLLING_HASH_BITS = 32
# A run of identical lines has no local hash minimum, so force a chunk boundary after this many lines.
FORCED_CUT_LINES = 8
# A span is a chunk or a line pair, described by its byte range and the indices of its first and last chunks.
SPAN_FIELDS = ("start", "end", "first_chunk", "last_chunk")
SPAN_ARROW_TYPE = pa.struct(
    [*((name, pa.int32()) for name in SPAN_FIELDS), ("digest", pa.int64())]
)
SPANS_TYPE = "array<struct<start: int, end: int, first_chunk: int, last_chunk: int, digest: bigint>>"
CANDIDATE_BYTES_SCHEMA = f"key {DOCUMENT_KEY_TYPE}, start int, end int, first_chunk int, last_chunk int, heat bigint, content binary"
CLEANED_TEXT_TYPE = (
    "struct<text: string, removed_chunks: bigint, removed_lines: bigint>"
)


def _rolling_line_hashes(text: bytes) -> tuple[list[tuple[int, int]], list[int]]:
    """Return the byte range and rolling hash of each non-blank line."""
    line_ranges = []
    hashes = []
    offset = 0
    rolling_hash = 0
    for line in text.split(b"\n"):
        if line.strip():
            rolling_hash = (
                (rolling_hash << ROLLING_HASH_BITS) + xxh64_intdigest(line)
            ) % (1 << HASH_BITS)
            line_ranges.append((offset, offset + len(line)))
            hashes.append(rolling_hash)
        offset += len(line) + 1
    return line_ranges, hashes


def _chunk_lines(
    line_ranges: list[tuple[int, int]], hashes: list[int]
) -> list[tuple[int, int]]:
    if len(line_ranges) < 2:
        return []
    boundaries = [
        i + 1
        for i in range(1, len(line_ranges) - 2)
        if hashes[i - 1] > hashes[i] < hashes[i + 1]
    ]
    segments = pairwise([0, *boundaries, len(line_ranges)])
    starts = [
        i for start, end in segments for i in range(start, end - 1, FORCED_CUT_LINES)
    ]
    return [
        (line_ranges[start][0], line_ranges[end - 1][1])
        for start, end in pairwise([*starts, len(line_ranges)])
    ]


def chunk_ranges(text: bytes) -> list[tuple[int, int]]:
    """Return the byte range of each chunk, from the start of its first line to the end of its last.

    Blank lines are ignored when choosing boundaries. A text with fewer than two non-blank lines has no chunks.
    """
    return _chunk_lines(*_rolling_line_hashes(text))


def _digest_spans(texts: pa.Array, digest_bits: int) -> pa.Array:
    def build_spans(text: bytes) -> list[tuple[int, ...]]:
        line_ranges, hashes = _rolling_line_hashes(text)
        chunks = _chunk_lines(line_ranges, hashes)
        line_pairs = ((start, end) for (start, _), (_, end) in pairwise(line_ranges))
        boundaries = [start for start, _ in chunks[1:]]
        shift = HASH_BITS - digest_bits
        return [
            (
                a,
                b,
                bisect_right(boundaries, a),
                bisect_left(boundaries, b),
                xxh64_intdigest(text[a:b]) >> shift,
            )
            for a, b in sorted({*chunks, *line_pairs})
        ]

    return pa.array(
        [build_spans(text or b"") for text in texts.to_pylist()],
        pa.list_(SPAN_ARROW_TYPE),
    )


def _find_candidate_spans(docs: DataFrame, digest_bits: int) -> DataFrame:
    """Return each document ``key`` with its candidate spans (``suspects``): those whose digest occurs more than once.

    Each span gets a salt (``heat``) that distributes the n occurrences of a digest over ceil(sqrt(n)) buckets.
    """
    hashed_spans = make_batched_udf(
        partial(_digest_spans, digest_bits=digest_bits), SPANS_TYPE
    )(col("text").cast("binary"))
    # Compute the key first. In the same select as the generator, it would rehash the whole text for every span.
    spans_df = create_scratch_table(
        docs.select(document_key().alias("key"), "text").select(
            "key", inline(hashed_spans)
        )
    )
    duplicate_digests_df = create_scratch_table(
        spans_df.groupBy("digest").count().where("count > 1")
    )
    candidates_df = salted_join(
        spans_df, duplicate_digests_df, ["digest"], ["key", "start"]
    ).where("count IS NOT NULL")
    salt = pmod(xxhash64("key", "start"), ceil(sqrt("count")))
    candidate_spans = collect_set(struct(*SPAN_FIELDS, salt.alias("heat")))
    return create_scratch_table(
        candidates_df.groupBy("key").agg(candidate_spans.alias("suspects"))
    )


def _extract_candidate_bytes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Deduplicate by key so that each document's spans are emitted once per batch.
        candidate_indices = np.flatnonzero(batch["suspects"].is_valid())
        keys = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["key"].take(candidate_indices).flatten()
        )
        unique_docs = batch.take(
            candidate_indices[
                np.unique(np.column_stack([*keys]), axis=0, return_index=True)[1]
            ]
        )
        spans, parent_indices = (
            unique_docs["suspects"].flatten(),
            unique_docs["suspects"].value_parent_indices(),
        )
        texts = unique_docs["text"].cast(pa.large_binary()).to_pylist()
        ranges = zip(
            parent_indices.to_pylist(),
            *(spans.field(name).to_pylist() for name in ("start", "end")),
            strict=True,
        )
        content = pa.array(
            [texts[row][start:end] for row, start, end in ranges], pa.binary()
        )
        fields = {name: spans.field(name) for name in (*SPAN_FIELDS, "heat")}
        yield pa.record_batch(
            {
                "key": unique_docs["key"].take(parent_indices),
                **fields,
                "content": content,
            }
        )


def _find_duplicate_spans(spans_df: DataFrame) -> DataFrame:
    """Return each document ``key`` with its sorted ``removals``: spans that are byte-identical to an earlier span.

    To avoid skew on very common spans, the earliest occurrence is found in two stages: within each salt bucket, then
    across buckets. Duplicates found in the first stage drop their bytes and get their own window partition in the second.
    """
    position = struct("key", "start")
    ranked_df = spans_df.withColumn(
        "lost", rank().over(Window.partitionBy("content", "heat").orderBy(position)) > 1
    )
    rekeyed_df = ranked_df.withColumns(
        {
            "content": expr("IF(lost, NULL, content)"),
            "aside": when(col("lost"), position),
        }
    )
    is_global_duplicate = (
        rank().over(Window.partitionBy("content", "aside").orderBy(position)) > 1
    )
    duplicates_df = rekeyed_df.withColumn("beaten", is_global_duplicate).where(
        "lost OR beaten"
    )
    return duplicates_df.groupBy("key").agg(
        sort_array(collect_set(struct(*SPAN_FIELDS))).alias("removals")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the lines covered by ``spans``, returning a struct of the cleaned text and the removal counts.

    Spans overlap. Every removed chunk is listed with all its line pairs, so only gaps between consecutive spans remain.
    """

    def count_lines(content: Column) -> Column:
        return size(split(content, "\n")).cast("long")

    def extract_gaps(content: Column) -> Column:
        """Return the text between removed ranges, without surrounding line breaks; null where there is no gap."""
        ends = array_prepend(spans["end"], -1)
        starts = array_append(spans["start"], length(content) + 1)
        return zip_with(
            ends,
            starts,
            lambda a, b: when(b > a + 1, substring(content, a + 2, b - a - 2)),
        )

    def build_result(segments: Column) -> Column:
        cleaned_text = array_join(segments, "\n")
        removed_line_count = count_lines(text) - when(
            size(segments) > 0, count_lines(cleaned_text)
        ).otherwise(0)
        affected_chunks = array_union(spans["first_chunk"], spans["last_chunk"])
        return struct(cleaned_text, size(affected_chunks), removed_line_count).cast(
            CLEANED_TEXT_TYPE
        )

    result = let(
        array_compact(let(text.cast("binary"), extract_gaps).cast("array<string>")),
        build_result,
    )
    return when(
        spans.isNull(), struct(text, lit(0), lit(0)).cast(CLEANED_TEXT_TYPE)
    ).otherwise(result)


def remove_repeated_chunks(docs: DataFrame, digest_bits: int = 63) -> DataFrame:
    """Remove duplicate passages of two or more non-blank lines from ``text``, keeping the first occurrence.

    Adds the counts ``removed_lines`` and ``removed_chunks`` (chunks that were partly or fully removed).

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the document. All other lines are
    unchanged, as are null, empty and single-line texts. An exact copy of a multi-line text is left with no words.
    Rows with the same id and text are treated as one document and get the same result. Different texts with the same
    id are ordered by hash. ``digest_bits`` only affects the number of false-positive candidates, not the result.
    """
    key_col = temp_column_name()
    spans_col = temp_column_name()
    keyed_df = docs.withColumn(key_col, document_key())

    def join_spans(span_lists_df: DataFrame) -> DataFrame:
        return keyed_df.join(span_lists_df.toDF(key_col, spans_col), key_col, "left")

    # Both joins read every document column, which lets Spark reuse the shuffle exchange.
    candidates_df = join_spans(_find_candidate_spans(docs, digest_bits))
    renames = {key_col: "key", "text": "text", spans_col: "suspects"}
    candidates_df = candidates_df.toDF(
        *(
            renames.get(name, f"other_{i}")
            for i, name in enumerate(candidates_df.columns)
        )
    )
    spans_df = candidates_df.mapInArrow(
        _extract_candidate_bytes, CANDIDATE_BYTES_SCHEMA
    )
    return with_struct_fields(
        join_spans(_find_duplicate_spans(spans_df)),
        _remove_spans(col("text"), col(spans_col)),
    ).drop(key_col, spans_col)
