"""Tests for chunking and line deduplication against a single-pass Python reference implementation."""

from itertools import pairwise
from random import Random

import pytest

from ordermart.llm.line_dedup import chunk_ranges, remove_repeated_chunks
from ordermart.llm.queries import deduplicated_lines
from ordermart.llm.tables import read_corpus_table
from ordermart.workspace import default_settings
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_paragraphs,
    get_executed_plan,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("doc_id", "text", "removed_chunks", "removed_lines")


def split_into_chunks(text):
    return [text.encode()[start:end] for start, end in chunk_ranges(text.encode())]


def deduplicate_sequentially(rows):
    seen, results = set(), {}
    for doc_id, text in sort_rows(set(rows)):
        content, removed_indices = (text or "").encode(), set()
        lines = content.split(b"\n")
        line_ranges = [
            (content.count(b"\n", 0, start), content.count(b"\n", 0, end))
            for start, end in chunk_ranges(content)
        ]
        for first, last in sorted(
            {*line_ranges, *pairwise(i for i, line in enumerate(lines) if line.strip())}
        ):
            if (passage := tuple(lines[first : last + 1])) in seen:
                removed_indices.update(range(first, last + 1))
            seen.add(passage)
        removed_chunks = sum(
            not removed_indices.isdisjoint(range(first, last + 1))
            for first, last in line_ranges
        )
        deduped_text = text and "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            removed_chunks,
            len(removed_indices),
        )
    return sort_rows(results[row] for row in rows)


@pytest.mark.parametrize("lines", range(2, 30))
def test_chunks_cover_text_and_span_multiple_lines(lines):
    text = generate_paragraphs(Random(lines), lines)
    assert b"\n".join(split_into_chunks(text)) == text.encode()
    assert all(b"\n" in chunk for chunk in split_into_chunks(text))


def test_chunk_boundaries_are_stable_when_lines_are_prepended():
    rng = Random(10)
    passage = generate_paragraphs(rng, 40)
    for shift in range(1, 8):
        assert set(split_into_chunks(passage)[2:-1]) <= set(
            split_into_chunks(f"{generate_paragraphs(rng, shift)}\n{passage}\nend")
        )


@pytest.mark.parametrize("digest_bits", [63, 2])
def test_deduplication_matches_reference_despite_hash_collisions(spark, digest_bits):
    rng = Random(11)
    shared_passages = [
        generate_paragraphs(rng, 12),
        generate_paragraphs(rng, 9).replace("\n", "\r\n\n"),
        "",
        " ",
    ]
    texts = [
        "\n".join(rng.choices([*shared_passages, generate_paragraphs(rng, 3)], k=4))
        for _ in range(150)
    ]
    rows = [*enumerate(texts), (None, texts[0]), (5, texts[5]), *make_edge_case_rows()]
    actual = collect_sorted_rows(
        remove_repeated_chunks(documents(spark, rows), digest_bits), *RESULT_COLUMNS
    )
    assert actual == deduplicate_sequentially(rows)
    assert sum(row[2] for row in actual) > 500


def test_removes_entire_duplicate_passages_regardless_of_length_or_context(spark):
    rng, rows, expected = Random(12), [], []
    for num_lines in (2, 3, 4, 5, 20):
        passage = generate_paragraphs(rng, num_lines)
        for copy_index in range(12):
            before, after = (
                [generate_paragraphs(rng, 1) for _ in range(size)]
                for size in (copy_index % 4, copy_index % 3)
            )
            text = "\n".join([*before, passage, *after])
            expected.append(
                (len(rows), "\n".join(before + after), num_lines)
                if copy_index
                else (len(rows), text, 0)
            )
            rows.append((len(rows), text))
    deduped_df = remove_repeated_chunks(documents(spark, rows))
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "text", "removed_lines") == expected
    )


def test_keeps_first_occurrence_and_single_line_duplicates(spark):
    rows = [
        *((doc_id, "same\nfooter") for doc_id in range(3000)),
        (3000, "same"),
        (3001, "same"),
        (3002, "same\nother"),
    ]
    deduped_df = remove_repeated_chunks(documents(spark, rows))
    assert collect_sorted_rows(deduped_df.where("text <> ''"), "doc_id", "text") == [
        rows[0],
        *rows[-3:],
    ]


def test_collapses_long_run_of_identical_lines(spark):
    text = "\n".join(["opening", *["buy now"] * 1000, "closing"])
    ((_, deduped_text, _, removed_lines),) = collect_sorted_rows(
        remove_repeated_chunks(documents(spark, [(1, text)])), *RESULT_COLUMNS
    )
    assert deduped_text.split("\n") == [
        "opening",
        *["buy now"] * (1000 - removed_lines),
        "closing",
    ]
    assert 970 < removed_lines < 1000


def test_sample_deduplication_matches_reference_and_reuses_text_shuffle(
    spark, sample_dir
):
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = deduplicated_lines(spark, sample_dir)
        actual = collect_sorted_rows(deduped_df)
    assert actual == deduplicate_sequentially(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert any(
        "ReusedExchange" in line and "text" in line
        for line in get_executed_plan(deduped_df).splitlines()
    )
