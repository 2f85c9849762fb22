"""Tests for PII detection against Python's regex engine, and for weak supervision on votes with known ground truth.

All names, addresses, numbers and keys in this module are synthetic.
"""

import re
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from ordermart.llm.pii import (
    estimate_reliabilities,
    detect_pii,
    fit_span_classifiers,
    mask_spans,
)
from ordermart.llm.queries import personal_data_spans
from ordermart.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    uses_python_workers,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn_check(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn_check(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_rule_based_spans(text):
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found_in(spark, rows):
    docs = documents(spark, rows)
    return detect_pii(docs, fit_span_classifiers(docs))


def test_rule_based_spans_match_python_regex(spark):
    rng = Random(5)
    fragments = [
        *"@@..__+- 😀é\n7",
        "a@b.c",
        "x",
        "10.0.0.0255",
        "1.2.256.4",
        "4111 1111-11111111",
        "+1 (202) 555-0143",
    ]
    rows = [
        *enumerate("".join(rng.choices(fragments, k=25)) for _ in range(400)),
        *make_edge_case_rows(),
    ]
    pii_df = found_in(spark, rows)
    actual = [
        (row.doc_id, [tuple(span[:3]) for span in row.spans if span.certain])
        for row in pii_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_rule_based_spans(text)) for doc_id, text in rows
    )
    assert {pii_type for _, spans in actual for pii_type, *_ in spans} == set(
        REFERENCE_RULES
    )
    assert not uses_python_workers(pii_df)


def test_masks_spans_detected_by_weak_supervision(spark):
    key = "3f9a1c07be52d8846ac0f1e97b35d2a4"
    masking_cases = {
        f'😀 token = "{key}" ends': '😀 token = "[SECRET]" ends',
        "Dear Maria Lopez, call me at (202) 555-0143.": "Dear [NAME], call me at [TEL].",
        "SSN 219-09-9999 lives at 12 Maple Street": "SSN [SSN] lives at [STREET]",
        "card 4929 1846 2957 1031": "card [ACCOUNT]",
        "a@10.0.0.1x+44 20 7946 0958": "[EMAIL][PHONE]",
    }
    non_pii_texts = [
        f"commit {key}",
        "the Apache License",
        "order 8302957184620",
        "Anna Anna",
        "Blue Monday",
        "",
        None,
    ]
    pii_df = found_in(spark, enumerate([*masking_cases, *non_pii_texts]))
    masked_rows = collect_sorted_rows(
        pii_df.select("doc_id", mask_spans(col("text"), col("spans")))
    )
    assert [text for _, text in masked_rows] == [
        *masking_cases.values(),
        *non_pii_texts,
    ]


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000,
        "é a@b.c " * 20_000,
    ]
    masked_df = found_in(spark, enumerate(texts)).withColumn(
        "masked", mask_spans(col("text"), col("spans"))
    )
    expected = [*texts[:3], "[EMAIL].", "é [EMAIL] " * 20_000]
    assert [
        masked for _, masked in collect_sorted_rows(masked_df, "doc_id", "masked")
    ] == expected


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(6)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(
        rng.random((20_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((20_000, 4)) < 0.7)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert estimate_reliabilities(patterns, counts) == pytest.approx(
        reliabilities, abs=0.03
    )


def test_sample_span_digests_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        spans = find_rule_based_spans(text)
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == pii_type for span in spans) for pii_type in REFERENCE_RULES
        )
        expected.append(
            (
                (doc_id, *counts, sha256(serialised_spans.encode()).hexdigest()),
                serialised_spans,
                bool(extract_digits(text)),
            )
        )
    actual = collect_sorted_rows(personal_data_spans(spark, sample_dir))
    for row, (summary, serialised_spans, has_digits) in zip(
        actual, expected, strict=True
    ):
        assert row[:6] == summary
        assert row[6].startswith(serialised_spans) and (has_digits or not row[6])
