"""Tests for the quality counts and n-gram likelihood ratio against Python reference implementations."""

import re
from collections import Counter
from itertools import pairwise
from math import log
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ordermart.llm.quality_rules import (
    LOG_RATIO_SCALE,
    SYMBOL_PATTERN,
    NgramModel,
    apply_quality_rules,
    fit_ngram_model,
)
from ordermart.llm.queries import quality_verdicts
from ordermart.llm.tables import read_corpus_table
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_paragraphs,
    get_executed_plan,
    generate_text,
    collect_sorted_rows,
    uses_python_workers,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(doc_id, text):
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force(spark):
    rng = Random(2)
    noisy_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\n"], [9, 5, 2, 1, 1], k=size))
        for size in range(120)
    ]
    repeated_ngram = generate_text(rng, 8)
    boundary_texts = [
        f"{repeated_ngram} x {repeated_ngram} x {generate_text(rng, padding)}"
        for padding in (41, 42)
    ]
    rows = [
        *enumerate(
            [
                *noisy_texts,
                *boundary_texts,
                "a " * 8,
                "a " * 9,
                " x".join(map(chr, range(0x3001))),
            ]
        ),
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    scored_df = apply_quality_rules(docs, fit_ngram_model(docs, docs.limit(0)))
    assert collect_sorted_rows(scored_df, *COUNT_COLUMNS) == sort_rows(
        counted(*row) for row in rows
    )
    assert scored_df.where("kept = base_failed OR log_ratio <> 0").isEmpty()
    assert not uses_python_workers(scored_df)
    assert get_executed_plan(scored_df.where("kept")).count(SYMBOL_PATTERN) == 1


def test_score_is_mean_ngram_log_ratio(spark):
    texts = ["a b a b, c", "a b!! d!!", "c a", None]
    tokens_by_doc = [re.findall(r"\w+|[,!]+", text or "") for text in texts]
    ngrams_by_doc = [[*tokens, *pairwise(tokens)] for tokens in tokens_by_doc]
    trusted_counts = Counter(ngrams_by_doc[0])
    raw_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    log_ratios = {
        ngram: log(
            (trusted_counts[ngram] + 2)
            / (raw_counts[ngram] * trusted_counts.total() / raw_counts.total() + 2)
        )
        for ngram in raw_counts
    }
    docs = documents(spark, enumerate(texts))
    model = fit_ngram_model(
        docs, documents(spark, [(0, ""), (0, ""), (None, ""), (99, "")])
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            apply_quality_rules(docs, model), "doc_id", "log_ratio"
        )
    ]
    assert scores == pytest.approx(
        [
            sum(map(log_ratios.get, ngrams)) / max(len(ngrams), 1)
            for ngrams in ngrams_by_doc
        ],
        abs=1e-4,
    )


def test_only_bigrams_are_case_sensitive(spark):
    docs = documents(spark, enumerate(["dé ka", "DÉ Ka", "dé", "DÉ"]))
    scored_df = apply_quality_rules(
        docs, fit_ngram_model(docs, docs.where("doc_id = 0"))
    )
    bigram_score, cased_bigram_score, unigram_score, cased_unigram_score = (
        score for _, score in collect_sorted_rows(scored_df, "doc_id", "log_ratio")
    )
    assert cased_unigram_score == unigram_score and cased_bigram_score < bigram_score


def test_model_does_not_bloat_query_plan(spark):
    docs = documents(spark, enumerate(["a b", "b c"]))
    scored_df = apply_quality_rules(
        docs, fit_ngram_model(docs, docs.where("doc_id = 0"))
    )
    assert len(get_executed_plan(scored_df.where("kept"))) < 100_000


@pytest.mark.parametrize("buckets", [7, 40_000, 1 << 20])
def test_word_score_is_log_ratio_of_its_hash_bucket(spark, buckets):
    model = NgramModel(np.arange(buckets) - buckets // 2)
    words_df = spark.range(50_000).selectExpr("string(id) AS word")
    actual_bucket = F.round(model.score(col("word")) * LOG_RATIO_SCALE) + buckets // 2
    error = actual_bucket - pmod(xxhash64("word"), lit(buckets))
    assert collect_sorted_rows(words_df.select(error.alias("error")).distinct()) == [
        (0,)
    ]


def test_log_ratio_rejects_junk_of_any_length_and_keeps_untrusted_prose(spark):
    rng = Random(3)
    clean_texts = [generate_paragraphs(rng, rng.randint(3, 30)) for _ in range(100)]
    # Deliberately corrupted text.
    junk_texts = [
        generate_text(rng, size).replace(" ", separator)
        for separator in ("!! ", " | ", "%%% ")
        for size in (30, 300)
    ]
    docs = documents(spark, enumerate(clean_texts + junk_texts))
    scored_df = apply_quality_rules(
        docs, fit_ngram_model(docs, docs.where("doc_id < 40"))
    )
    assert collect_sorted_rows(
        scored_df.where("NOT kept"), "doc_id", "base_failed"
    ) == [(doc_id, False) for doc_id in range(100, 106)]


def test_rejects_junk_with_rare_ngrams_in_large_vocabulary(spark):
    rng = Random(4)
    clean_texts = [generate_text(rng, 1000) for _ in range(300)]
    # Synthetic junk: each n-gram occurs twice, and never in trusted text.
    junk_texts = [
        " ".join(f"junk{doc_index}x{word_index}" for word_index in range(40))
        for doc_index in range(10)
    ] * 2
    docs = documents(spark, enumerate(clean_texts + junk_texts))
    scored_df = apply_quality_rules(
        docs, fit_ngram_model(docs, docs.where("doc_id < 250"))
    )
    assert collect_sorted_rows(
        scored_df.where("NOT kept"), "doc_id", "base_failed"
    ) == [(doc_id, False) for doc_id in range(300, 320)]


def test_sample_verdicts_agree_with_quality_labels(spark, sample_dir):
    verdicts_df = quality_verdicts(spark, sample_dir)
    sample_rows = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(verdicts_df, *COUNT_COLUMNS) == [
        counted(*row) for row in sample_rows
    ]
    labelled_df = verdicts_df.where("NOT base_failed").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.98
