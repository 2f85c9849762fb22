"""Quality rules: heuristic counts that detect malformed text, and a likelihood ratio against trusted text.

Two multinomials over hashed unigrams and bigrams are estimated in one pass, one from the trusted documents and one
from the whole raw corpus (after Xie et al., "Data selection for language models via importance resampling", 2023). A
document's score is its log-likelihood ratio per n-gram. Ordinary prose scores about zero, as it is common in both.
Text made of n-grams that the trusted documents lack scores far lower. Scoring uses only native Spark expressions and
does not shuffle the documents.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import punctuation, whitespace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    stack,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordermart.llm.columns import (
    WORD_PATTERN,
    let,
    extract_matches,
    null_to_empty,
    with_struct_fields,
)
from ordermart.llm.tables import with_lookup_column

SYMBOL_PATTERN = "[#*$%&|<>]"
# An n-gram token is either a run of ASCII punctuation or a run of other non-whitespace characters.
TOKEN_PATTERN = f"[^{re.escape(whitespace + punctuation)}]+|[{re.escape(punctuation)}]+"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Log ratios are stored as fixed-point integers, so that a sum does not depend on the order of its terms.
LOG_RATIO_SCALE = 10_000
_PAGE_BITS = 14
_PAGE_BUCKETS = 1 << _PAGE_BITS


def _hash_pairs(hashes: Column, gap: int) -> Column:
    """Hash each element together with the element ``gap`` positions after it."""
    n_pairs = greatest(size(hashes) - gap, lit(0))
    return zip_with(
        F.slice(hashes, 1, n_pairs),
        F.slice(hashes, gap + 1, n_pairs),
        lambda a, b: xxhash64(a, b),
    )


def _unigram_hash(token: Column) -> Column:
    """Hash a token case-insensitively. Bigrams are case-sensitive, so unusual casing is penalised only once."""
    return xxhash64(lower(token))


def _ngram_hashes(text: Column) -> Column:
    def hash_ngrams(tokens: Column) -> Column:
        bigrams = let(
            transform(tokens, lambda token: xxhash64(token)),
            partial(_hash_pairs, gap=1),
        )
        return concat(transform(tokens, _unigram_hash), bigrams)

    return let(extract_matches(text, TOKEN_PATTERN), hash_ngrams)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Return a (``trusted``, ``ngram``) row for each of the ``_ngram_hashes`` of a text.

    Avoids higher-order functions so that Spark can use code generation.
    """
    tokens = texts.select(
        "trusted", extract_matches(col("text"), TOKEN_PATTERN).alias("token")
    )
    next_tokens = F.slice("token", 2, size("token")).alias("next")
    pairs = tokens.select(
        "trusted", inline_outer(arrays_zip("token", next_tokens))
    ).where("token IS NOT NULL")
    bigram = when(
        col("next").isNotNull(), xxhash64(xxhash64("token"), xxhash64("next"))
    )
    ngram = stack(lit(2), _unigram_hash(col("token")), bigram).alias("ngram")
    return pairs.select("trusted", ngram).dropna(subset="ngram")


@dataclass(frozen=True, eq=False)
class NgramModel:
    """The log ratio of each hash bucket's probability in trusted text to its probability in the raw corpus."""

    log_ratios: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the mean log ratio of the text's n-grams in nats, or 0 if it has none."""
        # Store the ratios as fixed-width numbers in an array of binary pages. Spark would box and serialise each
        # element of a numeric array separately, and print a single binary literal in full in every plan description.
        width = max(len(str(agg_fn(self.log_ratios))) for agg_fn in (np.min, np.max))
        pages = np.split(
            self.log_ratios, range(_PAGE_BUCKETS, len(self.log_ratios), _PAGE_BUCKETS)
        )
        lookup = array(
            *(
                lit(b"".join(b"%0*d" % (width, ratio) for ratio in page.tolist()))
                for page in pages
            )
        )

        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            bucket = pmod(ngram, lit(len(self.log_ratios))).cast("int")
            page = lookup[shiftright(bucket, _PAGE_BITS)]
            start = bucket.bitwiseAND(_PAGE_BUCKETS - 1) * width + 1
            return acc + substring(page, start, width).cast("string").cast("long")

        def mean_log_ratio(ngrams: Column) -> Column:
            return aggregate(ngrams, lit(0).cast("long"), add_log_ratio) / greatest(
                size(ngrams), lit(1)
            )

        return let(_ngram_hashes(text), mean_log_ratio) / LOG_RATIO_SCALE


def fit_ngram_model(
    docs: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 20,
    smoothing: float = 2.0,
) -> NgramModel:
    """Fit the model from the n-gram counts of all ``docs`` and of those whose ``doc_id`` is in ``trusted``.

    The raw counts are scaled to the size of the trusted text before ``smoothing`` is added to both. A bucket with
    few observations then has a ratio near one at any corpus size, and without trusted text every ratio is one. Only
    two counters per bucket are shuffled and collected.
    """
    trusted_ids = trusted.select("doc_id", lit(True)).dropna().distinct()
    ngrams = _explode_ngrams(
        with_lookup_column(
            docs.select("doc_id", "text"),
            col("doc_id"),
            trusted_ids,
            "trusted",
            xxhash64("text"),
        )
    )
    counts = (
        ngrams.groupBy(pmod("ngram", lit(num_buckets)))
        .agg(F.count("trusted"), F.count("*"))
        .toArrow()
    )
    buckets, trusted_counts, raw_counts = (
        column.to_numpy() for column in counts.columns
    )
    trusted_fraction = trusted_counts.sum() / max(raw_counts.sum(), 1)
    ratios = (trusted_counts + smoothing) / (raw_counts * trusted_fraction + smoothing)
    log_ratios = np.zeros(num_buckets, np.int32)
    log_ratios[buckets] = np.rint(LOG_RATIO_SCALE * np.log(ratios))
    return NgramModel(log_ratios)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _repeated_window_starts(words: Column, hashes: Column) -> Column:
    """Return the sorted start positions of repeated windows, matched by hash and then verified on their words."""

    def find_duplicates(starts: Column, key_fn: Callable[[Column], Column]) -> Column:
        def find_adjacent_duplicates(ordered: Column) -> Column:
            def is_duplicate(entry: Column, i: Column) -> Column:
                return (entry["key"] == get(ordered, i - 1)["key"]) | (
                    entry["key"] == get(ordered, i + 1)["key"]
                )

            return F.filter(ordered, is_duplicate)["start"]

        keyed = transform(
            starts,
            lambda start: struct(key_fn(start).alias("key"), start.alias("start")),
        )
        return let(sort_array(keyed), find_adjacent_duplicates)

    def get_window_text(start: Column) -> Column:
        # Index each word separately, because a slice would first copy the whole array.
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    candidates = find_duplicates(
        sequence(lit(0), size(hashes) - 1), lambda start: hashes[start]
    )
    return sort_array(find_duplicates(candidates, get_window_text))


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. A hash check rules out most texts; words are compared only in the rest."""

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_repeated(hashes: Column) -> Column:
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(_repeated_window_starts(words, hashes), count_covered_words)
        )

    # Each pass doubles the window size, hashing two, four and then eight words.
    window_hashes = words
    for gap in (1, 2, 4):
        window_hashes = let(window_hashes, partial(_hash_pairs, gap=gap))
    return let(window_hashes, count_repeated)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts described in ``apply_quality_rules``."""

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(extract_matches(text, WORD_PATTERN), build_counts)


def apply_quality_rules(
    docs: DataFrame, model: NgramModel, min_log_ratio: float = -0.3
) -> DataFrame:
    """Evaluate the quality rules on each document's full text and add the following columns.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in eight-word windows that occur more than once, including the first occurrence;
    - ``log_ratio``: the model's score;
    - ``base_failed``: fewer than 20 words, or more than 30% of them in repeated windows;
    - ``kept``: not ``base_failed``, and a score of at least ``min_log_ratio`` (inclusive).

    A null text is treated as empty: all its metrics are 0 and it is not kept. Identical texts get identical results.
    """
    text = null_to_empty("text")
    scored = with_struct_fields(
        with_struct_fields(docs, text_counts(text)),
        struct(model.score(text).alias("log_ratio")),
    )
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return scored.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )
