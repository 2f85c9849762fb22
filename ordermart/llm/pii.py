"""Finding and masking personal data, with a span classifier trained by weak supervision.

Nobody labels a span by hand (Ratner et al., "Data programming", 2016). Regex, gazetteer and context labelers vote on
each candidate. Expectation-maximisation learns from their agreements how reliable each one is, which turns the votes
into soft labels, and those train a logistic classifier over the votes and the shape of the span.

Both steps need only the number of candidates with each combination of kind, votes and shape. Spark counts these over
the whole corpus; there are at most 10 * 144 * 64 of them at any size. The fitted classifier is a Spark expression.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    exp,
    expr,
    flatten,
    format_string,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    sequence,
    size,
    split,
    struct,
    transform,
    upper,
    when,
)

from ordermart.llm.columns import let, null_to_empty, prefix_scan, with_struct_fields
from ordermart.llm.learning import fit_logistic, sigmoid
from ordermart.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind, extract_candidates

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, certain: boolean, confidence: double>>"
CERTAIN_KINDS = tuple(kind.name for kind in PII_KINDS if kind.certain)

# The prior is equivalent to 16 correct votes out of 20. Estimates are clipped to stay above chance and below 1.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 20
RELIABILITY_RANGE = (0.55, 0.99)
EM_STEPS = 500

LENGTH_CLASSES = 8
CHARACTER_CLASSES = ("[0-9]", r"\p{Lu}", r"\p{Ll}")
NUM_SHAPES = LENGTH_CLASSES << len(CHARACTER_CLASSES)


def _shape_id(value: Column) -> Column:
    """Encode a value's log2 length bucket and character classes as an integer below ``NUM_SHAPES``."""
    shape = least(log2(length(value)).cast("int"), lit(LENGTH_CLASSES - 1))
    for character_class in CHARACTER_CLASSES:
        shape = shape * 2 + value.rlike(character_class).cast("int")
    return shape


def _map_candidates(
    text: Column, map_fn: Callable[[PiiKind, Column], Column]
) -> Column:
    """Return an array of ``map_fn(kind, candidate)`` for all candidates in the text, ordered by kind and start."""
    hints = sorted({kind.hint for kind in PII_KINDS})

    def map_kind(kind: PiiKind, hint_matches: Column) -> Column:
        mapped = transform(
            extract_candidates(kind, text), lambda candidate: map_fn(kind, candidate)
        )
        return when(hint_matches[hints.index(kind.hint)], mapped)

    def map_all_kinds(hint_matches: Column) -> Column:
        return flatten(
            array_compact(array(*(map_kind(kind, hint_matches) for kind in PII_KINDS)))
        )

    return let(array(*map(text.rlike, hints)), map_all_kinds)


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    ``votes`` has one column per labeler, and ``counts`` gives the frequency of each row.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(EM_STEPS):
        pii_probs = sigmoid(votes @ _log_odds(reliabilities))
        expected_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        estimate = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        previous = reliabilities
        reliabilities = np.clip(estimate, *RELIABILITY_RANGE)
        if np.abs(reliabilities - previous).max() < 1e-9:
            break
    return reliabilities


@dataclass(frozen=True)
class SpanClassifier:
    """A classifier for one PII kind, holding labeler reliabilities and the bias, vote and shape weights."""

    reliabilities: Mapping[str, float]
    weights: tuple[float, ...]

    def confidence(self, candidate: Column) -> Column:
        bias, *vote_weights = self.weights[:-NUM_SHAPES]
        shape_weights = expr(
            f"array({', '.join(f'{weight!r}D' for weight in self.weights[-NUM_SHAPES:])})"
        )
        logit = sum(
            candidate["votes"][i] * weight for i, weight in enumerate(vote_weights)
        )
        return 1 / (
            1 + exp(-(logit + bias + shape_weights[_shape_id(candidate["value"])]))
        )


def _fit_span_classifier(
    votes: np.ndarray, shapes: np.ndarray, counts: np.ndarray
) -> SpanClassifier:
    """Fit a classifier to the soft labels. With few candidates, regularisation keeps it near the weighted vote."""
    reliabilities = estimate_reliabilities(votes, counts)
    # Candidates with no positive votes are labeled as non-PII.
    soft_labels = sigmoid(votes @ _log_odds(reliabilities)) * (votes > 0).any(axis=1)
    features = np.column_stack([np.ones(len(votes)), votes, np.eye(NUM_SHAPES)[shapes]])
    prior_weights = np.concatenate(
        [[0], _log_odds(reliabilities), np.zeros(NUM_SHAPES)]
    )
    weights = fit_logistic(features, soft_labels, counts, prior_weights, ridge=1.0)
    return SpanClassifier(
        dict(zip(LABELERS, reliabilities.tolist(), strict=True)),
        tuple(weights.tolist()),
    )


def fit_span_classifiers(docs: DataFrame) -> dict[str, SpanClassifier]:
    """Fit one classifier per PII kind from the labeler votes on all candidates in the corpus."""

    def build_features(kind: PiiKind, candidate: Column) -> Column:
        shape = _shape_id(candidate["value"])
        return struct(
            lit(kind.name).alias("kind"),
            candidate["votes"].alias("votes"),
            shape.alias("shape"),
        )

    features_df = docs.select(
        inline(_map_candidates(null_to_empty("text"), build_features))
    )
    feature_counts = sorted(
        features_df.groupBy("kind", "votes", "shape").count().collect()
    )
    classifiers = {}
    for kind in PII_KINDS:
        kind_rows = [row for row in feature_counts if row["kind"] == kind.name]
        votes, shapes, counts = (
            np.array([row[name] for row in kind_rows], int)
            for name in ("votes", "shape", "count")
        )
        classifiers[kind.name] = _fit_span_classifier(
            votes.reshape(-1, len(LABELERS)), shapes, counts
        )
    return classifiers


def detect_pii(
    docs: DataFrame,
    classifiers: Mapping[str, SpanClassifier],
    min_confidence: float = 0.6,
) -> DataFrame:
    """Add ``spans``: the personal data in each whole text, by kind in the order of ``KINDS`` and then by start.

    A span has its ``kind``, its ``start`` and exclusive ``end`` in code points from 0, and the classifier's
    ``confidence``. E-mail and IP addresses, card numbers and international phone numbers that pass their checks are
    ``certain`` and always listed. Other kinds need at least ``min_confidence``. Spans of different kinds may overlap.
    A null or empty text has an empty list.
    """

    def build_span(kind: PiiKind, candidate: Column) -> Column:
        confidence = classifiers[kind.name].confidence(candidate)
        return struct(
            lit(kind.name),
            candidate["start"],
            candidate["end"],
            lit(kind.certain),
            confidence,
        )

    scored_spans = _map_candidates(null_to_empty("text"), build_span).cast(SPANS_TYPE)
    accepted_spans = F.filter(
        scored_spans,
        lambda span: span["certain"] | (span["confidence"] >= min_confidence),
    )
    return with_struct_fields(docs, struct(accepted_spans.alias("spans")))


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, such as ``[EMAIL]``. Overlapping spans are merged; null text stays null."""

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Index the characters directly, as substring or slice would rescan the whole text for every span.
            indices = when(start < end, sequence(start, end - 1))
            return concat_ws("", transform(indices, lambda i: characters[i]))

        def mask_segment(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            mask = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), mask),
            )

        return concat_ws(
            "",
            transform(sorted_spans, mask_segment),
            slice_text(array_max(max_ends), size(characters)),
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        return let(
            max_ends,
            lambda ends: let(
                split(text, ""),
                lambda characters: build_masked_text(sorted_spans, ends, characters),
            ),
        )

    spans_by_start = array_sort(spans, lambda a, b: a["start"] - b["start"])
    return when(size(spans) > 0, let(spans_by_start, mask_sorted_spans)).otherwise(text)
