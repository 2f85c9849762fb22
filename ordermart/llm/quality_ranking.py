"""A quality classifier trained on preferences (Bradley and Terry, "Rank analysis of incomplete block designs", 1952).

A document's strength is a weighted sum of its text features, and the log-odds that one document is preferred to
another equal the difference of their strengths. The weights are therefore fitted by logistic regression on the
feature differences of preference pairs. Preferences only determine a ranking, so the classification threshold is
chosen afterwards, as a quantile of the strengths of the whole corpus.
"""

import string
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    row_number,
    try_mod,
    xxhash64,
)

from ordermart.llm.batches import make_batched_udf
from ordermart.llm.learning import fit_logistic, sample_labels
from ordermart.workspace import create_scratch_table

SENTENCE_MARKS = ".,;:"
EXCLAMATIONS = "!?"
SYMBOLS = "".join(
    sorted(set(string.punctuation) - set(SENTENCE_MARKS + EXCLAMATIONS + "'\"-()"))
)
CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    SENTENCE_MARKS,
    EXCLAMATIONS,
    SYMBOLS,
    "\n",
)
CHARACTER_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in CHARACTER_CLASSES] for byte in range(256)], float
)
DIVERSITY_WINDOW = 50
NUM_FEATURES = 2 * (len(CHARACTER_CLASSES) + 3) + 2

# Strengths are binned so that corpus-wide quantiles can be computed from a histogram of bounded size.
BINS_PER_UNIT = 256
MAX_STRENGTH = 128
QUANTILE_LEVELS = np.linspace(0, 1, 1001)


def text_features(text: bytes) -> np.ndarray:
    """Return character class and repetition ratios, their square roots, and log-scaled text and word lengths."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = max(len(words), 1)
    n_distinct = sum(
        len(set(words[i : i + DIVERSITY_WINDOW]))
        for i in range(0, len(words), DIVERSITY_WINDOW)
    )
    ratios = [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ CHARACTER_CLASS_MATRIX
        / max(len(text), 1),
        sum(map(eq, words, words[1:])) / n_words,
        (len(words) - n_distinct) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    return np.concatenate(
        [ratios, np.sqrt(ratios), np.log1p([len(words), len(text) / n_words])]
    )


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([text_features(text or b"") for text in texts.to_pylist()]).reshape(
        -1, NUM_FEATURES
    )


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model: the feature weights, and the feature vector that has strength 0."""

    weights: np.ndarray
    centre: np.ndarray

    def strength(self, text: Column) -> Column:
        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array(
                ((_feature_matrix(texts) - self.centre) * self.weights).sum(axis=1)
            )

        return make_batched_udf(compute_strengths, "double")(text.cast("binary"))


def preference_pairs(
    labels: DataFrame, max_rows: int = 10_000, pairs_per_doc: int = 4
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from at most ``max_rows`` sampled ``labels`` (``doc_id``, ``label``).

    Each sampled document is paired with ``pairs_per_doc`` documents of the opposite label. Label 1 is the winner.
    """
    by_label = Window.partitionBy("label")
    index_cols = {
        "seat": row_number().over(by_label.orderBy("doc_id")) - 1,
        "rows": count("*").over(by_label),
    }
    sample = create_scratch_table(
        sample_labels(labels, max_rows).withColumns(index_cols)
    )
    n_opposite = sample.count() - col("rows")
    indices = array(
        *(
            try_mod(F.abs(F.hash("doc_id", lit(i)).cast("long")), n_opposite)
            for i in range(pairs_per_doc)
        )
    )
    pair_keys = sample.select(
        col("doc_id").alias("own"), (1 - col("label")).alias("label"), explode(indices)
    )
    pairs = pair_keys.toDF("own", "label", "seat").join(
        broadcast(sample), ["label", "seat"]
    )
    return pairs.selectExpr(
        "IF(label = 1, doc_id, own) AS winner_id",
        "IF(label = 1, own, doc_id) AS loser_id",
    )


def fit_ranker(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = 40_000, ridge: float = 1.0
) -> Ranker:
    """Fit the Bradley-Terry model on at most ``max_pairs`` of ``pairs`` (``winner_id``, ``loser_id``), sampled by hash.

    Duplicate pairs count once per occurrence, and pairs that reference a missing document are ignored. If several
    texts share an id, the one with the lowest hash is used. Without valid pairs, all strengths are 0.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float64()))

    id_cols = ["winner_id", "loser_id"]
    pairs = create_scratch_table(
        pairs.select(*id_cols)
        .dropna()
        .orderBy(xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    ids = broadcast(pairs.select(explode(array(*id_cols)).alias("doc_id")))
    paired_docs = docs.select("doc_id", "text").join(ids, "doc_id", "semi")
    with_features = paired_docs.withColumn(
        "features",
        make_batched_udf(extract_features, "array<double>")(col("text").cast("binary")),
    )
    features_by_id = dict(
        sorted(
            with_features.groupBy("doc_id")
            .agg(min_by("features", xxhash64("text")))
            .collect()
        )
    )
    valid_pairs = [
        pair
        for pair in sorted(pairs.collect())
        if all(doc_id in features_by_id for doc_id in pair)
    ]
    if not valid_pairs:
        return Ranker(np.zeros(NUM_FEATURES), np.zeros(NUM_FEATURES))
    features = np.array(list(features_by_id.values()))
    scale = np.maximum(features.std(axis=0), 0.01)
    differences = (
        np.array(
            [
                np.subtract(features_by_id[winner], features_by_id[loser])
                for winner, loser in valid_pairs
            ]
        )
        / scale
    )
    wins = np.ones(len(valid_pairs))
    return Ranker(
        fit_logistic(differences, wins, wins, np.zeros(NUM_FEATURES), ridge) / scale,
        features.mean(axis=0),
    )


def _strength_bin(strength: Column) -> Column:
    return floor(
        least(greatest(strength, lit(-MAX_STRENGTH)), lit(MAX_STRENGTH)) * BINS_PER_UNIT
    )


def _quantiles(ranked: DataFrame, levels: np.ndarray) -> np.ndarray:
    """For each quantile level, return the bin edge midway between that fraction of the strengths and the rest.

    Tied strengths stay above the edge.
    """
    histogram = sorted(
        ranked.groupBy(_strength_bin(col("strength"))).count().collect()
    ) or [(0, 1)]
    bins, counts = np.array(histogram).T
    midpoints = (bins[:-1] + bins[1:] + 1) // 2
    thresholds = np.concatenate(
        [[bins[0] - BINS_PER_UNIT], midpoints, [bins[-1] + BINS_PER_UNIT]]
    )
    return thresholds[
        np.searchsorted(np.cumsum(counts), np.round(levels * counts.sum()), "right")
    ]


def _best_quantile(ranked: DataFrame, labels: DataFrame) -> int:
    """Return the quantile threshold that misclassifies the fewest labelled documents.

    Levels are searched in steps of 0.001. Among equally good thresholds, the one closest to their midpoint is chosen.
    """
    labelled = ranked.join(
        labels.select("doc_id", "label").where("label IN (0, 1)").distinct(), "doc_id"
    )
    histogram = (
        labelled.groupBy(_strength_bin(col("strength")))
        .agg(F.sum("label"), count("*"))
        .collect()
    )
    bins, positives, totals = np.array(sorted(histogram), int).reshape(-1, 3).T
    thresholds = _quantiles(ranked, QUANTILE_LEVELS)
    if not histogram:
        return thresholds[0]
    errors = np.concatenate([[0], np.cumsum(2 * positives - totals)])[
        np.searchsorted(bins, thresholds)
    ]
    best = thresholds[errors == errors.min()]
    return best[np.abs(best - (best[0] + best[-1]) / 2).argmin()]


def classify_quality(
    docs: DataFrame, ranker: Ranker, reject: float | DataFrame
) -> DataFrame:
    """Classify each row, returning only ``doc_id``, ``strength``, ``score`` and ``predicted``.

    The threshold is a quantile of all strengths. ``reject`` is either the quantile level or labels (``doc_id``,
    ``label``) used to tune it; without usable labels nothing is rejected. ``score`` is the probability of being
    preferred to a document at the threshold, and ``predicted`` is 1 if the score is at least 0.5. Identical texts get
    the same score and prediction, so ties can lower the rejected fraction. A null text is scored as an empty one.
    """
    ranked = create_scratch_table(
        docs.select("doc_id", ranker.strength(col("text")).alias("strength"))
    )
    has_labels = isinstance(reject, DataFrame)
    threshold = (
        _best_quantile(ranked, reject)
        if has_labels
        else _quantiles(ranked, np.array([reject]))[0]
    )
    score = 1 / (1 + exp(int(threshold) / BINS_PER_UNIT - col("strength")))
    return ranked.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})
