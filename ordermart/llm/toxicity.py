"""Toxicity scoring with a factorization machine over hashed terms (Rendle, "Factorization machines", 2010).

Each term has a weight and a short vector of latent factors. A document's logit is the sum of its term weights plus the
pairwise inner products of their factors. An insult and the name of a group can therefore be toxic together while each
is harmless alone, which a linear model cannot express for more than one such pair. Features are binary (term
presence), so a long text does not dilute a term's contribution.

Spark hashes the texts. The model is fitted on a bounded sample of labelled documents without feature selection, since
a term with no signal on its own may be part of a toxic pair. Documents are then scored without a shuffle.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    concat,
    lower,
    substring,
    transform,
    xxhash64,
)

from ordermart.llm.batches import make_batched_udf, offsets, flatten_lists
from ordermart.llm.columns import let, extract_matches, null_to_empty
from ordermart.llm.learning import sample_labels, sigmoid
from ordermart.workspace import create_scratch_table

TERM_PATTERN = r"[\p{L}\p{N}]+"
# Stems let the inflected forms of a word share parameters.
STEM_LENGTHS = (4, 6)
TRAINING_STEPS = 400
BATCH_ROWS = 1024
WEIGHT_LEARNING_RATE = 1.0
FACTOR_LEARNING_RATE = 0.5
FACTOR_INIT_SCALE = 0.05
# Fraction of terms dropped in training, so an insult that only co-occurs with others still learns its own weight.
DROPOUT = 0.15
# Approximate number of misclassified documents a weight needs for a full-size first update; fewer give a smaller one.
FULL_STEP_ERRORS = 10
# Ramp up the lasso penalty on factors gradually, so interactions can emerge from the random initialisation.
WARM_UP_STEPS = 100
NOISE_PENALTY = 0.5
# Updates to common words are correlated, so cap the per-step change in the average document's factor sum.
MAX_SHIFT = 0.3


def hashed_terms(text: Column | str) -> Column:
    """Return the distinct 32-bit hashes of a text's lower-cased alphanumeric tokens and their stems."""

    def hash_stems(words: Column, length: int) -> Column:
        return transform(words, lambda word: F.hash(substring(word, 1, length)))

    def hash_terms(words: Column) -> Column:
        return concat(
            transform(words, lambda word: F.hash(word)),
            *(hash_stems(words, n) for n in STEM_LENGTHS),
        )

    return array_distinct(
        let(extract_matches(lower(null_to_empty(text)), TERM_PATTERN), hash_terms)
    )


def _sum_by(index: np.ndarray, values: Iterable[np.ndarray], size: int) -> np.ndarray:
    """Sum each row of ``values``, grouped by ``index``."""
    return np.array([np.bincount(index, row, size) for row in values], float)


@dataclass
class FactorizationMachine:
    """A model with a weight and a column of ``factors`` for each hash in ``terms``. Unknown terms are ignored."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def known_terms(self, documents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``terms`` and the document row of each in-vocabulary hash."""
        hashes, rows = flatten_lists(documents)
        term_ids = pd.Index(self.terms).get_indexer(hashes)
        return term_ids[term_ids >= 0], rows[term_ids >= 0]

    def forward(
        self, term_ids: np.ndarray, rows: np.ndarray, num_docs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and factor sum. The square-of-sums identity gives interactions in linear time."""
        interacting = np.flatnonzero(self.factors.any(axis=0)[term_ids])
        factors = self.factors.take(term_ids[interacting], axis=1)
        factor_rows = rows[interacting]
        factor_sums = _sum_by(factor_rows, factors, num_docs)
        interactions = (factor_sums**2).sum(axis=0) - np.bincount(
            factor_rows, (factors**2).sum(axis=0), num_docs
        )
        return (
            self.bias
            + np.bincount(rows, self.weights[term_ids], num_docs)
            + interactions / 2,
            factor_sums,
        )

    def probabilities(self, documents: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(self.forward(*self.known_terms(documents), len(documents))[0]),
            pa.float64(),
        )


def _group_soft_threshold(columns: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each column's L2 norm by its threshold, clamping at zero."""
    return columns * np.maximum(
        1 - thresholds / np.maximum(np.linalg.norm(columns, axis=0), 1e-12), 0
    )


def _run_proximal_adagrad(
    model: FactorizationMachine, documents: pa.Array, labels: np.ndarray, penalty: float
) -> None:
    """Minimise the logistic loss with proximal AdaGrad, using lasso on weights and group lasso on each term's factors.

    The penalty is stronger for terms found in many non-toxic documents, which keeps common words out of the model.
    A text has so many term pairs that some fit any label by chance. Factor gradients are therefore soft-thresholded
    by their noise level: the norm they would have if the per-document gradients were uncorrelated.
    """
    rng = np.random.default_rng(0)
    num_terms = len(model.terms)
    non_toxic_counts = np.zeros(num_terms)
    for start in range(0, len(labels), BATCH_ROWS):
        term_ids, rows = flatten_lists(documents[start : start + BATCH_ROWS])
        non_toxic_counts += np.bincount(term_ids, 1 - labels[start + rows], num_terms)
    lasso = penalty * np.sqrt(1 + non_toxic_counts) / len(labels)
    bias_accum = 1e-8
    factor_accum = np.full(num_terms, 1e-8)
    weight_accum = np.full(
        num_terms, (FULL_STEP_ERRORS / min(len(labels), BATCH_ROWS)) ** 2
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.permutation(len(labels))[:BATCH_ROWS]
        term_ids, rows = flatten_lists(documents.take(batch))
        keep_indices = np.flatnonzero(rng.random(len(term_ids), np.float32) >= DROPOUT)
        term_ids, rows = term_ids[keep_indices].astype(np.intp), rows[keep_indices]
        logits, factor_sums = model.forward(term_ids, rows, len(batch))
        errors = (sigmoid(logits) - labels[batch]) / len(batch)
        bias_accum += errors.sum() ** 2
        model.bias -= WEIGHT_LEARNING_RATE / np.sqrt(bias_accum) * errors.sum()

        # Terms outside the active set are zero and would stay zero after an update.
        weight_grad = np.bincount(term_ids, errors[rows], num_terms)
        weight_accum += weight_grad**2
        active = np.flatnonzero((model.weights != 0) | (np.abs(weight_grad) > lasso))
        step_size = WEIGHT_LEARNING_RATE / np.sqrt(weight_accum[active])
        weights = model.weights[active] - step_size * weight_grad[active]
        model.weights[active] = _group_soft_threshold(
            weights[None], step_size * lasso[active]
        )[0]

        doc_grads, has_factors = factor_sums * errors, factor_sums.any(axis=0)[rows]
        term_ids, rows = term_ids[has_factors], rows[has_factors]
        grads = _sum_by(
            term_ids, (component[rows] for component in doc_grads), num_terms
        )
        sq_norm = np.einsum("ij,ij->j", grads, grads)
        variance = np.bincount(term_ids, (doc_grads**2).sum(0)[rows], num_terms)
        factor_accum += np.maximum(sq_norm, variance)
        active = np.flatnonzero(model.factors.any(axis=0) | (sq_norm > variance))
        step_size = FACTOR_LEARNING_RATE / np.sqrt(factor_accum[active])
        noise = np.sqrt(variance[active])
        factors = model.factors.take(active, axis=1)
        factor_grad = _group_soft_threshold(
            grads.take(active, axis=1) - factors * weight_grad[active], noise
        )
        doc_freqs = np.bincount(term_ids, minlength=num_terms)[active] / len(batch)
        step_size /= max(
            np.linalg.norm((factor_grad * (step_size * doc_freqs)).sum(axis=1))
            / MAX_SHIFT,
            1,
        )
        factors -= step_size * factor_grad
        group_lasso = (
            (lasso[active] + NOISE_PENALTY * noise)
            * np.sqrt(len(factors))
            * min(step / WARM_UP_STEPS, 1)
        )
        model.factors[:, active] = _group_soft_threshold(
            factors, step_size * group_lasso
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    num_factors: int = 4,
    penalty: float = 0.15,
) -> FactorizationMachine:
    """Fit on at most ``max_training_rows`` of the documents in ``labels`` (``doc_id``, and ``label`` 1 if toxic).

    Their term hashes are collected to the driver, and each gets a weight and factors. ``penalty`` is the lasso
    strength: the loss reduction required per unit of a rare term's weight. Invalid labels are handled as in
    ``sample_labels``. If all labels are equal, the model predicts roughly that value; with no labels it predicts 0.5.
    """
    labelled = docs.select("doc_id", "text").join(
        broadcast(sample_labels(labels, max_training_rows)), "doc_id"
    )
    examples = labelled.select(
        xxhash64("doc_id", "text").alias("row"),
        "label",
        hashed_terms("text").alias("terms"),
    )
    examples = create_scratch_table(examples.dropDuplicates(["row"]))
    # A doc_id can match multiple texts, so apply the row limit again after the join.
    sample = examples.join(
        broadcast(examples.select("row").orderBy("row").limit(max_training_rows)), "row"
    )
    train_table = sample.toArrow().sort_by("row")
    documents = train_table["terms"].combine_chunks()
    targets = train_table["label"].to_numpy()
    term_ids, terms = pd.factorize(documents.flatten().to_numpy())
    documents = pa.ListArray.from_arrays(
        offsets(documents.value_lengths().to_numpy()), term_ids.astype(np.int32)
    )
    del train_table, term_ids
    initial_factors = np.random.default_rng(0).normal(
        0, FACTOR_INIT_SCALE, (num_factors, len(terms))
    )
    prior_log_odds = np.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    model = FactorizationMachine(
        terms, prior_log_odds, np.zeros(len(terms)), initial_factors
    )
    if len(targets):
        _run_proximal_adagrad(model, documents, targets, penalty)
    # Terms zeroed by the lasso do not affect scores, so prune them before the model is sent to the executors.
    nonzero = (model.weights != 0) | model.factors.any(axis=0)
    return FactorizationMachine(
        terms[nonzero], model.bias, model.weights[nonzero], model.factors[:, nonzero]
    )


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted``, 1 if ``score >= threshold``.

    The score depends only on the text. Null or empty text scores the same as text with no known terms.
    """
    scored = docs.withColumn(
        "score", make_batched_udf(model.probabilities, "double")(hashed_terms("text"))
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
