"""Queries that apply each corpus operator to the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from ordermart.llm.line_dedup import remove_repeated_chunks
from ordermart.llm.mixing import plan_mix, assign_cyclic_weights
from ordermart.llm.piece_model import PieceModel, read_piece_model
from ordermart.llm.pii import (
    CERTAIN_KINDS,
    detect_pii,
    fit_span_classifiers,
    mask_spans,
)
from ordermart.llm.quality_ranking import classify_quality, fit_ranker, preference_pairs
from ordermart.llm.quality_rules import apply_quality_rules, fit_ngram_model
from ordermart.llm.simhash import near_duplicate_groups
from ordermart.llm.tables import read_corpus_table, read_documents
from ordermart.llm.tokenizing import encode_texts
from ordermart.llm.top_k import quantise, top_k_inner_product
from ordermart.llm.toxicity import fit_toxicity_model, score_toxicity
from ordermart.llm.url_filter import Rule, classify_urls

PIECE_MODEL_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
QUERY_ID_STEP = 50
NUM_NEIGHBOURS = 5


def load_default_piece_model(model_dir: str | None = None) -> PieceModel:
    """The SentencePiece model in ``folder``, by default the one that the variable ``TOKENIZER_DIR`` names."""
    return read_piece_model(
        Path(model_dir or os.environ["TOKENIZER_DIR"]) / PIECE_MODEL_FILE
    )


def read_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
    )


def _in_fold(num_folds: int, fold: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", col(label_col).alias("label"))
    )


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to its text."""
    encoded = encode_texts(read_documents(spark, data_dir), load_default_piece_model())
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, likelihood ratio and verdict, trusting the documents labelled as high quality."""
    docs = read_documents(spark, data_dir)
    scored = apply_quality_rules(
        docs, fit_ngram_model(docs, read_trusted_doc_ids(spark, data_dir))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the keywords in its URL."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "strict_hits", "soft_hits"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in every document: counts and a digest of the certain spans, all spans, and the masked text."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    return detect_pii(docs, fit_span_classifiers(docs)).select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        sha2(format_spans(F.filter("spans", lambda span: span["certain"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        mask_spans(col("text"), col("spans")).alias("masked_text"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words a data mix takes from each document, with source weights cycling through 5, 2 and 1."""
    docs = read_documents(spark, data_dir)
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MAX_COPIES)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "inclusion"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a quarter of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(4, 2)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", held_out)
    )
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_chunks(docs).select(
        "doc_id", "text", "removed_chunks", "removed_lines"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, return the five others with the highest inner product after quantisation."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_inner_product(
        vectors.where(col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(3, 1)
    labels = _read_training_labels(spark, data_dir, "quality", held_out)
    classified = classify_quality(
        docs, fit_ranker(docs, preference_pairs(labels)), reject=labels
    )
    return classified.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )
