"""Tests for the pipeline stages, and for every operator on edge-case rows, conflicting column names and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

import corpus_pipeline
from ordermart.llm import queries, tables
from ordermart.llm.line_dedup import remove_repeated_chunks
from ordermart.llm.mixing import plan_mix, assign_cyclic_weights
from ordermart.llm.pii import detect_pii, fit_span_classifiers
from ordermart.llm.quality_ranking import classify_quality, fit_ranker, preference_pairs
from ordermart.llm.quality_rules import apply_quality_rules, fit_ngram_model
from ordermart.llm.simhash import drop_near_duplicates, near_duplicate_groups
from ordermart.llm.tokenizing import decode_ids, encode_texts
from ordermart.llm.toxicity import fit_toxicity_model, score_toxicity
from ordermart.llm.url_filter import classify_urls
from ordermart.sources.tables import table_path
from ordermart.workspace import create_local_dataframe, create_scratch_table
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    make_edge_case_rows,
    generate_paragraphs,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("tokenizer_dir")


def add_labels(docs):
    return docs.withColumn("label", pmod("doc_id", lit(2)))


def ranked(docs):
    return classify_quality(
        docs, fit_ranker(docs, preference_pairs(add_labels(docs))), add_labels(docs)
    )


OPERATORS = {
    "tokens": lambda docs: encode_texts(docs, queries.load_default_piece_model()),
    "quality rules": lambda docs: apply_quality_rules(
        docs, fit_ngram_model(docs, docs.where("doc_id = 1006"))
    ),
    "urls": lambda docs: classify_urls(
        docs.withColumn("url", col("text")), queries.URL_RULES
    ),
    "personal data": lambda docs: detect_pii(docs, fit_span_classifiers(docs)),
    "mix": lambda docs: plan_mix(docs, assign_cyclic_weights(docs, [1, 2])),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, add_labels(docs))
    ),
    "groups": near_duplicate_groups,
    "one of each group": drop_near_duplicates,
    "lines": remove_repeated_chunks,
    "ranking": ranked,
}
QUERIES = [
    queries.sentencepiece_tokens,
    queries.quality_verdicts,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.source_mix,
    queries.toxicity_scores,
    queries.simhash_groups,
    queries.deduplicated_lines,
    queries.nearest_vectors,
    queries.quality_scores,
    corpus_pipeline.run,
]


def write_corpus(spark, corpus_dir, rows, trusted=()) -> str:
    corpus_tables = {
        "documents": documents(spark, rows),
        "labels": create_local_dataframe(
            spark,
            [(doc_id, 1, 0) for doc_id in trusted],
            "doc_id bigint, quality int, toxic int",
        ),
        "pages": create_local_dataframe(spark, [], "page_id bigint, url string"),
        "embeddings": create_local_dataframe(
            spark, [], "vec_id bigint, embedding array<float>"
        ),
    }
    for name, df in corpus_tables.items():
        df.write.parquet(table_path(corpus_dir, name))
    return str(corpus_dir)


def printable(result):
    return (
        result.withColumn("text", F.hex("text")) if "text" in result.columns else result
    )


def run_concurrently(func, cases) -> list:
    """Apply ``func`` to each case in a thread pool, since a single case leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=5) as pool:
        return list(pool.map(func, cases))


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_conflicting_columns(spark, name):
    # Document 1 is deliberately corrupted with invalid UTF-8 bytes.
    corrupted_text = expr("IF(doc_id = 1, string(X'61FF0A62C3'), text)")
    docs = documents(
        spark, [*make_edge_case_rows(), (1, "no source", None)]
    ).withColumn("text", corrupted_text)
    baseline_df, conflicting_df = map(
        printable,
        run_concurrently(OPERATORS[name], [docs, with_conflicting_columns(docs)]),
    )
    assert len({column.lower() for column in conflicting_df.columns}) == len(
        conflicting_df.columns
    )
    passthrough_columns = [
        column
        for column in CONFLICTING_COLUMN_NAMES
        if column in conflicting_df.columns
        and column.lower() not in baseline_df.columns
    ]
    expected = [
        (*row, *["extra"] * len(passthrough_columns))
        for row in collect_sorted_rows(baseline_df)
    ]
    assert (
        collect_sorted_rows(conflicting_df, *baseline_df.columns, *passthrough_columns)
        == expected
    )
    assert len(expected) == docs.count() - (3 if name == "one of each group" else 0)


def test_queries_return_no_rows_for_empty_tables(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, [])
    assert run_concurrently(
        lambda query: query(spark, corpus_dir).collect(), QUERIES
    ) == [[]] * len(QUERIES)


@pytest.mark.parametrize("max_bytes", [0, 1000])
def test_lookup_results_match_with_and_without_broadcast(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", max_bytes)
    df = with_conflicting_columns(spark.range(6000)).withColumn(
        "kind", expr("IF(id < 3000, NULL, id % 3)")
    )
    lookup_df = create_local_dataframe(
        spark, [(None, "none"), (1, "one")], "kind bigint, name string"
    )
    joined_df = tables.with_lookup_column(df, col("kind"), lookup_df, "name", col("id"))
    assert collect_sorted_rows(joined_df.groupBy("name").count()) == [
        ("none", 3000),
        ("one", 1000),
        (None, 2000),
    ]
    assert joined_df.columns == [*df.columns, "name"]


def test_operator_results_are_unchanged_when_broadcast_is_disabled(spark, monkeypatch):
    docs = documents(spark, [*make_edge_case_rows(), (1, "no source", None)])

    def run_operator(name: str) -> list[tuple]:
        return collect_sorted_rows(OPERATORS[name](docs))

    operator_names = ["quality rules", "mix", "one of each group"]
    expected = run_concurrently(run_operator, operator_names)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    assert run_concurrently(run_operator, operator_names) == expected


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = Random(18)
    clean_rows = [
        (doc_id, generate_paragraphs(rng, 6), "ab"[doc_id % 2]) for doc_id in range(40)
    ]
    passage = generate_paragraphs(rng, 15)
    single_line = generate_text(rng, 300)
    injected_rows = [
        # Deliberately corrupted text.
        (50, generate_text(rng, 200).replace(" ", "$$$ "), "a"),
        (51, clean_rows[0][1], "a"),
        (52, f"{generate_paragraphs(rng, 9)}\n{passage}", "a"),
        (53, f"{passage}\n{generate_paragraphs(rng, 9)}", "b"),
        (54, single_line, "a"),
        (55, single_line.replace("a", "A"), None),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *injected_rows, *make_edge_case_rows()],
        trusted=[*range(20), 1005],
    )
    docs = tables.read_documents(spark, corpus_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = create_scratch_table(
            stage(spark, with_conflicting_columns(docs), corpus_dir)
        )
        stage_outputs.append(docs)
    assert all(df.dtypes == documents(spark, []).dtypes for df in stage_outputs[:-1])
    quality_filtered, line_deduped, doc_deduped, mixed, _ = (
        Counter(row[0] for row in collect_sorted_rows(df, "doc_id"))
        for df in stage_outputs
    )
    assert quality_filtered == Counter(
        [*range(40), *range(51, 56), 1005, 1006, 1006, 1007, 1007, None]
    )
    assert quality_filtered - line_deduped == Counter([51])
    assert collect_sorted_rows(
        stage_outputs[1].where(col("text").contains(passage)), "doc_id"
    ) == [(52,)]
    assert stage_outputs[1].where("n_chars <> length(text)").isEmpty()
    assert line_deduped - doc_deduped == Counter([55, 1006])
    assert mixed.keys() <= doc_deduped.keys() and max(mixed.values()) == 3
    corpus_pipeline.main([corpus_dir, f"{corpus_dir}/tokens"])
    decoded_df = decode_ids(
        spark.read.parquet(f"{corpus_dir}/tokens"), queries.load_default_piece_model()
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == collect_sorted_rows(
        stage_outputs[3], "doc_id", "text"
    )
