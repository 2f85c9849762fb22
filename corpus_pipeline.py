"""Convert raw documents into a tokenized training mix in five stages.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return
the ``documents`` schema. Extra input columns are dropped, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ordermart.llm import queries
from ordermart.llm.columns import WORD_PATTERN
from ordermart.llm.line_dedup import remove_repeated_chunks
from ordermart.llm.mixing import plan_mix, replicate_documents, assign_cyclic_weights
from ordermart.llm.quality_rules import apply_quality_rules, fit_ngram_model
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.llm.tables import read_documents
from ordermart.llm.tokenizing import encode_texts
from ordermart.workspace import make_scratch_path, scratch_scope, materialise_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality rules reject, which includes null and empty texts. Repeated rows stay or go together."""
    model = fit_ngram_model(docs, queries.read_trusted_doc_ids(spark, sf_dir))
    return apply_quality_rules(docs, model).where("kept").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines and recompute ``n_chars``. Drop a document only if this removes all its words.

    Null texts, empty texts and duplicate rows pass through.
    """
    cleaned_df = remove_repeated_chunks(docs.select(*DOCUMENT_COLUMNS).drop("n_chars"))
    filtered_df = cleaned_df.where(
        (col("removed_chunks") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with up to three copies each. Documents with no words are dropped."""
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS), queries.MAX_COPIES
    )
    return replicate_documents(plan_df).select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids with a round-trip check. Null text gives null; empty text gives an empty list."""
    encoded_df = encode_texts(docs, queries.load_default_piece_model())
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result to scratch storage and the last to ``output`` if given."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = (
            output
            if output and name == STAGES[-1][0]
            else make_scratch_path(spark, name)
        )
        with scratch_scope():
            docs = materialise_table(stage(spark, docs, sf_dir), path)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args(argv)
    with scratch_scope():
        run(
            SparkSession.builder.appName("corpus-pipeline").getOrCreate(),
            args.data_dir,
            args.output,
        )


if __name__ == "__main__":
    main()
