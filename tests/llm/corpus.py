"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from ordermart.workspace import create_local_dataframe

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()
VOCABULARY = [a + b + c for a in SYLLABLES for b in SYLLABLES for c in ("", "n")]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    key row value found spread _key _salt plan rank size count group words spans kept Score fingerprint component
    first label terms trusted start end digest removals copies target token_ids host verdict lot block shard col pos
""".split()


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def generate_paragraphs(rng: Random, num_lines: int, words_per_line: int = 12) -> str:
    return "\n".join(generate_text(rng, words_per_line) + "." for _ in range(num_lines))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    records = [
        (doc_id, text, None, *(source or ["web"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return create_local_dataframe(spark, records, DOCUMENT_SCHEMA).repartition(3)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null and duplicate IDs, an exact duplicate, and null, empty, blank, Unicode and long texts."""
    rng = Random(1)
    duplicate_text = generate_paragraphs(rng, 4)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\n\r\x0b\x0c "),
        (1004, "Ünï\u00a0cödé 😀 \x00 İ ß\u2028x\r\n\r\nΣ"),
        (1005, generate_paragraphs(rng, 5000)),
        (1006, duplicate_text),
        (1006, duplicate_text),
        (1007, generate_text(rng, 30)),
        (1007, generate_text(rng, 40)),
        (None, generate_text(rng, 50)),
        (-(2**63), "one"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        | {"a.b": expr("map(1, 2)")}
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return any(node in get_executed_plan(df) for node in ("Python", "Pandas", "Arrow"))
