"""URL filtering by explicit host and path rules, falling back to a weighted vocabulary when no rule matches.

An Aho-Corasick automaton finds all vocabulary terms in a single pass over each URL, regardless of vocabulary size.
No shuffle is required.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from typing import Literal
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_extract,
    struct,
    translate,
    when,
)

from ordermart.llm.batches import make_batched_udf
from ordermart.llm.columns import null_to_empty, with_struct_fields

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
HITS_TYPE = "struct<strict_hits: bigint, soft_hits: bigint, term_weight: bigint, terms: array<string>>"

# Keywords for adult, gambling, drug, piracy and spam sites. Strict terms block alone, soft terms only in combination.
STRICT_TERMS = (
    "camgirl casino casinos cialis hentai keygen porn porno sportsbook viagra warez xxx"
)
SOFT_TERMS = """
    ads adult bet bets betting bonus cheap click crack dating escort free gambling jackpot loan loans lottery nude
    payday pharmacy pills poker prize replica sex slots spam torrent track tracker webcam win
"""


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Vocabulary:
    """Weighted blocklist terms. Soft terms weigh 1; strict terms weigh ``blocking_weight``, the blocking threshold."""

    strict: Sequence[str] = tuple(STRICT_TERMS.split())
    soft: Sequence[str] = tuple(SOFT_TERMS.split())
    blocking_weight: int = 2

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for is_strict, terms in ((False, self.soft), (True, self.strict)):
            for term in map(str.casefold, terms):
                automaton.add_word(term, (term, is_strict))
        automaton.make_automaton()
        return automaton


def _find_terms(url: str, automaton: ahocorasick.Automaton) -> dict[str, bool]:
    """Find the terms in the URL with no letter on either side, and map each to whether it is strict."""
    normalised = f" {unquote(url).casefold()} "
    matches = automaton.iter(normalised) if len(automaton) else ()
    return {
        term: is_strict
        for end, (term, is_strict) in matches
        if not normalised[end - len(term)].isalpha()
        and not normalised[end + 1 : end + 2].isalpha()
    }


def _count_hits(
    urls: pa.Array, automaton: ahocorasick.Automaton, strict_weight: int
) -> pa.Array:
    matches = [_find_terms(url, automaton) for url in urls.to_pylist()]
    strict_hits = [sum(terms.values()) for terms in matches]
    soft_hits = [
        len(terms) - n_strict
        for terms, n_strict in zip(matches, strict_hits, strict=True)
    ]
    weights = [
        strict_weight * n_strict + n_soft
        for n_strict, n_soft in zip(strict_hits, soft_hits, strict=True)
    ]
    columns = [
        pa.array(counts, pa.int64()) for counts in (strict_hits, soft_hits, weights)
    ]
    terms = pa.array(map(sorted, matches), pa.list_(pa.string()))
    return pa.StructArray.from_arrays(
        [*columns, terms], ["strict_hits", "soft_hits", "term_weight", "terms"]
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's name and verdict as a struct. Ties prefer the longer host, then block."""
    ordered = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in ordered
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Classify each row's ``url`` and add the following columns.

    - ``host``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased;
    - ``path``: the text after the host up to ``?`` or ``#``;
    - ``strict_hits``, ``soft_hits``, ``term_weight`` and ``terms``: the distinct terms in the whole URL, ignoring
      case and percent-encoding. A term inside a longer word, like the last three letters of "essex", does not match;
    - ``rule``: host and path of the longest matching rule, or null;
    - ``verdict``: that rule's verdict. If no rule matches, ``block`` for one strict term or several distinct soft
      terms, otherwise ``allow``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Null URLs are allowed.
    """
    vocabulary = vocabulary or Vocabulary()
    url = make_valid_utf8(null_to_empty("url"))
    count_hits = partial(
        _count_hits,
        automaton=vocabulary.automaton(),
        strict_weight=vocabulary.blocking_weight,
    )
    url_parts = {
        "host": translate(
            regexp_extract(url, HOST_AND_PATH_PATTERN, 1),
            ascii_uppercase,
            ascii_lowercase,
        ),
        "path": regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
    }
    hits_df = with_struct_fields(
        pages.withColumns(url_parts), make_batched_udf(count_hits, HITS_TYPE)(url)
    )
    rule = _match_longest_rule(col("host"), col("path"), rules)
    term_verdict = when(
        col("term_weight") >= vocabulary.blocking_weight, "block"
    ).otherwise("allow")
    return hits_df.withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], term_verdict)}
    )
