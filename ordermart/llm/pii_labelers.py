"""The kinds of personal data, where each might stand in a text, and the labelers that vote on those candidates.

A labeler is a cheap and fallible rule. It votes 1 (personal), -1 (not personal) or 0 (no opinion).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    forall,
    isnotnull,
    left,
    length,
    lit,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from ordermart.llm.columns import let, extract_matches, prefix_scan

CONTEXT_CHARS = 40
NEVER_MATCH_PATTERN = "(?!)"

# Gazetteers: common English, French, German and Spanish given names, words found in the names of non-person
# entities, and street suffixes.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara bob carlos carmen catherine charles claire daniel david elizabeth emily emma
    francisco françois hans isabel jacques james jane javier jean jennifer john jorge josé joseph juan julia jürgen
    klaus laura linda lucía luis manuel maria marie mary michael michel monika nathalie nicolas patricia paul peter
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
"""
NON_PII_WORDS = """
    airport avenue bank church college company foundation general hospital hotel inc institute license ltd museum
    national public road school software street university version
"""
STREET_WORDS = "avenue ave boulevard blvd court drive lane place road rd street st way"
# Context words that precede a non-personal identifier.
NON_PII_CUES = "build checksum commit doi hash invoice isbn md5 order release serial sha sha1 sha256 sku version"
# Placeholder values: a repeated character, sequential digits or a repeated word.
PLACEHOLDER_PATTERN = (
    r"(?i)([0-9a-z])\1{6}|^(?:0?1234567|123-45-6789)|^(\p{L}++) \2\b|changeme"
)


def _any_word_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _cue_pattern(words: str) -> str:
    """Build a regex matching context that ends in one of the words, optionally followed by filler like "number is"."""
    return rf"{_any_word_pattern(words)}(?:\W++(?:address|at|is|me|no|number|on|to|us))*+\W*+\z"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def luhn_term(character: Column, index: Column) -> Column:
        weighted = (F.ascii(character) - ord("0")) * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        checksum = aggregate(
            transform(extract_matches(reverse(digits), "."), luhn_term),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), is_valid_number)


@dataclass(frozen=True)
class PiiKind:
    """A kind of personal data. Its candidates are the matches of ``pattern`` that pass ``check``.

    Every match holds a match of ``hint``, which is quicker to look for. Candidates of a ``certain`` kind are personal
    data whatever the votes say. ``form``, ``listed`` and ``unlisted`` are the patterns of its labelers, and ``cues``
    the words that announce it.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    check: Callable[[Column], Column] = isnotnull
    certain: bool = False
    form: str | None = None
    listed: str = NEVER_MATCH_PATTERN
    unlisted: str = NEVER_MATCH_PATTERN


# Lookbehinds and possessive quantifiers keep matching time linear and stack depth constant on very long runs of one
# character class.
PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="contact email mail mailto write",
        certain=True,
        form=r"\.[A-Za-z]{2,}\z",
        listed=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)\z",
        unlisted=r"(?i)^(?:admin|info|no-?reply|sales|support)@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        cues="client host ip server",
        check=lambda value: forall(
            split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
        certain=True,
        form=r"^(?:(?:0|[1-9][0-9]*+)(?:\.|\z)){4}",
        unlisted=r"^(?:0|10|127|192\.168|255)\.",
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        cues="card carte credit karte mastercard tarjeta visa",
        check=_is_card,
        certain=True,
        form=r"^[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
        listed="^(?:2[2-7]|35|4|5[1-5]|6)",
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        check=lambda value: length(_extract_digits(value)).between(8, 15),
        certain=True,
        form=r"^\+[1-9](?:[ .-]?\(?[0-9]\)?)++\z",
        listed=r"^\+(?:1|33|34|44|49)",
    ),
    PiiKind(
        "account",
        r"(?<![0-9+])[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        cues="account card carte compte cuenta iban karte konto tarjeta",
        check=lambda value: length(_extract_digits(value)).between(13, 19)
        & ~_is_card(value),
        form=r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})\z",
        listed="^(?:2[2-7]|3[457]|4|5[1-5]|6)",
    ),
    PiiKind(
        "tel",
        r"(?=[0-9(])(?<![0-9+][ .(-]{0,2})(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        form=r"^\(?[2-9][0-9]{2}\W+[2-9]",
        unlisted=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="[0-9]",
        cues="security ssn taxpayer",
        form=r"^(?!000|666|9)...-(?!00)..-(?!0000)",
    ),
    PiiKind(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        hint="[0-9]",
        cues="apikey bearer key passwd password secret token",
        check=lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
        form=r"^(?:[^0-9]*+[0-9]++){3}",
        listed="^(?:AKIA|AIza|ghp_|glpat-|sk[-_]|xox[bp]-)",
    ),
    PiiKind(
        "street",
        r"(?<![0-9.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}",
        hint="[0-9]",
        cues="address deliver live lives located resides ship",
        listed=rf"{_any_word_pattern(STREET_WORDS)}\z",
    ),
    PiiKind(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++(?<!Dear|Herr|Frau|Mr|Mrs|Ms|Dr)(?: \p{Lu}\p{Ll}++){1,2}",
        hint=r" \p{Lu}",
        cues="author dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
        listed=_any_word_pattern(GIVEN_NAMES),
        unlisted=_any_word_pattern(NON_PII_WORDS),
    ),
)

LABELERS = ("form", "placeholder", "gazetteer", "cue", "impersonal_cue", "embedded")


def votes(kind: PiiKind, value: Column, before: Column, after: Column) -> Column:
    """Return a candidate's votes in ``LABELERS`` order: two regex, one gazetteer and three context votes."""
    votes_by_labeler = {
        "form": when(value.rlike(kind.form), 1).otherwise(-1) if kind.form else lit(0),
        "placeholder": -value.rlike(PLACEHOLDER_PATTERN).cast("int"),
        "gazetteer": when(value.rlike(kind.unlisted), -1)
        .when(value.rlike(kind.listed), 1)
        .otherwise(0),
        "cue": before.rlike(_cue_pattern(kind.cues)).cast("int"),
        "impersonal_cue": -before.rlike(_cue_pattern(NON_PII_CUES)).cast("int"),
        "embedded": -(
            before.rlike(r"(?:[\p{L}/]|[0-9][.,])\z")
            | after.rlike(r"^(?:[\p{L}/]|[.,][0-9])")
        ).cast("int"),
    }
    return array(*(votes_by_labeler[labeler] for labeler in LABELERS))


def extract_candidates(kind: PiiKind, text: Column) -> Column:
    """Return an array of the candidates in the text, or null if the pattern has no matches.

    Each candidate has a ``value``, ``start`` and ``end`` code point offsets, and ``votes``. Spark's regex functions do
    not return the positions of all matches, so offsets are computed as a cumulative sum of match and gap lengths.
    """

    def build_candidates(matches: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, index: Column) -> Column:
            value = matches[index]
            after = left(gaps[index + 1], lit(2))
            vote_array = let(
                right(gaps[index], lit(CONTEXT_CHARS)),
                lambda before: votes(kind, value, before, after),
            )
            start = end - length(value)
            return struct(
                value.alias("value"),
                start.alias("start"),
                end.alias("end"),
                vote_array.alias("votes"),
            )

        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        candidates = transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), build_candidate
        )
        return F.filter(candidates, lambda candidate: kind.check(candidate["value"]))

    def build_if_matched(matches: Column) -> Column:
        return when(
            size(matches) > 0,
            let(
                split(text, kind.pattern), lambda gaps: build_candidates(matches, gaps)
            ),
        )

    return let(extract_matches(text, kind.pattern), build_if_matched)
