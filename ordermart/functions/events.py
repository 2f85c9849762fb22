"""Column expressions for order events."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, expr, lit, when

from ordermart.functions.money import to_decimal


def feed(source_file: str = "source_file") -> Column:
    """Extract the feed name: the source file name up to the first underscore."""
    return expr(f"substring_index({source_file}, '_', 1)")


def folded_status(status: str = "status") -> Column:
    """Normalise a status by trimming spaces and lowercasing ASCII letters. Other characters are unchanged."""
    return expr(f"translate(trim({status}), '{ascii_uppercase}', '{ascii_lowercase}')")


def amounts_equal(left: str, right: str) -> Column:
    """Check whether two doubles represent the same decimal amount."""
    return expr(f"{left} = {right}") | coalesce(
        to_decimal(left) == to_decimal(right), lit(False)
    )


def payloads_equal(left: str, right: str | None = None) -> Column:
    """Check whether struct ``left`` matches struct ``right`` (default: current row) on customer, status and amount."""
    prefix = f"{right}." if right else ""
    fields_match = expr(
        f"{left}.customer_id = {prefix}customer_id AND {left}.status = {prefix}status"
    )
    return fields_match & amounts_equal(f"{left}.amount", f"{prefix}amount")


def event_id_bloom_mask(hash_indices: Iterable[int]) -> Column:
    """Build a 64-bit Bloom filter mask for ``event_id``, setting one bit for each of the ``hash_indices`` (0 to 9)."""
    return expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64(event_id, 1), {6 * n}) & 63))"
            for n in hash_indices
        )
    )


def has_bits(bitset: str, mask: Column) -> Column:
    return col(bitset).bitwiseAND(mask) == mask


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions, comma-separated in input order, or an empty string if none is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
