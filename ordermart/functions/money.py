"""Column expressions for monetary amounts, which are stored as doubles but represent decimals of up to six places.

Amounts are summed and compared as decimals so that totals do not depend on partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, regexp_replace


def to_decimal(amount: str = "amount") -> Column:
    """Cast ``amount`` to a decimal, returning null for NaN, infinity and magnitudes of 1e32 or more."""
    return expr(f"try_cast({amount} AS DECIMAL(38, 6))")


def round_to_cents(decimal_amount: Column | str) -> Column:
    """Round a decimal to cents (half away from zero) and cast it to double, the mart's storage type."""
    return F.round(decimal_amount, 2).cast("double")


def total(amount: str = "amount") -> Column:
    """Sum amounts exactly and round once to cents. Returns null if there are no amounts."""
    return round_to_cents(F.sum(to_decimal(amount)))


def total_or_zero(amount: str = "amount") -> Column:
    """Sum amounts like ``total``, but return 0 if there are none."""
    return coalesce(total(amount), lit(0.0))


def format_amount(amount: str) -> Column:
    """Format an amount as a plain decimal rounded to cents, dropping one trailing zero: ``150.0``, ``19.95``."""
    return regexp_replace(F.round(to_decimal(amount), 2).cast("string"), "0$", "")
