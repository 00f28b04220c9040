"""Row rules shared by validation, workflow and work-queue operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sale may not be below this share of the asking price.
PRICE_FLOOR_SHARE = 0.9


def below_price_floor(price: Column, expected: Column) -> Column:
    """True when ``price`` is set, non-zero and below 90% of ``expected``.

    Double arithmetic with no tolerance; a NULL asking price counts as 0, so
    exactly 90% passes and signs are never checked.
    """
    floor = F.lit(PRICE_FLOOR_SHARE) * F.coalesce(expected, F.lit(0.0))
    return price.isNotNull() & (price != 0) & (price < floor)


def passes_price_floor(price: Column, expected: Column) -> Column:
    """Negation of ``below_price_floor`` for a price that is known to be set."""
    return F.coalesce(~below_price_floor(price, expected), F.lit(True))


def is_exact(col: Column, value: str) -> Column:
    """NULL-safe exact string equality: case and blanks matter, NULL never matches.

    ``<=>`` is never NULL, so its negation is true for NULL, and it is pushed
    into the Parquet scan like a plain equality.
    """
    return col.eqNullSafe(F.lit(value))


# A name is blank when it holds only white space: space, tab, line breaks,
# vertical tab or form feed (regex \s in both Spark and Python).
BLANK_PATTERN = r"^\s*$"


def is_blank(col: Column) -> Column:
    """True for NULL or for a string of white space only."""
    return col.isNull() | col.rlike(BLANK_PATTERN)
