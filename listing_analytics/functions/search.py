"""AND-ed lists of simple comparisons, as used by list views and counters.

A condition is ``(column, operator, value)`` with operator one of ``=``,
``!=``, ``<``, ``>``, ``>=`` (``<=`` is accepted too). ``UNSET`` as value tests
for NULL: ``= UNSET`` matches NULL, ``!= UNSET`` matches non-NULL. Other
comparisons never match a NULL value, except that ``!= value`` matches NULL
as well. The conditions become one Catalyst predicate, so comparisons against
literals reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

UNSET = None
OPERATORS = ("=", "!=", "<", ">", ">=", "<=")


def condition(column: str, op: str, value) -> Column:
    c = F.col(column)
    if op not in OPERATORS:
        raise ValueError(f"unsupported operator {op!r}")
    if value is UNSET:
        if op == "=":
            return c.isNull()
        if op == "!=":
            return c.isNotNull()
        raise ValueError(f"operator {op!r} cannot compare with unset")
    v = value if isinstance(value, Column) else F.lit(value)
    if op == "=":
        return c == v
    if op == "!=":
        return c.isNull() | (c != v)
    # A NULL comparison drops the row in a filter and is not counted by count_if.
    return {"<": c < v, ">": c > v, ">=": c >= v, "<=": c <= v}[op]


def where(conditions) -> Column:
    """AND of all conditions; an empty list matches every row."""
    cols = [condition(*c) for c in conditions]
    return reduce(lambda a, b: a & b, cols) if cols else F.lit(True)
