"""Blocks of whole numbers, to find the intervals around a point by an equality join.

A block ``(level, at)`` is the numbers from ``at * 2^level`` up to the next block of that
level. An interval is cut into the fewest blocks that cover it, at most two per level; a point
lies in one block per level. So the point meets each interval around it in exactly one block, and
an interval that isn't around it in none. Aggregates per block come before the join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = "named_struct('level', {k}, 'at', {at})"


def levels_up_to(last: int) -> int:
    """How many levels numbers from 0 to ``last`` need."""
    return last.bit_length() + 1


def blocks_of_interval(first: str, last: str, levels: int) -> Column:
    """The blocks that make up the numbers from column ``first`` to column ``last``, none if ``last`` is smaller.

    Both columns are bigint and not negative.
    """
    out = []
    for k in range(levels):
        start, end = f"shiftright({first} + {(1 << k) - 1}L, {k})", f"shiftright({last} + 1L, {k})"
        out += [F.expr(f"if({start} < {end} and {start} % 2 = 1, {_BLOCK.format(k=k, at=start)}, null)"),
                F.expr(f"if({start} < {end} and {end} % 2 = 1, {_BLOCK.format(k=k, at=f'{end} - 1L')}, null)")]
    return F.array_compact(F.array(*out))


def blocks_of_point(point: str, levels: int) -> Column:
    """The block of each level that holds column ``point`` (bigint, not negative)."""
    return F.array(*[F.expr(_BLOCK.format(k=k, at=f"shiftright({point}, {k})")) for k in range(levels)])
