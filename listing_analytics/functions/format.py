"""Display formatting of dashboard figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_amount(value: Column) -> Column:
    """Round half away from zero, group digits in threes with '.', keep a leading '-'.

    1234567 gives '1.234.567'; NULL is shown as '0'.
    """
    rounded = F.round(F.coalesce(value.cast("double"), F.lit(0.0)), 0)
    rounded = F.when(rounded == 0, F.lit(0.0)).otherwise(rounded)
    return F.translate(F.format_number(rounded, 0), ",", ".")
