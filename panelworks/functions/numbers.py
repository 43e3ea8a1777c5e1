"""Numeric expressions that stay exact or NULL-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sums run in decimal so the result does not depend on row or partition order.
SUM_TYPE = "decimal(38,9)"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of a double column (NULL when no values)."""
    return F.sum(_c(c).cast(SUM_TYPE)).cast("double")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den; NULL when either side is NULL or den is 0."""
    return F.try_divide(_c(num), _c(den))


def compound_growth_pct(first: Column, last: Column, years: Column) -> Column:
    """Compound yearly growth in percent: ((last / first) ^ (1 / years) - 1) * 100."""
    return (F.pow(last / first, F.lit(1.0) / years.cast("double")) - F.lit(1.0)) * F.lit(100.0)
