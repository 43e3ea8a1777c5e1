"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space around names; without a list, ``trim`` removes spaces only.
_OUTER_WS = " \t\n\x0b\f\r"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included; keep case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col, F.lit(_OUTER_WS))


def fixed(c: Column | str, decimals: int) -> Column:
    """Render a number with a fixed number of decimals; NULL stays NULL.

    Rounds half away from zero through a decimal cast so the text does not
    depend on binary float formatting.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.format_number(F.round(col, decimals), decimals)
