"""Energy units and conversion to terawatt hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# TWh per unit: exajoule, million and thousand tonnes of oil equivalent, TWh.
TWH_PER_UNIT = {"ej": 277.778, "mtoe": 11.63, "ktoe": 0.01163, "twh": 1.0}

# Name fragments that reveal a column's unit, tried in this order; the first
# substring found decides.
UNIT_MARKERS = [
    ("ej", "ej"),
    ("exajoule", "ej"),
    ("mtoe", "mtoe"),
    ("million_tonnes", "mtoe"),
    ("ktoe", "ktoe"),
    ("thousand_tonnes", "ktoe"),
    ("twh", "twh"),
    ("terawatt_hour", "twh"),
]

# Columns that are never energy measures even when numeric.
NON_MEASURES = ("country", "year", "data_quality_flag", "region", "population", "gdp")


def unit_from_name(name: str) -> str | None:
    """The unit named by a column, or None when the name carries none."""
    lowered = name.lower()
    for marker, unit in UNIT_MARKERS:
        if marker in lowered:
            return unit
    return None


def factor_for(unit: str | None, factors: dict[str, float] | None = None) -> float:
    """Conversion factor to TWh; no unit means TWh, an unknown unit raises."""
    table = factors or TWH_PER_UNIT
    if unit is None:
        return 1.0
    if unit not in table:
        raise ValueError(f"no conversion factor for unit {unit!r}")
    return table[unit]


def clean_double(c: Column | str) -> Column:
    """Cast to double and turn NaN into NULL, so NaN never compares."""
    col = F.col(c) if isinstance(c, str) else c
    d = col.cast("double")
    return F.nanvl(d, F.lit(None).cast("double"))


def to_twh(c: Column | str, unit: str | None, factors: dict[str, float] | None = None) -> Column:
    """A measure converted to TWh, NaN as NULL."""
    return clean_double(c) * F.lit(factor_for(unit, factors))


def infer_unit_from_max(max_value: float | None) -> str:
    """Guess a unit from a column maximum: EJ, Mtoe, else TWh (bounds exclusive)."""
    if max_value is None:
        return "twh"
    if 1000 < max_value < 10000:
        return "ej"
    if 10 < max_value < 1000:
        return "mtoe"
    return "twh"
