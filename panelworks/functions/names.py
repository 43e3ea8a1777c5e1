"""Column-name standardisation and aliasing, decided from the schema alone."""

from __future__ import annotations

import re

# Standard names that are renamed to a canonical alias, first match wins.
ALIASES = {
    "primary_energy_consumption": "primary_energy",
    "energy_consumption": "primary_energy",
    "total_energy": "primary_energy",
    "electricity": "electricity_generation",
}

_DROP = re.compile(r"[^a-z0-9_]")


def standard_name(name: str) -> str:
    """Lower-case, turn space and '-' into '_', delete other characters.

    No trimming and no collapsing of repeated underscores.
    """
    lowered = name.lower().replace(" ", "_").replace("-", "_")
    return _DROP.sub("", lowered)


def final_names(raw_names: list[str]) -> list[str]:
    """Standardised names after aliasing, in column order.

    An alias is applied only if the table has no column already named like
    the target and no earlier column took it.
    """
    std = [standard_name(n) for n in raw_names]
    taken = set(std)
    out = []
    for name in std:
        target = ALIASES.get(name)
        if target is not None and target not in taken:
            taken.add(target)
            out.append(target)
        else:
            out.append(name)
    return out
