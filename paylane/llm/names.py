"""Names for working columns that no given column has."""

from __future__ import annotations


def free_name(columns: list[str], name: str) -> str:
    """``name``, with underscores added until it differs from all ``columns``, whatever their case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name
