"""Column names that do not clash with those of an input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no column that starts so."""
    taken = [column.lower() for column in df.columns]
    while any(column.startswith(name.lower()) for column in taken):
        name = f"_{name}"
    return name
