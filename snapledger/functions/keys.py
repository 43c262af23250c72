"""Key expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_key(*parts: Column) -> Column:
    """Parts joined by '|'; dates render as YYYY-MM-DD. NULL if any part is NULL."""
    pieces: list[Column] = []
    for i, part in enumerate(parts):
        if i:
            pieces.append(F.lit("|"))
        pieces.append(part.cast("string"))
    return F.concat(*pieces)


def provider_of(model_id: str) -> str:
    """SQL text: what stands before the first '/', or the whole id when it has none."""
    return f"substring_index({model_id}, '/', 1)"
