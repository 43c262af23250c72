"""Price arithmetic on exact decimals.

Per-token prices are read as DECIMAL(30,24) so that every digit a catalogue
sends survives; per-million prices are DECIMAL(18,6).  Spark's ``round`` on
decimals rounds halves away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapledger.functions.casts import scaled_decimal

PRICE_TYPE = "decimal(18,6)"
PCT_TYPE = "decimal(27,2)"

# Labels of a price change, in the order their rules are tried.
CHANGE_TYPES = (
    "price_cut",
    "price_increase",
    "mixed_price_change",
    "pricing_type_change",
    "limits_change",
)


def per_million(text: str, per_token: str) -> str:
    """SQL text: price per token x 1,000,000 rounded to 6 decimals; NULL when negative or unknown.

    ``text`` is the price as sent and ``per_token`` its ``safe_decimal``.  The text is scaled, not the decimal,
    so that digits beyond the decimal's scale are not rounded twice.
    """
    return f"case when {per_token} >= 0 then {scaled_decimal(text, 6, PRICE_TYPE)} end"


def is_variable_pricing(prompt: str, completion: str) -> str:
    """SQL text: true when either per-token price is negative; never NULL."""
    return f"coalesce({prompt} < 0 or {completion} < 0, false)"


def is_free_pricing(prompt: str, completion: str) -> str:
    """SQL text: true when both unrounded per-token prices are exactly zero; never NULL."""
    return f"coalesce({prompt} = 0 and {completion} = 0, false)"


def blended_price(input_price: Column, output_price: Column,
                  input_weight: int = 3, output_weight: int = 1) -> Column:
    """Weighted mean of input and output price, 6 decimals; NULL if either is NULL."""
    total = F.lit(input_weight) * input_price + F.lit(output_weight) * output_price
    return F.round(total / F.lit(input_weight + output_weight), 6).cast(PRICE_TYPE)


def percent_change(old: Column, new: Column) -> Column:
    """(new - old) / old rounded to 9 decimals, x 100, rounded to 2; NULL if old is 0."""
    ratio = F.round(F.try_divide(new - old, old), 9)
    return F.round(ratio * F.lit(100), 2).cast(PCT_TYPE)


def change_type(input_diff: Column, output_diff: Column,
                old_variable: Column, new_variable: Column) -> Column:
    """Label a version change; the first matching rule wins."""
    any_down = (input_diff < 0) | (output_diff < 0)
    any_up = (input_diff > 0) | (output_diff > 0)
    flipped = ~old_variable.eqNullSafe(new_variable)
    return (
        F.when(any_down & ~any_up, F.lit(CHANGE_TYPES[0]))
        .when(any_up & ~any_down, F.lit(CHANGE_TYPES[1]))
        .when(any_up | any_down, F.lit(CHANGE_TYPES[2]))
        .when(flipped, F.lit(CHANGE_TYPES[3]))
        .otherwise(F.lit(CHANGE_TYPES[4]))
    )
