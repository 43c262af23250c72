"""Safe casts from JSON scalar text: bad input gives NULL, never an error.

Each function takes and returns SQL text, so that the same expression can stand in a DataFrame
(``selectExpr``) and in the text of a view.  They behave the same with ANSI mode on or off.
"""

from __future__ import annotations

# A signed run of decimal digits, nothing else (no spaces, no fraction).
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"
# A decimal number with an optional exponent, without spaces around it.
_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# A number with a digit other than zero before its exponent.
_NOT_ZERO = r"\A[+-]?[0.]*[1-9]"
# Year-month-day with a four-digit year; month and day may be unpadded.
_YMD = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


def _matches(text: str, pattern: str) -> str:
    return f"{text} rlike r'{pattern}'"


def safe_bigint(text: str) -> str:
    """Signed digit strings as BIGINT; anything else (or overflow) is NULL."""
    return f"case when {_matches(text, _SIGNED_DIGITS)} then try_cast({text} as bigint) end"


def safe_boolean(text: str) -> str:
    """'true' or 'false' in any letter case; anything else is NULL."""
    return f"case lower({text}) when 'true' then true when 'false' then false end"


def safe_decimal(text: str, precision: int = 30, scale: int = 24) -> str:
    """Exact decimal from text, exponents allowed; NULL if not numeric or too large.

    A number too small for the scale becomes the smallest one of its sign, so that only zero gives zero.
    """
    kind = f"decimal({precision},{scale})"
    value = f"case when {_matches(text, _NUMBER)} then try_cast({text} as {kind}) end"
    least = f"cast(if({text} like '-%', '-1e-{scale}', '1e-{scale}') as {kind})"
    return f"if({_matches(text, _NOT_ZERO)}, coalesce(nullif({value}, 0), if({value} = 0, {least}, null)), {value})"


def scaled_decimal(text: str, shift: int, kind: str) -> str:
    """A number's text times ten to the power of ``shift``, rounded once, half away from zero.

    The exponent is moved in the text, so no digit is lost before rounding.
    """
    exponent = f"coalesce(try_cast(regexp_extract({text}, '[eE](.*)', 1) as int), 0)"
    moved = f"concat(regexp_extract({text}, '[^eE]*', 0), 'e', {exponent} + {shift})"
    return f"case when {_matches(text, _NUMBER)} then try_cast({moved} as {kind}) end"


def safe_ymd_date(text: str) -> str:
    """A real calendar date written year-month-day, unpadded parts allowed."""
    return f"case when {_matches(text, _YMD)} then try_to_date({text}, 'yyyy-M-d') end"


def epoch_seconds_to_timestamp(text: str) -> str:
    """Integer epoch seconds as a timestamp; NULL if not an integer or out of range."""
    seconds = safe_bigint(text)
    return f"case when {seconds} between {_MIN_EPOCH_SECONDS} and {_MAX_EPOCH_SECONDS} then timestamp_seconds({seconds}) end"
