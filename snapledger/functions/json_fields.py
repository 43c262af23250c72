"""Reading fields of a JSON record held as text.

The record is parsed once into a Spark VARIANT (``try_parse_json``) and each
field is read from it by path.  VARIANT keeps decimal numbers exactly as
written, so a price given as an unquoted number is not rounded through a
double.  A field's *scalar text* is its value as text when it is a string,
number or boolean; a missing field, a JSON null, an object or an array gives
NULL.  Each function takes and returns SQL text.
"""

from __future__ import annotations

# Variant types of a JSON number written without fraction or exponent.
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def parse_single(text: str) -> str:
    """A text as VARIANT if it is exactly one JSON value, else NULL.

    The parser alone would ignore what follows a value.  So the text is put into a list with its own checksum
    behind it: unless it is one value, the list can't be parsed or the checksum isn't its second element.
    """
    both = f"try_parse_json(concat('[', {text}, ',\"', md5({text}), '\"]'))"
    value = f"case when try_variant_get(both, '$[1]', 'string') = md5({text}) then variant_get(both, '$[0]', 'variant') end"
    return f"get(transform(array({both}), both -> {value}), 0)"  # so that the text is parsed once


def _node_kind(record: str, path: str) -> str:
    return f"schema_of_variant(try_variant_get({record}, '{path}', 'variant'))"


def json_loose_text(record: str, path: str) -> str:
    """Text at ``path`` without the container test.

    Use only where the caller's own parsing rejects object or array text
    anyway (numbers, dates, booleans), which saves the type probe.
    """
    return f"try_variant_get({record}, '{path}', 'string')"


def json_scalar_text(record: str, path: str) -> str:
    """Scalar text at ``path`` of a VARIANT record; NULL for objects and arrays."""
    return f"case when {_node_kind(record, path)} not rlike '^(OBJECT|ARRAY)' then {json_loose_text(record, path)} end"


def json_integer_text(record: str, path: str) -> str:
    """Text at ``path`` when the node is a string or a JSON integer.

    VARIANT stores ``8192.0`` as an integral decimal, so the node's type,
    not its text, tells a written fraction or exponent apart; such numbers
    are not integers and give NULL.
    """
    kinds = ", ".join(f"'{kind}'" for kind in ("STRING", *_INTEGER_KINDS))
    return f"case when {_node_kind(record, path)} in ({kinds}) then {json_loose_text(record, path)} end"


def json_string_array(record: str, path: str) -> str:
    """An array of strings at ``path``; NULL if the node is not an array.

    Elements that are no strings appear as their JSON text, a JSON null as NULL.
    """
    return f"try_variant_get({record}, '{path}', 'array<string>')"
