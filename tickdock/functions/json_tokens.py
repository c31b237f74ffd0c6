"""Type checks and conversions for the *tokens* produced by the JSON parsers.

A token is a string column that preserves a value's JSON type. It is null for a missing value, the
unescaped content wrapped in double quotes for a string, and compact JSON for everything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    substr,
    transform,
    when,
)

from tickdock.functions.deep_json import compact
from tickdock.functions.numbers import format_shortest, parse_json_integer

NULL = "null"

# String representations of JSON literals in the landing tables.
_LITERAL_TEXTS = {NULL: "None", "true": "True", "false": "False"}

# Numbers already in canonical form: integers, and floats of up to 15 digits with no redundant zero.
_CANONICAL_NUMBER = (
    r"(?:-?(?![\d.]{17}|0\.0000)\d+\.(?:\d+(?<!0)|0)|0|-?[1-9]\d*"
    r"|-?[1-9](?:\.\d{1,14}(?<!0))?e-(?:0[5-9]|[1-9]\d))"
)

# Splits compact JSON into strings, numbers and the text between them.
_LEXEME = r'"(?:[^"\\]++|\\.)*+"|[-\d][-+.\deE]*+|[^-"\d]++'


def is_null(token: Column) -> Column:
    """Check whether a token is JSON null."""
    return token == NULL


def is_string(token: Column) -> Column:
    """Check whether a token is a string."""
    return token.startswith('"')


def is_object(token: Column) -> Column:
    """Check whether a token is an object."""
    return token.startswith("{")


def is_array(token: Column) -> Column:
    """Check whether a token is an array."""
    return token.startswith("[")


def equals_string(token: Column, expected: str) -> Column:
    """Check whether a token is a string equal to ``expected``."""
    return token == f'"{expected}"'


def as_string(token: Column) -> Column:
    """Return the content of a string token, or null for any other token."""
    return when(is_string(token), substr(token, lit(2), length(token) - 2))


def as_double(token: Column) -> Column:
    """Return a numeric token as a double, or null for any other token."""
    return when(F.ascii(token).between(ord("-"), ord("9")), token.cast("double"))


def as_long(token: Column) -> Column:
    """Return an integer token (no fraction or exponent) as a long if it fits, else null."""
    return parse_json_integer(token)


def _is_float(token: Column) -> Column:
    return token.rlike(r"\A-?\d+[.eE]")


def json_type(token: Column) -> Column:
    """Return the JSON type of a non-missing value; numbers are ``integer`` or ``float``."""
    return (
        when(is_null(token), "null")
        .when(is_string(token), "string")
        .when(is_object(token), "object")
        .when(is_array(token), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(_is_float(token), "float")
        .otherwise("integer")
    )


def _normalize_token(token: Column) -> Column:
    def normalize_float(lexeme: Column) -> Column:
        return when(
            _is_float(lexeme), format_shortest(lexeme.cast("double"))
        ).otherwise(lexeme)

    deduplicated = when(token.contains("{"), compact(token)).otherwise(token)
    return array_join(
        transform(regexp_extract_all(deduplicated, lit(_LEXEME), 0), normalize_float),
        "",
    )


def text_of(token: Column) -> Column:
    """Convert a token to the string format used in the landing tables.

    Strings are unquoted, integers keep their digits and floats use the shortest round-trip form.
    Nested values become compact JSON with deduplicated keys. Literals become ``None``, ``True``
    and ``False``.
    """
    text = when(is_string(token), as_string(token)).when(token == "-0", "0")
    for literal, replacement in _LITERAL_TEXTS.items():
        text = text.when(token == literal, replacement)
    is_canonical = token.rlike(rf"\A{_CANONICAL_NUMBER}\z")
    return text.when(is_canonical, token).otherwise(_normalize_token(token))


def tokens_to_text(tokens: Column) -> Column:
    """Apply :func:`text_of` to each element, unless all are already canonical numbers."""
    all_canonical = concat_ws(",", tokens).rlike(
        rf"\A(?:{_CANONICAL_NUMBER}(?:,|\z))*+\z"
    )
    return when(all_canonical, tokens).otherwise(transform(tokens, text_of))
