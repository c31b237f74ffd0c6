"""Parse strict JSON into tokens using built-in Column expressions.

``from_json`` alone is lossy: it ignores trailing content after the first value, and a string field
cannot distinguish ``5`` from ``"5"``. Two preprocessing steps address this.

* A space is inserted after every double quote. After a closing quote it is just whitespace. After
  an opening quote it acts as a *marker*, so only parsed strings start with a space.
* An unmarked sentinel is appended to the input. No message can forge it, and it is parsed as the
  second and last value only if the input contained exactly one value.

Inputs that exceed the parser's size limits fall back to :mod:`tickdock.functions.deep_json`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tickdock.functions import deep_json
from tickdock.functions.binding import bind
from tickdock.functions.json_tokens import NULL

# Spark keeps parsing after an error inside a value, so only the corrupt-record column reports it.
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
_STRING_MARKER = " "


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def _mark_strings(text: Column) -> Column:
    # Convert escaped quotes to Unicode escapes first, so every remaining quote delimits a string.
    escaped = _replace(_replace(text, "\\\\", "\\u005c"), '\\"', "\\u0022")
    # The parser accepts some non-ASCII letters as hex digits, so force those escapes to fail.
    escaped = regexp_replace(escaped, r"\\u(?![0-9a-fA-F]{4})", r"\\?")
    return _replace(escaped, '"', f'"{_STRING_MARKER}')


def _strip_marker(marked_string: Column) -> Column:
    return substr(marked_string, lit(len(_STRING_MARKER) + 1))


def _to_token(value: Column) -> Column:
    # The parser returns a number that overflows a double as the unmarked string "Infinity".
    overflow_restored = regexp_replace(
        value, r'(?<![^\[:,])"(?<sign>-?)Infinity"', "${sign}1e999"
    )
    nested = regexp_replace(
        overflow_restored, rf'"{_STRING_MARKER}((?:[^"\\]++|\\.)*+")', '"$1'
    )
    return (
        when(value.isNull(), NULL)
        .when(
            value.startswith(_STRING_MARKER),
            concat(lit('"'), _strip_marker(value), lit('"')),
        )
        .when(value.contains('"'), nested)
        .otherwise(value)
    )


def _parse_single_value(
    text: Column,
    value_type: str,
    sentinel: str,
    unwrap_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse the input with a sentinel appended and return both values, or null if invalid.

    ``unwrap_sentinel`` must extract the string ``end`` from the parsed sentinel.
    """
    wrapped = concat(lit('{"values":['), _mark_strings(text), lit(f",{sentinel}]}}"))

    def validate(parsed: Column) -> Column:
        values = parsed["values"]
        is_single_value = (size(values) == 2) & (
            unwrap_sentinel(get(values, 1)) == "end"
        )
        return when(parsed["corrupt"].isNull() & is_single_value, values)

    schema = f"corrupt string, values array<{value_type}>"
    return bind(from_json(wrapped, schema, _STRICT_OPTIONS), validate)


def parse_value_token(text: Column) -> Column:
    """Return the token for a single JSON value within parser limits, else null."""
    return get(
        transform(_parse_single_value(text, "string", '"end"', lambda x: x), _to_token),
        0,
    )


def array_elements(text: Column) -> Column:
    """Return the element tokens of a single JSON array, or null for any other input."""
    values = _parse_single_value(text, "array<string>", '["end"]', lambda x: get(x, 0))
    oversized = bind(deep_json.parse_oversized(text), deep_json.elements_of)
    return coalesce(transform(get(values, 0), _to_token), oversized)


def _parse_entries(text: Column) -> Column:
    values = _parse_single_value(
        text, "map<string,string>", '{"end":"end"}', lambda x: x["end"]
    )
    return map_entries(get(values, 0))


def object_members(text: Column) -> Column:
    """Return ``(name, token)`` structs for a single JSON object, or null for any other input.

    Member order and duplicate keys are preserved.
    """
    parsed = transform(
        _parse_entries(text),
        lambda entry: struct(
            _strip_marker(entry["key"]).alias("name"),
            _to_token(entry["value"]).alias("token"),
        ),
    )
    return coalesce(parsed, bind(deep_json.parse_oversized(text), deep_json.members_of))


def extract_members(text: Column, names: Sequence[str]) -> Column:
    """Extract the tokens of the named members, keeping the last value for duplicate keys.

    Returns null unless the input is a single JSON object within parser limits.
    """
    keys = lit([_STRING_MARKER + name for name in names]).cast("array<string>")

    def select_tokens(entries: Column) -> Column:
        def get_last_token(key: Column) -> Column:
            values = F.filter(entries, lambda entry: entry["key"] == key)["value"]
            return try_element_at(transform(values, _to_token), lit(-1))

        return when(entries.isNotNull(), transform(keys, get_last_token))

    return bind(_parse_entries(text), select_tokens)
