"""Strict fallback parser for JSON that exceeds the JVM parser's depth or key length limits.

One regex splits the input into lexemes, which are pushed onto a stack. Each closing bracket
validates its nesting level against a second regex and reduces it to a single compact JSON value.
This is much slower than the JVM parser and is intended only for the rare inputs that need it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_position,
    btrim,
    concat,
    element_at,
    from_json,
    get,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
    zip_with,
)

from tickdock.functions.binding import bind

# These control characters never appear unescaped in valid JSON, so they delimit lexemes and levels.
_NEXT, _LEVEL = "\x1f", "\x1e"

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?"
_LEXEME = rf"{_STRING}|{_NUMBER}|true|false|null|[\[\]{{}}:,]"
_ONLY_LEXEMES = rf"\A(?:{_LEXEME}|[ \t\r\n]++)*+\z"

_VALUE = rf"{_NEXT}[^:,{_NEXT}][^{_NEXT}]*+"
_MEMBER = rf'{_NEXT}"[^{_NEXT}]*+{_NEXT}:{_VALUE}'
_ARRAY = rf"\[(?:{_VALUE}(?:{_NEXT},{_VALUE})*+)?{_NEXT}\]"
_OBJECT = rf"\{{(?:{_MEMBER}(?:{_NEXT},{_MEMBER})*+)?{_NEXT}\}}"

# The JVM parser fails at about 1,000 nesting levels and on keys of 50,000 bytes.
_MANY_LEVELS, _LONG_NAME = 900, 12_000


def may_exceed_parser(text: Column) -> Column:
    """Check in linear time whether the input may exceed the JVM parser's size limits."""

    def update_depth(depth: Column, lexeme: Column) -> Column:
        is_long_key = lexeme.endswith(":") & (length(lexeme) > _LONG_NAME)
        delta = (
            when(lexeme.isin("[", "{"), 1).when(lexeme.isin("]", "}"), -1).otherwise(0)
        )
        return when((depth == _MANY_LEVELS) | is_long_key, _MANY_LEVELS).otherwise(
            depth + delta
        )

    lexemes = _extract_all(text, rf"({_STRING}\s*+:?|[\[\]{{}}])")
    reaches_limit = aggregate(lexemes, lit(0), update_depth) == _MANY_LEVELS
    return (
        (octet_length(text) > 2 * _MANY_LEVELS)
        & text.rlike(_ONLY_LEXEMES)
        & reaches_limit
    )


def _decoded(json_string: Column) -> Column:
    wrapped = concat(lit("["), json_string, lit("]"))
    return from_json(wrapped, "array<string>", {"maxStringLen": str(2**31 - 1)})


def _unescape(json_string: Column) -> Column:
    """Return the unescaped content of a JSON string."""
    return get(_decoded(json_string), 0)


def _normalize_lexeme(lexeme: Column) -> Column:
    """Normalize string escape sequences and convert ``-0`` to ``0``."""
    reencoded = btrim(to_json(_decoded(lexeme)), lit("[]"))
    return (
        when(lexeme.contains("\\"), reencoded)
        .when(lexeme == "-0", "0")
        .otherwise(lexeme)
    )


def _extract_all(level: Column, pattern: str) -> Column:
    return regexp_extract_all(level, lit(pattern), 1)


def _extract_keys(level: Column) -> Column:
    """Return the keys of an object level as JSON strings."""
    return _extract_all(level, f'{_NEXT}("[^{_NEXT}]*+)(?={_NEXT}:)')


def _extract_values(level: Column) -> Column:
    """Return the values of an object or array level as compact JSON."""
    return _extract_all(level, f"{_NEXT}([^:,{_NEXT}][^{_NEXT}]*+)(?!{_NEXT}:)")


def _compact_object(level: Column) -> Column:
    """Serialize an object, deduplicating keys by keeping the first position and last value."""

    def deduplicate_members(arrays: Column) -> Column:
        def format_member(key: Column) -> Column:
            position = array_position(arrays["names"], key).cast("int")
            return concat(key, lit(":"), element_at(arrays["values"], position))

        return transform(array_distinct(reverse(arrays["names"])), format_member)

    keys = reverse(_extract_keys(level))
    values = reverse(_extract_values(level))
    reversed_arrays = struct(keys.alias("names"), values.alias("values"))
    return concat(
        lit("{"), array_join(bind(reversed_arrays, deduplicate_members), ","), lit("}")
    )


def _is_valid_close(level: Column, bracket: Column) -> Column:
    """Check whether a level is well formed and the closing bracket matches."""
    return concat(level, lit(_NEXT), bracket).rlike(rf"\A(?:{_ARRAY}|{_OBJECT})\z")


def _folded(level: Column, bracket: Column) -> Column:
    """Reduce a level to compact JSON, or null if it is malformed or the bracket does not match."""
    array_json = concat(replace(level, lit(_NEXT)), bracket)
    serialized = when(bracket == "]", array_json).otherwise(_compact_object(level))
    return when(_is_valid_close(level, bracket), serialized)


def _build_parse_stack(lexemes: Column) -> Column:
    """Return the stack of open levels after consuming the lexemes, or null on a syntax error."""

    def push(stack: Column, lexeme: Column) -> Column:
        def reduce_level(level: Column) -> Column:
            parent_stack = left(stack, length(stack) - length(level) - 1)
            return concat(parent_stack, lit(_NEXT), _folded(level, lexeme))

        return (
            when(lexeme.isin("[", "{"), concat(stack, lit(_LEVEL), lexeme))
            .when(
                lexeme.isin("]", "}"),
                bind(substring_index(stack, _LEVEL, -1), reduce_level),
            )
            .otherwise(concat(stack, lit(_NEXT), _normalize_lexeme(lexeme)))
        )

    return aggregate(lexemes, lit(""), push)


def compact(text: Column) -> Column:
    """Minify a single JSON value and deduplicate its keys; return null for any other input."""
    stack = when(
        text.rlike(_ONLY_LEXEMES),
        _build_parse_stack(_extract_all(text, f"({_LEXEME})")),
    )
    return get(_extract_all(stack, rf"\A{_NEXT}([^:,][^{_NEXT}{_LEVEL}]*+)\z"), 0)


def parse_oversized(text: Column) -> Column:
    """Return the top level of a valid array or object that may exceed parser limits, else null."""
    unclosed = regexp_replace(text, r"[\]}][ \t\r\n]*+\z", "")
    stack = when(
        may_exceed_parser(text),
        _build_parse_stack(_extract_all(unclosed, f"({_LEXEME})")),
    )
    bracket = substr(text, length(unclosed) + 1, lit(1))
    levels = _extract_all(stack, rf"\A{_LEVEL}([^{_LEVEL}]*+)\z")
    return get(F.filter(levels, lambda level: _is_valid_close(level, bracket)), 0)


def _to_token(value: Column) -> Column:
    string_token = concat(lit('"'), _unescape(value), lit('"'))
    return when(value.startswith('"'), string_token).otherwise(value)


def elements_of(level: Column) -> Column:
    """Return the element tokens of a level, or null if it is not an array."""
    return when(level.startswith("["), transform(_extract_values(level), _to_token))


def members_of(level: Column) -> Column:
    """Return a level's members as ``(name, token)`` structs, or null if it is not an object."""

    def build_member(key: Column, value: Column) -> Column:
        return struct(_unescape(key).alias("name"), _to_token(value).alias("token"))

    return when(
        level.startswith("{"),
        zip_with(_extract_keys(level), _extract_values(level), build_member),
    )
