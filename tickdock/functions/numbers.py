"""Column expressions for parsing, rounding and formatting numbers."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    concat,
    format_string,
    get,
    lit,
    pmod,
    printf,
    regexp_replace,
    replace,
    sequence,
    substring_index,
    transform,
    when,
)

from tickdock.functions.binding import bind

_JSON_INTEGER = r"\A-?(?:0|[1-9][0-9]*)\z"
_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?\z"

# The JVM may print more digits than needed for long mantissas and for subnormal numbers.
_MAYBE_TOO_LONG = r"[0-9]{14}|E-3[0-9][0-9]"


def floor_to(value: Column, width: int) -> Column:
    """Round an integer down to a multiple of ``width``."""
    return value - pmod(value, lit(width))


def floor_div(value: Column, width: int) -> Column:
    """Floor-divide an integer by ``width`` with full 64-bit precision."""
    return call_function("div", floor_to(value, width), lit(width))


def finite_or_null(value: Column) -> Column:
    """Return a double if it is finite, else null."""
    return when(F.abs(value) <= sys.float_info.max, value)


def is_positive_finite(value: Column) -> Column:
    """Check whether a double is positive and finite. Nulls propagate."""
    return (value > 0) & (value <= sys.float_info.max)


def parse_json_number(text: Column) -> Column:
    """Parse a JSON number as a double; return null if it is invalid or padded with whitespace."""
    return when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def parse_json_integer(text: Column) -> Column:
    """Parse a JSON integer as a long; return null if it is invalid or out of range."""
    return when(text.rlike(_JSON_INTEGER), text.try_cast("bigint"))


def _format_scientific(value: Column, decimals: int) -> Column:
    """Format a double in scientific notation (``1.25E-5``) with ``decimals`` decimal places.

    The JVM rounds the printed representation rather than the exact value. This causes double
    rounding for large integers, so those are rounded from their exact digits instead.
    """
    exponent = substring_index(value.cast("string"), "E", -1)
    large_integer = when(F.abs(value) >= 2**53, value.try_cast("bigint"))
    mantissa = concat(large_integer, lit("E-"), exponent).cast(
        f"decimal(20,{decimals})"
    )
    exact = concat(mantissa, lit("E"), exponent)
    return coalesce(exact, format_string(f"%.{decimals}E", value))


def _increment_last_digit(scientific: Column) -> Column:
    mantissa = substring_index(scientific, "E", 1).cast("decimal(17,15)")
    step = when(mantissa < 0, "-1E-15").otherwise("1E-15").cast("decimal(17,15)")
    return concat(mantissa + step, lit("E"), substring_index(scientific, "E", -1))


def _format_shortest_scientific(value: Column) -> Column:
    """Format a double in scientific notation with the fewest digits that round-trip."""
    # Subnormal numbers have reduced precision, so the shortest form can have any number of digits.
    precisions = sequence(
        lit(0), when(F.abs(value) < sys.float_info.min, 13).otherwise(0)
    )
    short_forms = transform(
        precisions, lambda decimals: printf(format_string("%%.%dE", decimals), value)
    )
    digits_15, digits_16, digits_17 = (
        _format_scientific(value, decimals) for decimals in (14, 15, 16)
    )
    # Doubles are twice as far apart above a power of two, so the farther candidate may round-trip.
    long_forms = array(
        digits_15, digits_16, bind(digits_16, _increment_last_digit), digits_17
    )
    shortest = get(
        F.filter(
            concat(short_forms, long_forms), lambda text: text.cast("double") == value
        ),
        0,
    )
    jvm_text = value.cast("string")
    return when(jvm_text.rlike(_MAYBE_TOO_LONG), shortest).otherwise(jvm_text)


def _normalize_notation(scientific: Column) -> Column:
    exponent = substring_index(scientific, "E", -1).cast("int")
    positional = regexp_replace(
        scientific.cast("decimal(38,21)").cast("string"), r"\B0+$", ""
    )
    mantissa = regexp_replace(scientific, r"\.?0*E.*", "")
    exponent_prefix = (
        when(exponent < -9, "e-").when(exponent < 0, "e-0").otherwise("e+")
    )
    return when(exponent.between(-4, 15), positional).otherwise(
        concat(mantissa, exponent_prefix, F.abs(exponent).cast("string"))
    )


def format_shortest(value: Column) -> Column:
    """Return the shortest string that round-trips to the same double.

    Uses positional notation (``0.0005``, ``12000000.0``) for zero and magnitudes in [0.0001, 1e16),
    scientific notation (``1e-05``) outside that range, and ``inf`` or ``-inf`` on overflow.
    """

    def format_value(value: Column) -> Column:
        jvm_text = value.cast("string")
        return when(
            jvm_text.contains("E"),
            bind(_format_shortest_scientific(value), _normalize_notation),
        ).otherwise(replace(jvm_text, lit("Infinity"), lit("inf")))

    return bind(value, format_value)
