import math
import random
import struct

from pyspark.sql.functions import col

from tests.support.builders import make_df
from tests.support.comparing import assert_rows_equal
from tickdock.functions.numbers import (
    floor_div,
    format_shortest,
    parse_json_integer,
    parse_json_number,
)


def test_format_shortest_matches_python_repr(spark):
    rng = random.Random(1)
    random_doubles = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000)]
    prices = [
        round(rng.random(), rng.randint(1, 17)) * 10.0**n
        for n in [*range(-9, 24)] * 200
    ]
    powers = [sign * 2.0**power for power in range(-1074, 1024) for sign in (1, -1)]
    values = list(
        filter(math.isfinite, [*random_doubles, *prices, *powers, 0.0, 2e-3, 1e23])
    )
    df = make_df(spark, "value double", zip(values))
    assert_rows_equal(df.select(format_shortest(col("value"))), zip(map(repr, values)))


def test_number_parsers_accept_only_json_syntax(spark):
    invalid_numbers = [
        None,
        "",
        " 1",
        "1\n",
        "+1",
        "01",
        "1.",
        ".5",
        "1d",
        "0x1",
        "NaN",
        "١",
    ]
    expected = [
        ("7", 7.0, 7),
        ("-2.5e1", -25.0, None),
        ("9223372036854775807", 2.0**63, 2**63 - 1),
        ("9223372036854775808", 2.0**63, None),
        *((text, None, None) for text in invalid_numbers),
    ]
    df = make_df(spark, "text string", [row[:1] for row in expected])
    text = col("text")
    assert_rows_equal(
        df.select(text, parse_json_number(text), parse_json_integer(text)), expected
    )


def test_floor_div_is_exact_for_negatives_and_beyond_double_precision(spark):
    values = [-61, -60, -1, 0, 59, 60, 2**63 - 1]
    df = make_df(spark, "value bigint", zip(values))
    assert_rows_equal(
        df.select(floor_div(col("value"), 60)), [(value // 60,) for value in values]
    )
