from datetime import date

from pyspark.sql.functions import col

from tests.support.builders import make_df
from tests.support.comparing import assert_rows_equal
from tickdock.functions.times import parse_exchange_micros, exchange_tick, utc_day


def _parse_times(spark, texts):
    text = col("text")
    micros = parse_exchange_micros(text)
    return make_df(spark, "text string", zip(texts)).select(
        micros, exchange_tick(text, micros), utc_day(micros)
    )


def test_exchange_times_truncate_to_microseconds_but_ticks_keep_full_precision(spark):
    parsed_df = _parse_times(
        spark, ["1969-12-31T23:59:59.9999999Z", "1970-01-01T23:00:00.0000017Z"]
    )
    expected = [
        (-1, -1, date(1969, 12, 31)),
        (82_800_000_001, 828_000_000_017, date(1970, 1, 1)),
    ]
    assert_rows_equal(parsed_df, expected)


def test_invalid_or_malformed_timestamps_parse_to_null(spark):
    texts = [
        "2023-02-29T00:00:00.0000000Z",
        "2024-03-01T24:00:00.0000000Z",
        "2024-03-01T23:59:60.0000000Z",
        "2024-03-01T00:00:00.000000Z",
        "2024-03-01 00:00:00.0000000Z",
        "2024-03-01T00:00:00.0000000Z\n",
        None,
    ]
    assert_rows_equal(_parse_times(spark, texts), [(None, None, None)] * len(texts))
