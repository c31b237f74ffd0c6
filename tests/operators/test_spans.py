from pyspark.sql import functions as F

from tests.support.builders import make_df
from tests.support.comparing import assert_rows_equal
from tickdock.functions.times import DAY
from tickdock.operators.spans import merge_spans


def test_merges_spans_within_gap_including_nested_and_cross_day_spans(spark):
    spans = [
        ("exactly the gap", 0, 5, 1),
        ("exactly the gap", 15, 15, 1),
        ("exactly the gap", 26, 30, 1),
        ("nested", 0, 3 * DAY, 1),
        ("nested", 5, 6, 2),
        ("nested", 2 * DAY, 2 * DAY, 4),
        ("midnight", -3, -1, 1),
        ("midnight", 2, 4, 1),
    ]
    df = make_df(spark, "key string, since bigint, until bigint, size bigint", spans)
    assert_rows_equal(
        merge_spans(df, ["key"], gap=10, size=F.sum("size")),
        [
            ("exactly the gap", 0, 15, 2),
            ("exactly the gap", 26, 30, 1),
            ("nested", 0, 3 * DAY, 7),
            ("midnight", -3, 4, 2),
        ],
    )
