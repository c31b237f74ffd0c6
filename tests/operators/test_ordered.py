"""Tests that splitting each key into blocks gives the same results as a standard window."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    last,
    lead,
    row_number,
    shiftright,
    when,
)

from tests.support.builders import make_df
from tests.support.comparing import assert_rows_equal, collect_sorted_tuples
from tests.support.plans import executed_plan
from tickdock.functions.times import MINUTE, SECOND
from tickdock.operators import ordered
from tickdock.operators.joins import sample_rows
from tickdock.session import materialize

BLOCK_STRATEGIES = {
    "none": lambda df: None,
    "one row each": lambda df: col("place"),
    "stretches": lambda df: shiftright("place", 5),
    "hot key only": lambda df: when(col("key") == "hot", shiftright("place", 5)),
    "even slices": lambda df: ordered.equi_depth_slices(df, ["place"]),
}


def _reference_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    values = [
        (
            rng.choice(["hot", "hot", "a", str(position)]),
            position,
            rng.choice([None, rng.random()]),
        )
        for position in rng.sample(range(-500, 500), 400)
    ]
    return materialize(
        make_df(spark, "key string, place bigint, value double", values), "rows"
    )


@pytest.mark.parametrize("block", BLOCK_STRATEGIES)
def test_running_values_match_reference_window(rows, block):
    value = col("value")
    actual = ordered.with_running_values(
        rows,
        ["key"],
        ["place"],
        BLOCK_STRATEGIES[block](rows),
        number=ordered.row_number(),
        peak=ordered.max_before(value),
        before=ordered.last_before(value),
        standing=ordered.forward_fill(value),
        after=ordered.next_value(col("place")),
    )
    preceding_window = _reference_window().rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*",
        row_number().over(_reference_window()),
        F.max(value).over(preceding_window),
        last(value, ignorenulls=True).over(preceding_window),
        last(value, ignorenulls=True).over(_reference_window()),
        lead("place").over(_reference_window()),
    )
    assert_rows_equal(actual, collect_sorted_tuples(expected))


@pytest.mark.parametrize("block", ["one row each", "stretches"])
def test_recent_values_span_block_boundaries(rows, block):
    non_null_df = rows.dropna()
    actual = ordered.with_recent_values(
        non_null_df, ["key"], "place", BLOCK_STRATEGIES[block](rows), "value", 7
    )
    expected = non_null_df.select(
        "*", collect_list("value").over(_reference_window().rowsBetween(-7, -1))
    )
    assert_rows_equal(actual, collect_sorted_tuples(expected))


def test_input_is_scanned_once_with_downstream_filter_and_projection(rows):
    block = ordered.counter_block(col("place"))
    numbered = ordered.with_running_values(
        rows, ["key"], ["place"], block, number=ordered.row_number()
    )
    assert (
        executed_plan(numbered.filter("key = 'hot'").select("number")).count("FileScan")
        == 1
    )


def test_equi_depth_slices_split_rows_with_tied_timestamps(spark):
    tied_df = spark.range(20_000).withColumn(
        "at", when(col("id") % 3 == 0, 5).otherwise(6)
    )
    sizes = Counter(
        collect_sorted_tuples(
            tied_df.select(ordered.equi_depth_slices(tied_df, ["at", "id"]))
        )
    )
    assert max(sizes.values()) < 2000


@pytest.mark.parametrize(
    ("apart", "length"),
    [(1000, MINUTE), (50, 10 * SECOND), (1, SECOND // 10), (0, MINUTE)],
)
def test_period_length_decreases_with_event_rate_except_for_ties(spark, apart, length):
    series = spark.range(1_000_000).select((col("id") * apart).alias("at"))
    assert ordered.choose_period_length(sample_rows(series)) == length


def test_as_of_join_includes_exact_matches_and_breaks_ties_by_highest_rank(spark):
    events = [("a", 10, 1, "first"), ("a", 10, 2, "second"), ("a", 30, 1, "third")]
    probes = [
        ("a", 9),
        ("a", 10),
        ("a", 10),
        ("a", 29),
        ("a", 99),
        ("b", 10),
        (None, 10),
    ]
    actual = ordered.as_of_join(
        make_df(spark, "key string, at bigint", probes),
        make_df(spark, "key string, at bigint, rank int, name string", events),
        ["key"],
        shiftright("at", 2),
        ordered.last_before(col("name")),
    )
    expected_matches = [("a", 10, "second"), ("a", 29, "second"), ("a", 99, "third")]
    assert_rows_equal(actual, [*expected_matches, ("a", 9, None), ("b", 10, None)])
