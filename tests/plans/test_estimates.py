"""Check sketch estimates against exact values computed in plain Python, within error bounds."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet
import pytest

from tests.support import plain_python
from tests.support.builders import make_record, make_df
from tickdock.plans.log import estimates
from tickdock.sources.datasets import dataset_path
from tickdock.vocabulary import KEYED_COLUMNS


def _read_dataset(data_dir, name):
    return pyarrow.parquet.read_table(dataset_path(data_dir, name)).to_pylist()


@pytest.fixture(scope="module")
def large_data(data_root):
    """Return a data directory with more distinct keys than the sketches can count exactly."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def landed(large_data):
    return [
        row | dict(zip(KEYED_COLUMNS, plain_python.to_keyed_row(row["msg_value"])))
        for row in _read_dataset(large_data, "topic_log")
        if plain_python.rejection_reason(row["msg_value"]) is None
    ]


def _parse_exchange_time(text):
    try:
        return re.fullmatch(r".{10}T.{8}\.\d{7}Z", text) and datetime.fromisoformat(
            text
        )
    except ValueError:
        return None


def test_distinct_key_counts_are_within_five_percent(spark, large_data, landed):
    keys = defaultdict(set)
    for row in landed:
        keys[row["topic"], row["log_time"].date()].add(row["row_key"])
    estimated = sorted(estimates.approx_distinct_row_keys(spark, large_data).collect())
    assert [row[:2] for row in estimated] == sorted(keys)

    cumulative_keys = defaultdict(set)
    for topic, day, daily_count, cumulative_count in estimated:
        cumulative_keys[topic] |= keys[topic, day]
        assert daily_count == pytest.approx(len(keys[topic, day]), rel=0.05, abs=2)
        assert cumulative_count == pytest.approx(
            len(cumulative_keys[topic]), rel=0.05, abs=2
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, large_data, landed):
    venues = {
        row["symbol_id"]: row["venue"]
        for row in _read_dataset(large_data, "market_symbols")
    }
    records = {
        (row["topic"], row["partition_no"], row["log_offset"]): row for row in landed
    }
    latencies = defaultdict(list)
    for row in records.values():
        quoted_at = _parse_exchange_time(row["row_key"])
        sent_at = row["log_time"]
        if quoted_at and row["type"] == "quote" and row["symbol_id"] in venues:
            group = venues[row["symbol_id"]], sent_at.date()
            latencies[group].append((sent_at - quoted_at) // timedelta(microseconds=1))

    estimated = estimates.approx_latency_quantiles(spark, large_data).collect()
    assert {row[:2]: row.quotes for row in estimated} == {
        k: len(v) for k, v in latencies.items()
    }
    for row in estimated:
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            assert (
                sum(x <= estimate for x in latencies[row[:2]])
                >= (quantile - 0.005) * row.quotes
            )
            assert (
                sum(x < estimate for x in latencies[row[:2]])
                <= (quantile + 0.005) * row.quotes
            )


def test_hot_keys_include_all_above_one_percent_and_none_below_half_a_percent(
    spark, large_data, landed
):
    key_columns = ("row_key", "symbol_id")
    exact_counts = Counter(
        (col, row[col]) for row in landed for col in key_columns if row[col]
    )
    hot_keys = {
        row[:2]: row.writes
        for row in estimates.approx_hot_keys(spark, large_data).collect()
    }
    assert {
        key for key, writes in exact_counts.items() if writes >= 0.01 * len(landed)
    } <= hot_keys.keys()
    for key, writes in hot_keys.items():
        assert exact_counts[key] >= 0.005 * len(landed)
        assert writes == pytest.approx(exact_counts[key], abs=0.005 * len(landed))


@pytest.mark.parametrize(
    ("message", "hot"), [("[]", []), ("{}", [("row_key", "default_row_key", 1)])]
)
def test_hot_key_estimation_handles_empty_partitions(spark, settings, message, hot):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        estimates.estimate_hot_keys(
            make_df(spark, "topic_log", [make_record(0, message)])
        ).collect()
        == hot
    )
