"""Test market calculations on edge cases not covered by the reference SQL datasets."""

import math
import random

import pytest

from tests.support.builders import (
    format_exchange_time,
    quote,
    make_record,
    make_df,
    make_stored_quote,
)
from tests.support.comparing import assert_matches_sql, assert_rows_equal
from tickdock.functions.times import SECOND
from tickdock.operators import ordered
from tickdock.operators.quotes import get_stored_quotes
from tickdock.plans.catalog import get_builtin_jobs
from tickdock.plans.market.books import build_consolidated_book
from tickdock.plans.market.moves import (
    rank_daily_movers,
    compute_daily_volatility,
    find_price_spikes,
)
from tickdock.plans.market.rates import compute_reference_rates
from tickdock.plans.market.smoothing import compute_ema_prices
from tickdock.plans.market.trades import aggregate_daily_costs, match_trades_to_quotes
from tickdock.plans.statements import sql_statements
from tickdock.sources.datasets import read_dataset


@pytest.mark.parametrize(
    "name",
    [
        "best_bid_offer",
        "price_spikes",
        "quote_as_of_lookup",
        "realized_volatility",
        "smoothed_mid",
        "time_weighted_spread",
        "trade_execution_costs",
    ],
)
def test_short_time_buckets_do_not_change_results(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(ordered, "PERIODS", (SECOND,))
    result = get_builtin_jobs()[name](spark, awkward_data)
    assert_matches_sql(result, sql_statements()[name], awkward_data)


def test_symbol_pagination_does_not_change_consolidated_book(spark, awkward_data):
    quotes = get_stored_quotes(read_dataset(spark, awkward_data, "keyed_store"))
    symbols = read_dataset(spark, awkward_data, "market_symbols")
    book = build_consolidated_book(quotes, symbols, page_size=2)
    assert_matches_sql(book, sql_statements()["best_bid_offer"], awkward_data)


def test_ema_matches_recurrence_across_gaps_of_any_length(spark):
    rng, now, ema = random.Random(1), 0, None
    rows, expected = [], []
    for _ in range(500):
        gap_seconds = rng.choice([0.25, 1, 1, 20, 20, 59, 60, 600, 3600, 70_000, 10**7])
        now = now + gap_seconds
        mid = rng.uniform(1, 2) * 10.0 ** rng.choice([0, 0, 0, 20])
        decay = 0.5 ** (gap_seconds / 60)
        ema = mid if ema is None else decay * ema + (1 - decay) * mid
        rows.append(make_stored_quote(now, bid=mid, ask=mid))
        expected.append((format_exchange_time(now), "A", mid, ema))
    assert_rows_equal(
        compute_ema_prices(get_stored_quotes(make_df(spark, "keyed_store", rows))),
        expected,
    )


def test_reference_rates_resolve_conversion_paths_of_any_length(spark):
    assets = ["USD", *"abcdef"]
    symbol_rows = [
        (base, "venue", base, quote_asset, None)
        for quote_asset, base in zip(assets, assets[1:])
    ]
    quote_rows = [
        make_stored_quote(second, row[0], bid=2, ask=2)
        for second, row in enumerate(symbol_rows)
    ]
    quotes = get_stored_quotes(make_df(spark, "keyed_store", quote_rows))
    rates = compute_reference_rates(
        quotes, make_df(spark, "market_symbols", symbol_rows)
    )
    expected = [(asset, hops, 2.0**hops) for hops, asset in enumerate(assets) if hops]
    assert_rows_equal(rates.select("asset", "hops", "worth"), expected)


def _quotes_from_mids(spark, *ticks):
    """Build quotes from (seconds, symbol, mid price) tuples."""
    rows = [
        make_stored_quote(ts, symbol, bid=mid, ask=mid) for ts, symbol, mid in ticks
    ]
    return get_stored_quotes(make_df(spark, "keyed_store", rows))


def test_move_across_missing_minute_counts_toward_drawdown_but_not_volatility(spark):
    quotes = _quotes_from_mids(
        spark, (0, "A", 100), (60, "A", 400), (61, "A", 200), (180, "A", 100)
    )
    assert_rows_equal(
        compute_daily_volatility(quotes).drop("quote_day"),
        [("A", 1, math.log(2), 0.75)],
    )


def test_spike_detection_requires_five_prior_quotes(spark):
    mids = [10, 90, 10, 10, 10, 20, 11]
    quotes = _quotes_from_mids(
        spark, *((30 * i, "A", mid) for i, mid in enumerate(mids))
    )
    assert_rows_equal(
        find_price_spikes(quotes), [(format_exchange_time(150), "A", 20.0, 10.0, 2.0)]
    )


def test_movers_are_ranked_by_magnitude_of_change(spark):
    quotes = _quotes_from_mids(
        spark, (0, "A", 4), (1, "A", 5), (2, "B", 4), (3, "B", 2), (4, "once", 9)
    )
    ranked = rank_daily_movers(quotes).select("place", "symbol_id", "relative_change")
    assert_rows_equal(ranked, [(1, "B", -0.5), (2, "A", 0.25)])


def test_trades_join_to_latest_quote_within_preceding_minute(spark):
    def make_trade(seconds, price, size):
        return quote(seconds, type="trade", price=price, size=size)

    messages = [
        quote(
            time_exchange=format_exchange_time(10, seventh_digit=9),
            bid_price=99,
            ask_price=101,
        ),
        quote(10, bid_price=1, ask_price=1),
        make_trade(9, 50, 1),
        *[make_trade(10, 101, 1)] * 2,
        make_trade(70, 98, 3),
        make_trade(70.000001, 50, 5),
        make_trade(20, "100", 1),
    ]
    log = make_df(
        spark, "topic_log", [make_record(*entry) for entry in enumerate(messages)]
    )
    costs = aggregate_daily_costs(match_trades_to_quotes(log)).drop("trade_day")
    assert_rows_equal(costs, [("A", 4, 10.0, 69.5, 2, (200 + 3 * 400) / 4)])
