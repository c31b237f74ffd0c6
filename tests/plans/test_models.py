"""Evaluate the models on held-out data and against simple baselines."""

import json
import random
from collections import defaultdict
from datetime import UTC, datetime
from itertools import pairwise, product

import numpy as np
import pytest

from tests.support.builders import (
    moment,
    quote,
    make_record,
    make_df,
    make_stored_quote,
)
from tests.support.comparing import assert_rows_equal
from tickdock.functions.times import MINUTE, to_micros
from tickdock.operators.quotes import get_stored_quotes
from tickdock.plans.models.anomalies import find_anomalies
from tickdock.plans.models.direction import fit_direction
from tickdock.plans.models.liquidity import fit_liquidity_classes, symbol_days
from tickdock.plans.models.results import DEFAULT_CUTOFF
from tickdock.plans.models.spread import fit_spread
from tickdock.sources.datasets import read_dataset

CUTOFF = to_micros(DEFAULT_CUTOFF)
LONG_AGO = datetime(2000, 1, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def quotes(spark, medium_data):
    return get_stored_quotes(read_dataset(spark, medium_data, "keyed_store"))


@pytest.fixture(scope="module")
def quote_rows(quotes):
    return quotes.sort("symbol_id", "row_key").collect()


def _make_quotes(spark, rows):
    return get_stored_quotes(make_df(spark, "keyed_store", rows))


def _size(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if type(value) in (int, float) and 0 < value < np.inf else None


def _area_under_curve(scores, labels):
    positives = np.array(scores)[labels, np.newaxis]
    negatives = np.array(scores)[~labels]
    return np.mean((positives > negatives) + 0.5 * (positives == negatives))


def test_direction_auc_is_comparable_to_imbalance_baseline(quotes, quote_rows, target):
    examples = {}
    for current, next_quote in pairwise(quote_rows):
        bid_size = _size(current.bid_size)
        ask_size = _size(current.ask_size)
        in_horizon = (
            current.symbol_id == next_quote.symbol_id
            and next_quote.at - current.at <= MINUTE
        )
        if (
            in_horizon
            and next_quote.mid != current.mid
            and bid_size
            and ask_size
            and current.at >= CUTOFF
        ):
            examples[current.row_key] = (
                next_quote.mid > current.mid,
                bid_size / (bid_size + ask_size),
            )

    run = fit_direction(quotes, target)
    scored = run.scored.collect()
    assert {row.row_key: row.went_up for row in scored} == {
        k: e[0] for k, e in examples.items()
    }
    labels = np.array([row.went_up for row in scored])
    model_auc = _area_under_curve([row.probability for row in scored], labels)
    baseline_auc = _area_under_curve(
        [examples[row.row_key][1] for row in scored], labels
    )
    assert model_auc >= baseline_auc - 0.02
    metrics = json.loads((run.folder / "quality.json").read_text())
    assert metrics["model_auc"] == pytest.approx(model_auc, abs=0.005)
    assert metrics["baseline_auc"] == pytest.approx(baseline_auc, abs=0.005)
    assert (run.folder / "model").exists()


def test_spread_rmse_is_comparable_to_autoregressive_baseline(
    quotes, quote_rows, target
):
    spreads = defaultdict(list)
    for row in quote_rows:
        if row.ask > row.bid:
            spreads[row.symbol_id, row.at // MINUTE].append(
                (row.ask - row.bid) / row.mid
            )
    log_spreads = {key: np.log(np.mean(values)) for key, values in spreads.items()}
    examples = [
        (n, log_spreads[s, n - 1], value)
        for (s, n), value in log_spreads.items()
        if (s, n - 1) in log_spreads
    ]
    minutes, previous, actual = np.array(examples).T
    is_test = minutes * MINUTE >= CUTOFF
    baseline_forecast = np.polyval(
        np.polyfit(previous[~is_test], actual[~is_test], 1), previous[is_test]
    )
    baseline_rmse = np.sqrt(np.mean((baseline_forecast - actual[is_test]) ** 2))

    run = fit_spread(quotes, target)
    observed, forecast = np.array(
        run.scored.select("log_spread", "forecast").collect()
    ).T
    assert sorted(observed) == pytest.approx(sorted(actual[is_test]))
    model_rmse = np.sqrt(np.mean((forecast - observed) ** 2))
    assert model_rmse <= 1.02 * baseline_rmse
    assert run.quality["model_rmse"] == pytest.approx(model_rmse)
    assert run.quality["baseline_rmse"] == pytest.approx(baseline_rmse)


def test_future_quotes_do_not_leak_into_scores(spark, target):
    rng = random.Random(1)

    def make_quote_rows(minutes):
        return [
            make_stored_quote(
                60 * minute, ask=rng.uniform(2, 3), sizes=(rng.randint(1, 9), 5)
            )
            for minute in minutes
        ]

    history = make_quote_rows(range(-40, 2))
    quotes_a, quotes_b = (
        _make_quotes(spark, history + make_quote_rows([2])) for _ in range(2)
    )
    for fit, score_col in [(fit_direction, "probability"), (fit_spread, "forecast")]:
        scores = fit(quotes_a, target).scored.select(score_col).collect()
        assert_rows_equal(fit(quotes_b, target).scored.select(score_col), scores)


def test_untrained_models_fall_back_to_defaults(spark, target):
    sample_quotes = _make_quotes(
        spark, [make_stored_quote(0, ask=3.0), make_stored_quote(60, ask=2.0)]
    )
    assert (
        fit_direction(sample_quotes, target, LONG_AGO).scored.first().probability == 0.5
    )
    assert fit_spread(
        sample_quotes, target, LONG_AGO
    ).scored.first().forecast == np.log(2.0 / 2.0)


def _within_cluster_sum_of_squares(points, labels):
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def _reference_k_means(points, seed):
    centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
    for _ in range(100):
        labels = ((points[:, np.newaxis] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


def test_liquidity_clusters_are_compact_and_ordered_by_spread(quotes, target):
    run = fit_liquidity_classes(quotes, target)
    rows = np.array(
        run.scored.select("log_quotes", "log_spread", "cluster_no").collect()
    )
    features, labels = rows[:, :2], rows[:, 2]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    best_wcss = min(
        _within_cluster_sum_of_squares(points, _reference_k_means(points, seed))
        for seed in range(20)
    )
    assert _within_cluster_sum_of_squares(points, labels) <= 1.15 * best_wcss

    spreads = [features[labels == label, 1].mean() for label in range(4)]
    saved_model = json.loads((run.folder / "classes.json").read_text())
    assert [
        centroid["log_spread"] for centroid in saved_model["centres"]
    ] == pytest.approx(spreads)
    assert spreads == sorted(spreads)


def test_symbol_day_requires_five_quotes_with_positive_spread(spark):
    asks = {"A": [3.0, 3.0, 3.0, 7.0, 7.0, 1.0], "B": [3.0, 3.0, 3.0, 3.0, 1.0, 0.5]}
    symbol_asks = [(symbol, ask) for symbol in asks for ask in asks[symbol]]
    rows = [
        make_stored_quote(n, symbol, ask=ask)
        for n, (symbol, ask) in enumerate(symbol_asks)
    ]
    daily_features = symbol_days(_make_quotes(spark, rows))
    assert_rows_equal(
        daily_features.drop("quote_day"),
        [("A", np.log(5), np.log((3 * 1.0 + 2 * 1.5) / 5))],
    )


def test_cluster_count_is_capped_by_distinct_points(spark, target):
    asks = {"A": 2.0, "B": 2.0, "C": 9.0}
    rows = [
        make_stored_quote(n, symbol, ask=asks[symbol])
        for n, symbol in enumerate("ABC" * 5)
    ]
    scored = fit_liquidity_classes(_make_quotes(spark, rows), target).scored
    assert_rows_equal(
        scored.select("symbol_id", "cluster_no"), [("A", 0), ("B", 0), ("C", 1)]
    )


def _generate_period_quotes(rng, venue, period, anomaly):
    """Yield (quote, send time) pairs. Normal periods also include some late and invalid quotes."""
    is_busy = period < 16
    count = rng.randint(180, 220) if is_busy else rng.randint(1, 2)
    for _ in range(0 if anomaly == "share" else count):
        sent_at = 900 * period + rng.randrange(900)
        is_late = anomaly == "delay" or rng.random() < 0.02
        is_invalid = anomaly == "flaws" or rng.random() < 0.05
        delay = 3000 if is_late else rng.randint(-20, 120) / 1000
        yield quote(
            sent_at - delay, symbol_id=venue, bid_price=0 if is_invalid else 1
        ), sent_at


def test_only_injected_anomalies_are_flagged(spark, target):
    rng, venues = random.Random(1), "abcdefgh"
    injected = {("a", 5): "share", ("b", 9): "delay", ("c", 14): "flaws"}
    records = []
    for venue, period in product(venues, range(40)):
        for text, sent_at in _generate_period_quotes(
            rng, venue, period, injected.get((venue, period))
        ):
            records.append(make_record(len(records), text, seconds=sent_at))

    symbols = make_df(
        spark, "market_symbols", [(v, v, "BTC", "USD", None) for v in venues]
    )
    scored = find_anomalies(
        make_df(spark, "topic_log", records), symbols, target
    ).scored
    assert_rows_equal(
        scored.filter("is_anomaly").select("venue", "period_start", "anomalies"),
        [
            (venue, moment(900 * period), anomaly)
            for (venue, period), anomaly in injected.items()
        ],
    )


def test_flags_outages_and_feed_wide_volume_drops_but_not_healthy_venues(spark, target):
    rng, venues = random.Random(1), "abc"
    volume_factors = {
        **{(v, 10): 0 for v in venues},
        **{(v, 20): 0.05 for v in venues},
        ("a", 30): 0,
    }
    records = []
    for venue, period in product(venues, range(40)):
        for _ in range(
            round(rng.randint(90, 110) * volume_factors.get((venue, period), 1))
        ):
            sent_at = 900 * period + rng.randrange(900)
            records.append(
                make_record(
                    len(records), quote(sent_at, symbol_id=venue), seconds=sent_at
                )
            )

    symbols = make_df(
        spark, "market_symbols", [(v, v, "BTC", "USD", None) for v in venues]
    )
    scored = find_anomalies(
        make_df(spark, "topic_log", records), symbols, target
    ).scored
    assert_rows_equal(
        scored.filter("is_anomaly").select("venue", "period_start", "anomalies"),
        [
            (v, moment(900 * n), "rate,share" if n == 30 else "rate")
            for v, n in volume_factors
        ],
    )
