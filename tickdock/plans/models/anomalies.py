"""Fit a baseline for each venue's feed, and flag the periods that deviate from it.

A venue's *rate* is its quote count, compared with its own baseline range and dispersion in every
period, including feed-wide outages. Because overall volume varies, its *share* compares the same
count with the volume implied by the period's median venue. Its *delay* is the median latency from
exchange to log, and its *flaws* are quotes with an invalid timestamp or price, or a crossed book.
Baselines are medians and scores are scaled by the median absolute deviation (MAD), so both are
robust to the anomalies themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log1p,
    median,
    percentile,
    percentile_approx,
    sequence,
    sqrt,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tickdock.functions.numbers import floor_to, is_positive_finite
from tickdock.functions.times import DAY, MINUTE, SECOND
from tickdock.operators.joins import join_lookup
from tickdock.operators.quotes import parse_logged_quotes
from tickdock.plans.models.results import ModelRun, new_run_folder, report_run
from tickdock.session import materialize, scratch_folder
from tickdock.sources.datasets import read_dataset
from tickdock.sources.positions import LOG_POSITION
from tickdock.sources.records import recorded_log

PERIOD = 15 * MINUTE
# About one normally distributed score in 16,000 exceeds this magnitude by chance.
THRESHOLD = 4.0
# Fewer quotes than this may all be late arrivals, so they cannot estimate a venue's delay.
MIN_TIMED_QUOTES = 5
# Approximate clock skew. Smaller delays are compared by difference rather than by ratio.
CLOCK_SKEW_TOLERANCE = SECOND // 10
# A venue has busy and quiet hours, so its baseline rate is the range between these quantiles.
BASELINE_QUANTILES = (0.2, 0.8)
# Lower bound on the relative variation of a venue's rate, however stable its history.
MIN_DISPERSION = 0.05

_SIGNALS = ("rate", "share", "delay", "flaws")
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def _median(value: Column) -> Column:
    return percentile_approx(value, 0.5, 1000)


def venue_periods(
    log: DataFrame, symbols: DataFrame, period: int = PERIOD
) -> DataFrame:
    """Return the quote count, invalid count and median delay per venue and non-empty period."""
    bid = col("bid")
    ask = col("ask")
    log_time_us = unix_micros("log_time")
    has_valid_prices = is_positive_finite(bid) & is_positive_finite(ask)
    is_valid = col("at").isNotNull() & has_valid_prices & (bid <= ask)
    quotes = parse_logged_quotes(log).select(
        *LOG_POSITION.origin,
        "symbol_id",
        "at",
        (~coalesce(is_valid, lit(False))).alias("flawed"),
    )
    venues = symbols.select("symbol_id", "venue")
    delay = when(F.count("at") >= MIN_TIMED_QUOTES, _median(log_time_us - col("at")))
    return (
        join_lookup(
            quotes.distinct(), venues, ["symbol_id"], "inner", LOG_POSITION.columns
        )
        .groupBy("venue", floor_to(log_time_us, period).alias("period"))
        .agg(
            F.count("*").alias("quotes"),
            count_if("flawed").alias("flawed"),
            delay.alias("delay_us"),
        )
    )


def _fill_missing_periods(observed: DataFrame) -> DataFrame:
    """Zero-fill gaps from each venue's first period to the feed's last, and add feed totals."""
    period, day = col("period"), col("day")
    totals = observed.groupBy("period").agg(F.sum("quotes").alias("all_quotes"))
    last_period = lit(observed.agg(F.max(period)).first()[0]).cast("bigint")
    return (
        observed.groupBy("venue")
        .agg(F.min(period).alias("since"))
        .withColumn(
            "day", explode(sequence(floor_to(col("since"), DAY), last_period, lit(DAY)))
        )
        .withColumn("period", explode(sequence(day, day + DAY - 1, lit(PERIOD))))
        .filter(period.between(col("since"), last_period))
        .join(observed, ["venue", "period"], "left")
        .join(totals, "period", "left")
        .fillna(0, ["quotes", "flawed", "all_quotes"])
    )


def _with_estimated_feed_volume(periods: DataFrame) -> DataFrame:
    """Add ``level``: the period's weighted median feed volume implied by venues' baseline shares.

    Unlike the actual total, it is robust to an outage or spike at a single venue.
    """
    share = col("usual_share")
    implied_volume = when(col("quotes") > 0, try_divide("quotes", share))
    median_volume = percentile(implied_volume, 0.5, ceil(100 * sqrt(share)))
    return periods.withColumn("level", median_volume.over(Window.partitionBy("period")))


def _robust_z_scores() -> dict[str, Column]:
    """Return each signal's deviation from its baseline, normalized by its expected noise."""

    def anscombe_residual(observed: Column, expected: Column) -> Column:
        # The square root of a count has roughly constant variance, regardless of its mean.
        return 2 * (sqrt(observed + 0.375) - sqrt(expected + 0.375))

    def stabilize_variance(count: Column) -> Column:
        # The equivalent for overdispersed counts: a square root when small, a logarithm when large.
        return 2 * asinh(col("swing") * sqrt(count + 0.375)) / col("swing")

    quotes = col("quotes")
    delay, baseline_delay = (
        asinh(col(name) / CLOCK_SKEW_TOLERANCE)
        for name in ("delay_us", "usual_delay_us")
    )
    clamped_quotes = least(greatest(quotes, "fewest_quotes"), "most_quotes")
    return {
        "rate": stabilize_variance(quotes) - stabilize_variance(clamped_quotes),
        "share": anscombe_residual(quotes, col("usual_share") * col("level")),
        "delay": (delay - baseline_delay) * sqrt(quotes),
        "flaws": anscombe_residual(col("flawed"), col("usual_flawed_share") * quotes),
    }


def _fit_baselines(periods: DataFrame) -> DataFrame:
    """Fit each venue's baselines as medians over its periods, volume-weighted except for the rate.

    Periods in which the whole feed was empty are excluded, however many there are.
    """
    periods = periods.filter(col("all_quotes") > 0)
    quotes = col("quotes")
    baseline_quotes = col("usual_quotes")

    def weighted_median(value: Column, weight: Column = quotes) -> Column:
        return percentile(value, 0.5, weight)

    baselines = periods.groupBy("venue").agg(
        median(quotes).alias("usual_quotes"),
        percentile(quotes, BASELINE_QUANTILES[0]).alias("fewest_quotes"),
        percentile(quotes, BASELINE_QUANTILES[1]).alias("most_quotes"),
        weighted_median(quotes / col("all_quotes"), col("all_quotes")).alias(
            "usual_share"
        ),
        weighted_median(col("delay_us")).alias("usual_delay_us"),
        weighted_median(try_divide("flawed", quotes)).alias("usual_flawed_share"),
    )
    log_count_sigma = _MAD_TO_SIGMA * median(
        F.abs(log1p(quotes) - log1p(baseline_quotes))
    )
    dispersion = sqrt(
        greatest(log_count_sigma**2 - 1 / (baseline_quotes + 1), lit(MIN_DISPERSION**2))
    )
    baselines = (
        periods.join(baselines, "venue")
        .groupBy(baselines.columns)
        .agg(dispersion.alias("swing"))
    )

    def estimate_scale(name: str, deviation: Column) -> Column:
        sigma = _MAD_TO_SIGMA * weighted_median(F.abs(deviation), col("all_quotes"))
        return greatest(sigma, lit(1.0)).alias(f"{name}_scatter")

    by_venue = _with_estimated_feed_volume(periods.join(baselines, "venue")).groupBy(
        baselines.columns
    )
    return by_venue.agg(
        *(
            estimate_scale(name, deviation)
            for name, deviation in _robust_z_scores().items()
        )
    )


def find_anomalies(
    log: DataFrame, symbols: DataFrame, target: str, threshold: float = THRESHOLD
) -> ModelRun:
    """Fit each venue's baselines, save them as ``norms``, and score all its periods against them.

    A score is a signed distance in robust standard deviations. ``anomalies`` lists the signals
    whose absolute score exceeds ``threshold``, and is empty for a normal period.
    """
    spark = log.sparkSession
    folder = new_run_folder(spark, target, "feed-norms")
    observed = materialize(venue_periods(log, symbols), "venue-periods")
    periods = materialize(_fill_missing_periods(observed), "venue-periods")
    baselines = _fit_baselines(periods)
    baselines.write.parquet((folder / "norms").path)

    saved_baselines = spark.read.schema(baselines.schema).parquet(
        (folder / "norms").path
    )
    scores = {
        f"{n}_score": deviation / col(f"{n}_scatter")
        for n, deviation in _robust_z_scores().items()
    }
    flagged_signals = (
        when(F.abs(f"{name}_score") > threshold, name) for name in _SIGNALS
    )
    scored = (
        _with_estimated_feed_volume(periods.join(saved_baselines, "venue"))
        .withColumns(scores)
        .withColumn("anomalies", concat_ws(",", *flagged_signals))
        .select(
            "venue",
            timestamp_micros("period").alias("period_start"),
            "quotes",
            "flawed",
            "delay_us",
            *scores,
            "anomalies",
            (col("anomalies") != "").alias("is_anomaly"),
        )
    )
    counts = scored.agg(
        F.count("*").alias("periods"), count_if("is_anomaly").alias("flagged")
    )
    return report_run(scored, folder, **counts.first().asDict())


def detect_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each venue's 15-minute periods in the log for anomalous rate, delay and invalid quotes."""
    symbols = read_dataset(spark, data_dir, "market_symbols")
    log = recorded_log(data_dir).read(spark)
    return find_anomalies(log, symbols, scratch_folder(spark, "models")).scored
