"""Forecast each symbol's spread for the next minute."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    regr_intercept,
    regr_slope,
    size,
    sqrt,
    struct,
    timestamp_micros,
    try_element_at,
)

from tickdock.functions.numbers import floor_to
from tickdock.functions.times import DAY, MINUTE, to_micros
from tickdock.operators.ordered import with_recent_values
from tickdock.operators.quotes import quote_minute, get_stored_quotes
from tickdock.plans.models.results import (
    DEFAULT_CUTOFF,
    ModelRun,
    new_run_folder,
    report_run,
)
from tickdock.session import materialize, scratch_folder
from tickdock.sources.datasets import read_dataset

BASELINE_SPREAD_MINUTES = 30


def spread_examples(quotes: DataFrame) -> DataFrame:
    """Return the symbol-minutes with a ``log_spread`` for both that minute and the previous one.

    The features use earlier minutes only: ``previous`` is the lag-1 value, and ``usual`` is the
    rolling mean of the symbol's last 30 values, which smooths out single-minute noise.
    """
    relative_spread = (col("ask") - col("bid")) / col("mid")
    minute_spreads = (
        quotes.filter(col("ask") > col("bid"))
        .groupBy("symbol_id", quote_minute().alias("minute"))
        .agg(log(avg(relative_spread)).alias("log_spread"))
        .filter(col("log_spread").isNotNull())
        .withColumn("point", struct("minute", "log_spread"))
    )
    day = floor_to(col("minute"), DAY)
    history = with_recent_values(
        minute_spreads,
        ["symbol_id"],
        "minute",
        day,
        value="point",
        count=BASELINE_SPREAD_MINUTES,
    )
    previous = try_element_at("recent", lit(-1))
    total = aggregate("recent.log_spread", lit(0.0), lambda acc, value: acc + value)
    return history.filter(previous["minute"] == col("minute") - MINUTE).select(
        "symbol_id",
        "minute",
        "log_spread",
        previous["log_spread"].alias("previous"),
        (total / size("recent")).alias("usual"),
    )


def _root_mean_squared_error(prediction: Column) -> Column:
    return sqrt(avg((prediction - col("log_spread")) ** 2))


def fit_spread(
    quotes: DataFrame, target: str, cutoff: datetime = DEFAULT_CUTOFF
) -> ModelRun:
    """Fit a linear model to the minutes before ``cutoff``, save it, and forecast the later ones.

    With no training data, the forecast falls back to the previous value. The quality report has the
    RMSE of the model and of a least-squares baseline fitted on the previous value alone.
    """
    folder = new_run_folder(quotes.sparkSession, target, "spread")
    examples = materialize(spread_examples(quotes), "spread-examples").withColumn(
        "features", array_to_vector(array("previous", "usual"))
    )
    is_train = col("minute") < to_micros(cutoff)
    training = examples.filter(is_train)
    scored = examples.filter(~is_train)
    train_count, slope, intercept = training.agg(
        count("*"),
        coalesce(regr_slope("log_spread", "previous"), lit(1.0)),
        coalesce(regr_intercept("log_spread", "previous"), lit(0.0)),
    ).first()

    if train_count:
        # A small ridge penalty keeps the fit well-defined when the two features are collinear.
        estimator = LinearRegression(
            labelCol="log_spread", predictionCol="forecast", regParam=1e-6
        )
        estimator.fit(training).save((folder / "model").path)
        scored = LinearRegressionModel.load((folder / "model").path).transform(scored)
    else:
        scored = scored.withColumn("forecast", col("previous"))

    metrics = scored.agg(
        count("*").alias("scored_examples"),
        _root_mean_squared_error(col("forecast")).alias("model_rmse"),
        _root_mean_squared_error(col("previous") * slope + intercept).alias(
            "baseline_rmse"
        ),
    )
    minute_start = timestamp_micros("minute").alias("minute_start")
    return report_run(
        scored.select("symbol_id", minute_start, "log_spread", "forecast"),
        folder,
        training_examples=train_count,
        **metrics.first().asDict(),
    )


def forecast_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored quotes before the cutoff, and forecast the spread of each later minute."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    return fit_spread(quotes, scratch_folder(spark, "models")).scored
