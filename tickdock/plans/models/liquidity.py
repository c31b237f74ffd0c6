"""Cluster symbol-days into liquidity classes by quote count and relative spread."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from tickdock.functions.times import utc_day
from tickdock.operators.quotes import get_stored_quotes
from tickdock.plans.models.results import ModelRun, new_run_folder, report_run
from tickdock.session import materialize, scratch_folder
from tickdock.sources.datasets import read_dataset

NUM_CLUSTERS = 4
NUM_RESTARTS = 8
MIN_QUOTES = 5

_FEATURES = ("log_quotes", "log_spread")


def symbol_days(quotes: DataFrame) -> DataFrame:
    """Return the logarithms of each symbol-day's quote count and mean relative spread."""
    relative_spread = (col("ask") - col("bid")) / col("mid")
    count = F.count("*")
    return (
        quotes.filter(col("ask") > col("bid"))
        .groupBy("symbol_id", utc_day(col("at")).alias("quote_day"))
        .agg(
            log(when(count >= MIN_QUOTES, count)).alias("log_quotes"),
            log(avg(relative_spread)).alias("log_spread"),
        )
        .dropna()
    )


def _compute_scaling_params(points: DataFrame) -> dict[str, dict[str, float]]:
    """Return each feature's mean and unit-variance scale factor (0 for a constant feature)."""

    def scaling_stats(name: str) -> Column:
        factor = when(F.min(name) < F.max(name), 1 / stddev_pop(name)).otherwise(0.0)
        return struct(avg(name).alias("mean"), factor.alias("factor")).alias(name)

    return points.agg(*map(scaling_stats, _FEATURES)).first().asDict(recursive=True)


def _fit_best_kmeans(scaled: DataFrame) -> KMeansModel:
    """Return the best of several parallel k-means fits, since one may reach a poor local optimum."""

    @inheritable_thread_target(scaled.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(k=NUM_CLUSTERS, seed=seed, tol=1e-2).fit(scaled)

    with ThreadPoolExecutor(NUM_RESTARTS) as pool:
        return min(
            pool.map(fit, range(NUM_RESTARTS)),
            key=lambda model: model.summary.trainingCost,
        )


def fit_liquidity_classes(quotes: DataFrame, target: str) -> ModelRun:
    """Assign each symbol-day a ``cluster_no``, starting at 0 for the tightest spreads.

    The scaling parameters and cluster centroids are saved as ``classes.json``.
    """
    folder = new_run_folder(quotes.sparkSession, target, "liquidity")
    points = materialize(symbol_days(quotes), "symbol-days")
    if points.isEmpty():
        return report_run(points.withColumn("cluster_no", lit(0)), folder, classes=0)

    scaling = _compute_scaling_params(points)
    features = [
        (col(name) - params["mean"]) * params["factor"]
        for name, params in scaling.items()
    ]
    scaled = points.withColumn("features", array_to_vector(array(*features)))
    model = _fit_best_kmeans(scaled)
    assigned = model.transform(scaled)
    means = assigned.groupBy("prediction").agg(
        *(avg(name).alias(name) for name in _FEATURES)
    )
    clusters = sorted(
        means.take(NUM_CLUSTERS), key=lambda row: (row.log_spread, row.log_quotes)
    )

    centroids = [{name: row[name] for name in _FEATURES} for row in clusters]
    (folder / "classes.json").write_text(
        json.dumps({"scaling": scaling, "centres": centroids})
    )
    cluster_rank = array_position(
        lit([row.prediction for row in clusters]), col("prediction")
    )
    return report_run(
        assigned.select(
            *points.columns, (cluster_rank - 1).cast("int").alias("cluster_no")
        ),
        folder,
        classes=len(clusters),
        squared_distance=model.summary.trainingCost,
    )


def cluster_symbol_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the symbol-days of the stored quotes into four liquidity classes."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    return fit_liquidity_classes(quotes, scratch_folder(spark, "models")).scored
