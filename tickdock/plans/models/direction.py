"""Predict the direction of a symbol's next mid-price move from order book features."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, when

from tickdock.functions.numbers import is_positive_finite, parse_json_number
from tickdock.functions.times import MINUTE, to_micros
from tickdock.operators.joins import sample_rows
from tickdock.operators.ordered import (
    with_running_values,
    last_before,
    next_value,
    time_block,
)
from tickdock.operators.quotes import get_stored_quotes
from tickdock.plans.models.results import (
    DEFAULT_CUTOFF,
    ModelRun,
    new_run_folder,
    report_run,
)
from tickdock.session import materialize, scratch_folder
from tickdock.sources.datasets import read_dataset

HORIZON = MINUTE


def direction_examples(quotes: DataFrame) -> DataFrame:
    """Label quotes with valid sizes whose next quote comes within a minute at a different mid.

    The features have no look-ahead: ``imbalance`` is the bid's share of the total size, and
    ``last_move`` is the sign of the change from the previous mid.
    """
    sizes = [
        parse_json_number(col(size)).alias(size) for size in ("bid_size", "ask_size")
    ]
    mid = col("mid")
    bid_size = col("bid_size")
    ask_size = col("ask_size")
    quotes_with_lag_lead = with_running_values(
        quotes.select("row_key", "symbol_id", "at", "tick", "mid", *sizes),
        ["symbol_id"],
        ["tick"],
        time_block(sample_rows(quotes)),
        previous_mid=last_before(mid),
        next_mid=next_value(mid),
        next_at=next_value(col("at")),
    )
    moves_within_horizon = (col("next_at") - col("at") <= HORIZON) & (
        col("next_mid") != mid
    )
    last_move = when(mid > col("previous_mid"), 1.0).when(
        mid < col("previous_mid"), -1.0
    )
    return quotes_with_lag_lead.filter(
        moves_within_horizon
        & is_positive_finite(bid_size)
        & is_positive_finite(ask_size)
    ).select(
        "row_key",
        "symbol_id",
        "at",
        "next_at",
        (col("next_mid") > mid).cast("double").alias("label"),
        (bid_size / (bid_size + ask_size)).alias("imbalance"),
        last_move.otherwise(0.0).alias("last_move"),
    )


def fit_direction(
    quotes: DataFrame, target: str, cutoff: datetime = DEFAULT_CUTOFF
) -> ModelRun:
    """Fit a logistic regression to the moves before ``cutoff``, save it, and score the later ones.

    If the training set lacks either class, no model is fitted and every probability is 0.5. The
    quality report has the ROC AUC of the model and of an imbalance-only baseline.
    """
    folder = new_run_folder(quotes.sparkSession, target, "mid-direction")
    examples = materialize(direction_examples(quotes), "direction-examples").withColumn(
        "features", array_to_vector(array("imbalance", "last_move"))
    )
    is_train = col("next_at") < to_micros(cutoff)
    is_test = col("at") >= to_micros(cutoff)
    train_count, positive_count, test_count = examples.agg(
        count_if(is_train), count_if(is_train & (col("label") == 1)), count_if(is_test)
    ).first()

    scored = examples.filter(is_test).withColumn("probability", lit(0.5))
    if 0 < positive_count < train_count:
        # This L1 penalty drops a feature whose coefficient is within two standard errors of zero.
        estimator = LogisticRegression(
            regParam=1 / math.sqrt(train_count),
            elasticNetParam=1.0,
            tol=1e-4,
            probabilityCol="chances",
        )
        estimator.fit(examples.filter(is_train)).save((folder / "model").path)
        scored = LogisticRegressionModel.load((folder / "model").path).transform(scored)
        scored = scored.withColumn("probability", vector_to_array(col("chances"))[1])

    def compute_auc(score_col: str) -> float | None:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        return evaluator.evaluate(scored) if test_count else None

    went_up = (col("label") == 1).alias("went_up")
    return report_run(
        scored.select("row_key", "symbol_id", went_up, "probability"),
        folder,
        training_examples=train_count,
        scored_examples=test_count,
        model_auc=compute_auc("probability"),
        baseline_auc=compute_auc("imbalance"),
    )


def predict_mid_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored quotes before the cutoff, and predict each later one's up-move probability."""
    quotes = get_stored_quotes(read_dataset(spark, data_dir, "keyed_store"))
    return fit_direction(quotes, scratch_folder(spark, "models")).scored
