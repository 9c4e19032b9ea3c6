"""Generalised linear models of download failure risk and duration.

Both are fitted by weighted least squares, where each pass over the attempts aggregates to one small matrix. A fitted
model is a Spark ML ``PipelineModel`` that includes its feature encoding, so it can be saved and used elsewhere.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.times import seconds_between
from scenelake.models.features import FEATURES

# Log size is encoded as a linear spline with knots at these training quantiles, and is clamped outside their range.
_SIZE_QUANTILES = [0.0, 0.5, 0.9, 0.99, 1.0]
_MAX_FAILURES = 4
_RIDGE = 1e-3

# Round predictions to hide floating-point noise from non-deterministic summation order across tasks.
_DECIMALS = 6


def completed_attempts(features: DataFrame) -> DataFrame:
    """Filter to completed attempts and add a ``failed`` flag."""
    return features.where(F.col("outcome").isNotNull()).withColumn(
        "failed", F.col("outcome") == "ERROR"
    )


def timed_attempts(features: DataFrame) -> DataFrame:
    """Filter to successful attempts with a positive duration and add ``actual_seconds``."""
    successful_df = features.where(
        (F.col("outcome") == "SUCCESS") & (F.col("ended_at") > F.col("started_at"))
    )
    return successful_df.withColumn(
        "actual_seconds", seconds_between(F.col("started_at"), F.col("ended_at"))
    )


def fit_failure_model(history: DataFrame) -> PipelineModel:
    """Fit a failure probability model on the output of ``completed_attempts``."""
    return _fit(
        history, F.col("failed").cast("double"), "binomial", prior_labels=[0.0, 1.0]
    )


def fit_duration_model(history: DataFrame) -> PipelineModel:
    """Fit a duration model on ``timed_attempts``, using a log scale to target the median and dampen stall outliers."""
    return _fit(history, F.log("actual_seconds"), "gaussian", prior_labels=[4.0, 6.0])


def with_failure_risk(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``risk``, the predicted failure probability."""
    return model.transform(features).select(
        *features.columns, F.round("prediction", _DECIMALS).alias("risk")
    )


def with_predicted_seconds(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_seconds``, which is always positive."""
    seconds = F.greatest(F.round(F.exp("prediction"), _DECIMALS // 2), F.lit(0.001))
    return model.transform(features).select(
        *features.columns, seconds.alias("predicted_seconds")
    )


def _fit(
    history: DataFrame, label: Column, family: str, prior_labels: list[float]
) -> PipelineModel:
    """Fit a GLM pipeline. Two low-weight pseudo-observations keep it well defined on empty or constant data."""
    observed_df = history.select(
        *FEATURES, label.alias("label"), F.lit(1.0).alias("weight")
    )
    prior_df = history.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(prior_labels)).alias("label"), F.lit(0.01).alias("weight")
    )
    feature_stages = _build_feature_stages(_size_knots(observed_df))
    training_df = PipelineModel(feature_stages).transform(
        observed_df.unionByName(prior_df, allowMissingColumns=True)
    )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE, tol=1e-3, maxIter=25
    )
    training_df = training_df.select("features", "label", "weight").persist()
    try:
        return PipelineModel([*feature_stages, estimator.fit(training_df)])
    finally:
        training_df.unpersist()


def _size_knots(history: DataFrame) -> list[float]:
    """Compute spline knots as quantiles of ``log_size``, floored to two decimals.

    Uses an exact histogram, which has at most a few thousand bins, because approximate quantiles would depend on
    task completion order.
    """
    histogram = sorted(
        history.dropna(subset="log_size")
        .groupBy(F.floor(F.col("log_size") * 100))
        .count()
        .collect()
    )
    ranks = list(accumulate(count for _, count in histogram))
    bin_indices = (
        {bisect_left(ranks, quantile * ranks[-1]) for quantile in _SIZE_QUANTILES}
        if histogram
        else ()
    )
    return [histogram[index][0] / 100 for index in sorted(bin_indices)]


def _build_feature_stages(
    size_knots: list[float],
) -> list[SQLTransformer | VectorAssembler]:
    """Build stages that assemble one-hot hours, failure count thresholds and size spline terms into a vector."""
    terms = [f"hour = {hour}" for hour in range(24)]
    terms += [f"earlier_failures >= {count}" for count in range(1, _MAX_FAILURES + 1)]
    terms += ["log_size IS NULL"]
    terms += [
        f"least(greatest(log_size - {low}D, 0), {high - low}D)"
        for low, high in zip(size_knots, size_knots[1:])
    ]
    columns = {
        f"term_{index}": f"coalesce(double({term}), 0)"
        for index, term in enumerate(terms)
    }
    select_list = ", ".join(f"{term} AS {name}" for name, term in columns.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(columns), outputCol="features"),
    ]
