"""Plans over download events: granule states, attempt history, load metrics and predictive models."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.times import timestamp_lit
from scenelake.models import downloads as models
from scenelake.models.features import with_attempt_features
from scenelake.models.forecast import forecast_run, get_pending_products
from scenelake.operators import attempts, lifecycle
from scenelake.plans.defaults import FIRST_RUN_DAY, TODAY, TRAINING_END, YESTERDAY
from scenelake.schemas import CATALOGUE_PRODUCT, DOWNLOAD_EVENT, GRANULE
from scenelake.scratch import new_scratch_path, materialize
from scenelake.settings import IN_FLIGHT_LIMIT, RunSettings
from scenelake.sources.tables import read_table


def granule_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each granule's latest state from events that may be late, duplicated or out of order."""
    return lifecycle.get_latest_states(_read_events(spark, data_dir))


def status_backlog_by_day(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = FIRST_RUN_DAY,
    last_day: date = YESTERDAY,
) -> DataFrame:
    """Count granules in each state at the end of each day to track the backlog over time."""
    return lifecycle.compute_daily_backlog(
        _read_events(spark, data_dir), first_day, last_day
    )


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triggered, finished, failed and in-flight downloads per job, and flag completed jobs."""
    progress = attempts.compute_job_progress(
        attempts.aggregate_attempt_states(_read_events(spark, data_dir))
    )
    return progress.select(
        "job_id", "triggered", "finished", "errors", "in_flight", "any_failure", "done"
    )


def download_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair start and end events to build the attempt history of each granule."""
    return attempts.build_attempt_history(_read_attempts(spark, data_dir))


def retry_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure retry effectiveness: the success rate and preceding delay of first, second and later attempts."""
    return attempts.compute_retry_rates(_read_attempts(spark, data_dir))


def chronic_failures(
    spark: SparkSession, data_dir: str, *, min_failures: int = 3
) -> DataFrame:
    """Find granules that keep failing on retry, with their most common error and whether the hub withdrew them."""
    granules, products = (
        read_table(spark, data_dir, table) for table in (GRANULE, CATALOGUE_PRODUCT)
    )
    return attempts.find_failing_granules(
        _read_attempts(spark, data_dir), granules, products, min_failures
    )


def in_flight_peak(
    spark: SparkSession, data_dir: str, *, limit: int = IN_FLIGHT_LIMIT
) -> DataFrame:
    """Check each job's peak download concurrency against the limit."""
    return attempts.compute_peak_concurrency(_read_attempts(spark, data_dir), limit)


def hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed downloads and bytes per hour, with a rolling 24-hour total for capacity planning."""
    return attempts.compute_hourly_throughput(
        _read_attempts(spark, data_dir), read_table(spark, data_dir, CATALOGUE_PRODUCT)
    )


def download_failure_model(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a download failure model, then predict the failure risk of held-out attempts."""
    completed_attempts = models.completed_attempts(_build_features(spark, data_dir))
    test_df, model = _train(
        completed_attempts, models.fit_failure_model, training_end, model_dir
    )
    return models.with_failure_risk(test_df, model).select(
        *attempts.ATTEMPT_KEY, "failed", "risk"
    )


def download_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a download duration model, then predict the duration of held-out successful attempts."""
    timed_attempts = models.timed_attempts(_build_features(spark, data_dir))
    test_df, model = _train(
        timed_attempts, models.fit_duration_model, training_end, model_dir
    )
    return models.with_predicted_seconds(test_df, model).select(
        *attempts.ATTEMPT_KEY, "actual_seconds", "predicted_seconds"
    )


def backlog_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    in_flight: int = IN_FLIGHT_LIMIT,
    failure_model_dir: str | None = None,
    duration_model_dir: str | None = None,
) -> DataFrame:
    """Forecast pending downloads, failures and completion by the cutoff for each day in tonight's run.

    Each model is loaded from its directory if provided, or trained on the full attempt history otherwise.
    """
    features = materialize(_build_features(spark, data_dir))
    model_sources = [
        (
            failure_model_dir,
            lambda: models.fit_failure_model(models.completed_attempts(features)),
        ),
        (
            duration_model_dir,
            lambda: models.fit_duration_model(models.timed_attempts(features)),
        ),
    ]
    failure_model, duration_model = (
        PipelineModel.load(model_dir) if model_dir else fit()
        for model_dir, fit in model_sources
    )
    products, granules = (
        read_table(spark, data_dir, table) for table in (CATALOGUE_PRODUCT, GRANULE)
    )
    settings = RunSettings(today)
    pending_products = get_pending_products(products, granules, features, settings)
    return forecast_run(
        pending_products, failure_model, duration_model, settings, in_flight
    )


def _train(
    examples: DataFrame,
    fit: Callable[[DataFrame], PipelineModel],
    training_end: datetime,
    model_dir: str | None,
) -> tuple[DataFrame, PipelineModel]:
    """Fit and save a model on attempts started before ``training_end``. Return the held-out attempts and the model."""
    examples = materialize(examples)
    is_training = F.col("started_at") < timestamp_lit(training_end)
    model = fit(examples.where(is_training))
    model.save(model_dir or new_scratch_path(examples.sparkSession, "model"))
    return examples.where(~is_training), model


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOWNLOAD_EVENT)


def _read_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return attempts.build_attempts(_read_events(spark, data_dir))


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_attempt_features(
        _read_attempts(spark, data_dir), read_table(spark, data_dir, CATALOGUE_PRODUCT)
    )
