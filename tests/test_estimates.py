"""Tests for sketches, clustering and ML models, whose approximate results are checked within a tolerance."""

import math
from datetime import date, datetime, timedelta
from statistics import median

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from scenelake.functions.times import timestamp_lit
from scenelake.models import downloads as models
from scenelake.models.features import with_attempt_features
from scenelake.models.forecast import forecast_run
from scenelake.operators.attempts import build_attempts
from scenelake.operators.error_causes import cluster_errors_by_cause
from scenelake.operators.feed_audit import estimate_distinct_counts
from scenelake.operators.logs import estimate_frequent_errors
from scenelake.plans import (
    downloads,
    feed,
    feed_sql,
    granules,
    granules_sql,
    logs,
    logs_sql,
)
from scenelake.plans.defaults import RUN_START, TRAINING_END
from scenelake.plans.downloads_sql import DOWNLOAD_ATTEMPTS, OUTSTANDING_PRODUCTS
from scenelake.schemas import CATALOGUE_PRODUCT, DOWNLOAD_EVENT, GRANULE, JOB_LOG, Table
from scenelake.settings import RunSettings
from scenelake.sources.literals import create_local_df
from scenelake.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_dicts,
    run_duckdb_query,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = collect_by_key(
        feed.approx_distinct_granules(spark, data_dir), "query_day"
    )
    exact = run_duckdb_query(data_dir, feed_sql.DISTINCT_GRANULES)
    listings = {day: row["listings"] for day, row in estimates.items()}
    assert listings == {row["query_day"]: row["listings"] for row in exact}
    for row in exact:
        for name in ("granules", "tiles", "sweep_granules"):
            assert estimates[row["query_day"]][name] == pytest.approx(
                row[name], rel=0.05, abs=2
            )


def test_large_distinct_counts_are_invariant_to_duplicates_and_row_order(spark):
    day = F.date_add(F.lit(date(2021, 3, 1)), (F.col("id") % 2).cast("int"))
    entries = spark.range(400_000).select(
        day.alias("query_day"), F.hex("id").alias("uuid"), F.lit("").alias("title")
    )
    estimates = estimate_distinct_counts(entries).drop("listings")
    with_duplicates = entries.union(entries.sample(0.3, seed=1)).repartition(7)
    assert_same_rows(
        estimate_distinct_counts(with_duplicates).drop("listings"), estimates
    )
    assert estimates.orderBy(F.desc("query_day")).first()[1:] == pytest.approx(
        (200_000, 0, 400_000), rel=0.05
    )


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = collect_by_key(
        granules.approx_latency_percentiles(spark, data_dir), "ingestion_day"
    )
    exact = {
        row["ingestion_day"]: row["hours"]
        for row in run_duckdb_query(data_dir, granules_sql.LATENCIES)
    }
    assert {day: row["granules"] for day, row in estimates.items()} == {
        day: len(hours) for day, hours in exact.items()
    }
    for day, hours in exact.items():
        for name, quantile in {
            "p50_hours": 0.5,
            "p90_hours": 0.9,
            "p99_hours": 0.99,
        }.items():
            min_rank = max(math.floor((quantile - 0.005) * len(hours)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(hours)) + 1, len(hours))
            assert (
                hours[min_rank - 1] - 1e-9
                <= estimates[day][name]
                <= hours[max_rank - 1] + 1e-9
            )


def test_frequent_errors_include_all_heavy_hitters_and_exclude_rare_errors(
    spark, data_dir
):
    estimates = dict(logs.approx_frequent_errors(spark, data_dir).collect())
    exact = {
        row["message_form"]: row["log_lines"]
        for row in run_duckdb_query(data_dir, logs_sql.ERROR_FORMS)
    }
    total = sum(exact.values())
    assert {
        form for form, count in exact.items() if count >= 0.01 * total
    } <= estimates.keys()
    assert all(
        exact[form] >= 0.005 * total >= abs(count - exact[form])
        for form, count in estimates.items()
    )


def test_frequent_error_is_detected_in_high_cardinality_log(spark):
    rare_summary = F.translate(F.hex("id"), "0123456789", "ghijklmnop")
    summary = F.when(F.col("id") % 100 == 0, "one percent").otherwise(rare_summary)
    log = spark.range(200_000).select(
        F.lit("ERROR").alias("log_level"), summary.alias("summary")
    )
    assert dict(estimate_frequent_errors(log).collect()) == {
        "one percent": pytest.approx(2000, abs=200)
    }
    assert estimate_frequent_errors(log.limit(0)).isEmpty()


def test_saved_granule_prefilter_is_compact_and_has_no_false_negatives(
    spark, data_dir, tmp_path
):
    maybe_known = dict(
        feed.known_granule_prefilter(spark, data_dir, work_dir=str(tmp_path)).collect()
    )
    exact = {
        row["uuid"]: row["is_known"]
        for row in run_duckdb_query(data_dir, feed_sql.KNOWN_GRANULES)
    }
    assert maybe_known.keys() == exact.keys() and all(
        maybe_known[uuid] for uuid, known in exact.items() if known
    )
    false_positive_flags = [
        maybe_known[uuid] for uuid, known in exact.items() if not known
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5
    saved_bytes = sum(
        path.stat().st_size for path in tmp_path.rglob("*") if path.is_file()
    )
    assert saved_bytes <= 4 * read_table(spark, data_dir, GRANULE).count() + 4096


def test_exceptions_are_clustered_by_cause(spark):
    # Synthetic messages and stack traces. Each inner list holds the messages for one cause.
    causes = [
        [
            "store rejects label 'abc'",
            "store rejects label 'xyz'",
            ("store rejects label 'q'; " * 30)[:512],
        ],
        [
            f"worker ran out of memory at {size}"
            for size in ("31 MB", "4096 MB", "2 GB")
        ],
        [
            "cannot open /in/a.zip for reading",
            "cannot open /elsewhere/b.zip for reading",
        ],
        ["store asks to slow down"],
        [None, ""],
    ]
    summaries = [summary for cause in causes for summary in cause] + ["Fetch failed u1"]
    base = {
        "logged_at": datetime(2021, 3, 1),
        "log_level": "ERROR",
        "details": "  at send_part, step 3\n  at main",
    }
    rows = [
        base | {"id": id, "summary": summary} for id, summary in enumerate(summaries)
    ]
    rows[0]["details"] = None
    clusters = collect_dicts(
        cluster_errors_by_cause(create_local_df(spark, JOB_LOG, rows)).orderBy(
            "example_id"
        )
    )
    assert [(row["example_id"], row["log_lines"]) for row in clusters] == [
        (1, 3),
        (3, 3),
        (6, 2),
        (8, 1),
        (9, 2),
    ]
    assert clusters[1]["cause"] == "worker ran out of memory at # <unit>"
    assert {row["usual_frame"] for row in clusters} == {"send_part"}


def test_similar_messages_with_different_causes_form_separate_clusters(spark):
    def make_traceback(function_name):
        """Return a synthetic traceback ending in the given function."""
        return f'Traceback:\n  File "run.py", line 1, in main\n  File "run.py", line 9, in {function_name}\n'

    causes = [
        ("retrying; retrying; disk full", None),
        ("retrying; retrying; permission denied", None),
        ("retrying; " * 50 + "cut off here", None),
        ("upload to the store failed with AccessDenied", make_traceback("upload")),
        ("upload to the store failed with Timeout", make_traceback("upload")),
        ("KeyError: 'title'", make_traceback("parse")),
        ("KeyError: 'bucket'", make_traceback("upload")),
    ]
    base = {"logged_at": datetime(2021, 3, 1), "log_level": "ERROR"}
    rows = [
        base | {"id": id, "summary": text, "details": details}
        for id, (text, details) in enumerate(causes * 2)
    ]
    clusters = cluster_errors_by_cause(create_local_df(spark, JOB_LOG, rows)).select(
        "example_id", "log_lines"
    )
    assert sorted(clusters.collect()) == [(id, 2) for id in range(len(causes))]


def test_few_clusters_cover_all_logged_exceptions(spark, large_dir):
    clusters = collect_by_key(logs.error_cause_clusters(spark, large_dir), "cause")
    exception_filter = (
        "log_level = 'ERROR' AND NOT coalesce(summary, '') LIKE 'Fetch failed %'"
    )
    exception_count = (
        read_table(spark, large_dir, JOB_LOG).where(exception_filter).count()
    )
    assert sum(row["log_lines"] for row in clusters.values()) == exception_count
    assert 8 <= len(clusters) <= 15


def get_holdout_attempts(data_dir):
    attempts = run_duckdb_query(data_dir, DOWNLOAD_ATTEMPTS)
    return [
        row
        for row in attempts
        if row["started_at"] >= TRAINING_END and row["outcome"] != "UNFINISHED"
    ]


def test_failure_model_ranks_holdout_attempts_and_is_reproducible(
    spark, large_dir, tmp_path
):
    scored = downloads.download_failure_model(
        spark, large_dir, model_dir=str(tmp_path / "model")
    )
    expected = [
        (row["job_id"], row["uuid"], row["outcome"] == "ERROR")
        for row in get_holdout_attempts(large_dir)
    ]
    assert sorted(scored.drop("risk").collect()) == sorted(expected)
    labelled = scored.withColumn("label", F.col("failed").cast("double"))
    assert (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(labelled)
        >= 0.75
    )
    assert abs(labelled.agg(F.avg("risk") - F.avg("label")).first()[0]) <= 0.05

    events, products = (
        read_table(spark, large_dir, table)
        for table in (DOWNLOAD_EVENT, CATALOGUE_PRODUCT)
    )
    completed = models.completed_attempts(
        with_attempt_features(build_attempts(events), products)
    )
    is_holdout = F.col("started_at") >= timestamp_lit(TRAINING_END)
    refitted_model = models.fit_failure_model(
        completed.where(~is_holdout).repartition(5, "job_id")
    )
    for model in (PipelineModel.load(str(tmp_path / "model")), refitted_model):
        assert_same_rows(
            models.with_failure_risk(completed.where(is_holdout), model).select(
                scored.columns
            ),
            scored,
        )


def test_duration_model_outperforms_median_baseline(spark, large_dir):
    attempts = run_duckdb_query(large_dir, DOWNLOAD_ATTEMPTS)
    timed_attempts = [
        row
        for row in attempts
        if row["outcome"] == "SUCCESS" and row["duration_seconds"]
    ]
    baseline = median(
        row["duration_seconds"]
        for row in timed_attempts
        if row["started_at"] < TRAINING_END
    )
    scored = downloads.download_duration_model(spark, large_dir).collect()
    assert len(scored) == sum(
        row["started_at"] >= TRAINING_END for row in timed_attempts
    )
    median_abs_error = median(
        abs(row["actual_seconds"] - row["predicted_seconds"]) for row in scored
    )
    assert median_abs_error <= 0.7 * median(
        abs(row["actual_seconds"] - baseline) for row in scored
    )


@pytest.mark.parametrize(
    "training_end",
    [TRAINING_END, datetime(2000, 1, 1)],
    ids=["odd history", "no history"],
)
def test_predictions_stay_in_range_with_edge_case_or_empty_training_data(
    spark, odd_dir, training_end
):
    risks = downloads.download_failure_model(
        spark, odd_dir, training_end=training_end
    ).collect()
    assert risks and all(0 <= row["risk"] <= 1 for row in risks)
    durations = downloads.download_duration_model(
        spark, odd_dir, training_end=training_end
    ).collect()
    assert durations and all(
        0 < row["predicted_seconds"] < math.inf for row in durations
    )


def test_forecast_matches_scoring_each_download_at_its_start_hour(
    spark, large_dir, tmp_path
):
    model_dirs = {
        f"{name}_model_dir": str(tmp_path / name) for name in ("failure", "duration")
    }
    downloads.download_failure_model(
        spark, large_dir, model_dir=model_dirs["failure_model_dir"]
    )
    downloads.download_duration_model(
        spark, large_dir, model_dir=model_dirs["duration_model_dir"]
    )
    forecast = collect_by_key(
        downloads.backlog_forecast(spark, large_dir, in_flight=4, **model_dirs),
        "plan_day",
    )

    schema = Table.of(
        "due",
        uuid="string",
        plan_day="date",
        hour="int",
        earlier_failures="bigint",
        log_size="double",
    )
    backlog = sorted(
        run_duckdb_query(large_dir, OUTSTANDING_PRODUCTS),
        key=lambda product: product["uuid"],
    )
    features = create_local_df(
        spark,
        schema,
        (product | {"hour": hour} for product in backlog for hour in range(24)),
    )
    failure_model, duration_model = map(PipelineModel.load, model_dirs.values())
    scored = models.with_predicted_seconds(
        models.with_failure_risk(features, failure_model), duration_model
    )
    scores = {(row["uuid"], row["hour"]): row for row in scored.collect()}
    clock = RUN_START
    days = RunSettings(RUN_START.date()).days
    assert forecast.keys() == set(days)
    for day in days:
        day_products, row, failures = (
            [product for product in backlog if product["plan_day"] == day],
            forecast[day],
            0,
        )
        for product in day_products:
            score = scores[product["uuid"], clock.hour]
            clock = clock + timedelta(seconds=score["predicted_seconds"] / 4)
            failures = failures + score["risk"]
        assert (row["granules"], row["in_time"]) == (
            len(day_products),
            clock <= RUN_START.replace(hour=23, minute=30),
        )
        assert row["expected_failures"] == pytest.approx(failures, rel=0.05)
        assert abs(row["expected_end"] - clock) < 0.02 * (clock - RUN_START)
    assert clock > RUN_START + timedelta(hours=4)


def test_forecast_for_holdout_run_is_close_to_actuals(spark, large_dir):
    events, products = (
        read_table(spark, large_dir, table)
        for table in (DOWNLOAD_EVENT, CATALOGUE_PRODUCT)
    )
    features = with_attempt_features(build_attempts(events), products)
    is_holdout = F.col("started_at") >= timestamp_lit(TRAINING_END)
    failure_model = models.fit_failure_model(
        models.completed_attempts(features.where(~is_holdout))
    )
    duration_model = models.fit_duration_model(
        models.timed_attempts(features.where(~is_holdout))
    )
    busiest_job_id, _ = (
        features.where(is_holdout)
        .groupBy("job_id")
        .count()
        .orderBy(F.desc("count"))
        .first()
    )
    job_features = features.where(F.col("job_id") == busiest_job_id)
    attempts = job_features.collect()
    start = min(row["started_at"] for row in attempts)
    durations = [
        (row["ended_at"] - row["started_at"]).total_seconds()
        for row in attempts
        if row["ended_at"]
    ]
    elapsed = (max(row["started_at"] for row in attempts) - start).total_seconds()

    settings = RunSettings(start.date(), main_only=True, start_time=start.time())
    backlog = job_features.withColumns(
        {"plan_day": F.lit(settings.default_day), "size_bytes": F.lit(0)}
    )
    [forecast] = forecast_run(
        backlog, failure_model, duration_model, settings, sum(durations) / elapsed
    ).collect()
    assert forecast["expected_seconds"] == pytest.approx(elapsed, rel=0.1)
    assert forecast["expected_failures"] == pytest.approx(
        sum(row["outcome"] == "ERROR" for row in attempts), rel=0.25
    )


def test_features_only_count_failures_known_before_attempt_start(spark):
    minutes_by_job = {1: (5, 0), 2: (10, 30), 3: (20, 25), 4: (30, 40), 5: (50, 60)}
    events = [
        {
            "event_id": 0,
            "uuid": "a",
            "job_id": job_id,
            "status": status,
            "event_time": RUN_START + minute * MINUTE,
        }
        for job_id, minutes in minutes_by_job.items()
        for status, minute in zip(("DOWNLOADING", "ERROR"), minutes)
    ]
    attempts = build_attempts(create_local_df(spark, DOWNLOAD_EVENT, events))
    features = with_attempt_features(
        attempts, create_local_df(spark, CATALOGUE_PRODUCT)
    )
    assert dict(features.select("job_id", "earlier_failures").collect()) == {
        1: 0,
        2: 1,
        3: 1,
        4: 2,
        5: 4,
    }
