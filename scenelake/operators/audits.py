"""Audit the tracking tables against their constraints, the hub's checksums and the bucket listing."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scenelake.functions.files import (
    base_name,
    checksum_of,
    checksums_match,
    store_location,
)
from scenelake.functions.predicates import any_of, first_matching_label
from scenelake.functions.rules import constraint_violations
from scenelake.functions.times import day_of
from scenelake.operators.joins import Batch, broadcast_if_small
from scenelake.operators.skew import find_hot_keys, salted_join
from scenelake.schemas import GRANULE, STORED_STATUSES, JOB, JOB_LOG, Table

_PLACEHOLDER_KEY = "filename"
_CONSTRAINT_RULES = {"required_null": "null", "bad_enum": "invalid", "too_long": "long"}


def count_rule_violations(
    df: DataFrame, table: Table, extra_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count the rows that violate each rule: the table's constraints, key uniqueness and any ``extra_rules``."""
    checks = [constraint_violations(field) for field in table.fields]
    rules = {
        rule: any_of(check[kind] for check in checks if kind in check)
        for rule, kind in _CONSTRAINT_RULES.items()
    }
    rules.update(extra_rules or {})
    counts = df.agg(
        *(F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items())
    )
    duplicate_keys = df.groupBy(*table.key).count().where(F.col("count") > 1)
    duplicate_count = duplicate_keys.agg(
        F.lit("duplicate_key"), F.coalesce(F.sum("count"), F.lit(0))
    )
    report = counts.unpivot([], None, "rule_name", "violations").union(duplicate_count)
    return report.select(F.lit(table.name).alias("source_table"), "*")


def audit_tables(granules: DataFrame, jobs: DataFrame, job_log: DataFrame) -> DataFrame:
    """Count constraint and consistency violations in the granule, job and job log tables."""
    required_on_success = ("downloaded_at", "checksum", "s3_location")
    granule_rules = {
        "success_incomplete": (F.col("download_status") == "SUCCESS")
        & any_of(map(F.isnull, required_on_success)),
        "time_order": F.col("downloaded_at") < F.col("ingestion_date"),
    }
    job_rules = {
        "success_incomplete": (F.col("status") == "SUCCESS") & F.isnull("end_time"),
        "time_order": F.col("end_time") < F.col("start_time"),
    }
    reports = [
        count_rule_violations(granules, GRANULE, granule_rules),
        count_rule_violations(jobs, JOB, job_rules),
        count_rule_violations(job_log, JOB_LOG),
    ]
    return reduce(DataFrame.unionByName, reports)


def count_orphan_rows(
    granules: DataFrame, job_log: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Count rows that reference a missing job, by table and job ID. Rows are aggregated before the join."""
    job_refs = granules.select(
        F.lit(GRANULE.name).alias("source_table"),
        F.col("downloader_job_id").alias("job_id"),
    )
    job_refs = job_refs.union(job_log.select(F.lit(JOB_LOG.name), "job_id")).where(
        F.col("job_id").isNotNull()
    )
    counts = job_refs.groupBy("source_table", "job_id").agg(
        F.count("*").alias("orphan_rows")
    )
    return counts.join(jobs, counts["job_id"] == jobs["id"], "left_anti")


def count_non_null_values(df: DataFrame) -> DataFrame:
    """Return the total row count and the non-null count for each column."""
    counts = df.agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in df.columns),
    )
    return counts.unpivot("row_count", None, "column_name", "filled_rows").select(
        "column_name", "row_count", "filled_rows"
    )


def summarize_by_day(df: DataFrame, time_column: str) -> DataFrame:
    """Return the row count and the first and last timestamp per date of ``time_column`` (``none`` for nulls)."""
    daily_stats = df.groupBy(day_of(F.col(time_column)).alias("day_label")).agg(
        F.count("*").alias("row_count"),
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
    )
    return daily_stats.withColumn(
        "day_label", F.coalesce(F.col("day_label").cast("string"), F.lit("none"))
    )


def verify_files(files: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each file's size and compare its checksum with the published one. Content is hashed before the join."""
    file_checksums = files.select(
        "uuid",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        checksum_of(F.col("content")).alias("file_checksum"),
    )
    is_match = checksums_match(F.col("file_checksum"), F.col("catalogue_checksum"))
    published = products.select("uuid", F.col("checksum").alias("catalogue_checksum"))
    match_status = (
        F.when(is_match, "MATCH").when(~is_match, "MISMATCH").otherwise("UNKNOWN")
    )
    return file_checksums.join(published, "uuid", "left").withColumn(
        "verdict", match_status
    )


def validate_granule_checksums(granules: DataFrame, products: DataFrame) -> DataFrame:
    """Return the granule table with successful downloads marked validated or INVALID based on published checksums."""
    published = products.select("uuid", F.col("checksum").alias("published"))
    is_match = F.when(
        F.col("download_status") == "SUCCESS",
        checksums_match(F.col("checksum"), F.col("published")),
    )
    updates = {
        "validated": F.coalesce(is_match, "validated"),
        "download_status": F.when(~is_match, "INVALID").otherwise(
            F.col("download_status")
        ),
    }
    return (
        granules.join(published, "uuid", "left").withColumns(updates).drop("published")
    )


def reconcile_bucket(granules: DataFrame, objects: DataFrame) -> DataFrame:
    """Report successful granules with a missing or mismatched object, and objects that no granule references."""
    references = granules.select(
        "uuid", "checksum", "download_status", F.col("s3_location").alias("object_path")
    )
    listing = objects.select(
        "object_path", "size_bytes", F.col("checksum").alias("listed_checksum")
    )
    checks = {
        "NO_LOCATION": F.isnull("object_path"),
        "OBJECT_MISSING": F.isnull("size_bytes"),
        "CHECKSUM_DIFFERS": ~checksums_match(
            F.col("checksum"), F.col("listed_checksum")
        ),
    }
    # Salt the join to handle skew: many granules share null or placeholder locations.
    discrepancies = (
        salted_join(
            references.where(F.col("download_status") == "SUCCESS"),
            listing,
            ["object_path"],
        )
        .select(
            first_matching_label(checks).alias("finding"),
            F.col("uuid").alias("subject"),
            "object_path",
            "size_bytes",
        )
        .where(F.col("finding").isNotNull())
    )
    orphan_objects = listing.join(
        references.select("object_path").distinct(), "object_path", "left_anti"
    )
    return discrepancies.union(
        orphan_objects.select(
            F.lit("UNCLAIMED"), "object_path", "object_path", "size_bytes"
        )
    )


def find_granules_with_lost_objects(
    granules: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find successful granules whose object is MISSING or DAMAGED (matches no checksum recorded for its location)."""
    location = F.col("s3_location")
    downloaded = granules.where(
        (F.col("download_status") == "SUCCESS") & ~is_placeholder(location)
    )
    listing = objects.select(
        F.col("object_path").alias("s3_location"), F.struct("checksum").alias("object")
    )
    hot_keys = find_hot_keys(downloaded, ["s3_location"])
    is_mismatch = checksums_match(
        F.col("checksum"), F.col("object.checksum")
    ).eqNullSafe(False)
    finding = first_matching_label(
        {"MISSING": F.bool_and(F.isnull("object")), "DAMAGED": F.bool_and(is_mismatch)}
    )
    checksum_pairs = salted_join(
        downloaded.select(location, "checksum"), listing, ["s3_location"], hot=hot_keys
    )
    findings = checksum_pairs.groupBy(location).agg(finding.alias("finding")).dropna()
    return salted_join(
        downloaded, broadcast_if_small(findings), ["s3_location"], "inner", hot_keys
    )


def find_key_collisions(
    granules: DataFrame, files: DataFrame, objects: DataFrame, bucket: str
) -> DataFrame:
    """Find locations shared by stored granules with different checksums, and count those the object does not match.

    Objects are keyed by base name, so these granules overwrite each other and at most one version remains. The count
    is null if the object is listed without a checksum.
    """
    stored = granules.where(
        F.col("download_status").isin(*STORED_STATUSES) & F.col("checksum").isNotNull()
    )
    checksum_counts = (
        stored.join(
            files.select(
                "uuid", store_location(bucket, F.col("file_path")).alias("object_path")
            ),
            "uuid",
        )
        .groupBy("object_path", F.lower("checksum").alias("checksum"))
        .agg(F.count("*").alias("granules"))
    )
    listing = objects.select("object_path", F.struct("checksum").alias("object"))
    is_mismatch = F.isnull("object") | ~checksums_match(
        F.col("checksum"), F.col("object.checksum")
    )
    return (
        salted_join(checksum_counts, listing, ["object_path"])
        .groupBy("object_path")
        .agg(
            F.sum("granules").alias("granules"),
            F.count("*").alias("contents"),
            F.sum(is_mismatch.cast("int") * F.col("granules")).alias(
                "overwritten_granules"
            ),
        )
        .where(F.col("contents") > 1)
    )


def is_placeholder(location: Column) -> Column:
    """Return a predicate for locations that end in the placeholder instead of a real object key."""
    return location.endswith(f"/{_PLACEHOLDER_KEY}")


def find_location_repairs(
    granules: DataFrame, files: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find granules with a placeholder key and resolve their actual location where a matching object exists."""
    old_location = F.col("old_location")
    locations = granules.select(
        "uuid", "checksum", F.col("s3_location").alias("old_location")
    )
    placeholders = Batch.of(locations.where(is_placeholder(old_location)))
    expected_location = F.concat(
        F.left(old_location, F.length(old_location) - len(_PLACEHOLDER_KEY)),
        base_name(F.col("file_path")),
    )
    with_file_paths = placeholders.rows.join(
        placeholders.narrow(files.select("uuid", "file_path"), ["uuid"]), "uuid", "left"
    )
    candidates = Batch.of(
        with_file_paths.select(
            *locations.columns, expected_location.alias("object_path")
        )
    )

    listing = objects.select(
        "object_path",
        F.col("checksum").alias("listed_checksum"),
        F.lit(True).alias("listed"),
    )
    is_mismatch = checksums_match(
        F.col("checksum"), F.col("listed_checksum")
    ).eqNullSafe(False)
    is_repairable = F.col("listed").isNotNull() & ~is_mismatch
    new_location = F.when(is_repairable, F.col("object_path")).otherwise(old_location)
    with_objects = candidates.look_up(listing, ["object_path"])
    return with_objects.select(
        "uuid",
        old_location,
        new_location.alias("s3_location"),
        is_repairable.alias("repaired"),
    )
