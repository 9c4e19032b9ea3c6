"""Reports on stored granules."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scenelake.functions.files import base_name, checksums_match
from scenelake.functions.text import once
from scenelake.functions.times import day_of, seconds_between
from scenelake.functions.titles import standard_parts
from scenelake.operators.audits import is_placeholder
from scenelake.operators.skew import find_hot_keys, salted_join
from scenelake.operators.windows import with_group_values
from scenelake.schemas import STORED_STATUSES
from scenelake.scratch import materialize

_SCENE_KEY = ["sensed_at", "tile", "satellite", "level_code"]
_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def held_scenes(granules: DataFrame) -> DataFrame:
    """Return stored granules that have a standard title, with the title parsed into columns."""
    stored = granules.where(F.col("download_status").isin(*STORED_STATUSES))
    parsed = stored.select(
        "uuid", "ingestion_date", once(standard_parts(F.col("title"))).alias("parts")
    )
    return parsed.where(F.col("parts").isNotNull()).select(
        "uuid", "ingestion_date", "parts.*"
    )


def compute_revisit_gaps(granules: DataFrame) -> DataFrame:
    """Compute each tile's sensing day count and longest revisit gap. Rows are aggregated by day before the window."""
    daily_counts = (
        held_scenes(granules)
        .groupBy("tile", day_of(F.col("sensed_at")).alias("day"))
        .count()
    )
    gaps = daily_counts.withColumn(
        "gap",
        F.datediff(
            F.lead("day").over(Window.partitionBy("tile").orderBy("day")), "day"
        ),
    )
    gap_sort_key = F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), "day"))
    return gaps.groupBy("tile").agg(
        F.sum("count").alias("granules"),
        F.count("*").alias("sensing_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.max("gap").alias("longest_gap_days"),
        F.min_by("day", gap_sort_key).alias("gap_start"),
    )


def find_superseded_granules(granules: DataFrame) -> DataFrame:
    """Find stored granules for which a more recently processed version of the same scene is also stored."""
    versions = held_scenes(granules).select(
        *_SCENE_KEY, "uuid", "produced_at", "ingestion_date"
    )
    scene_aggs = {
        "current": F.max(F.struct("produced_at", "ingestion_date", "uuid")),
        "version_count": F.count("*"),
    }
    hot_keys = find_hot_keys(granules, _SCENE_KEY, derive=held_scenes)
    return (
        with_group_values(
            materialize(versions) if hot_keys else versions,
            _SCENE_KEY,
            scene_aggs,
            hot_keys,
        )
        .where(F.col("uuid") != F.col("current.uuid"))
        .select(
            "uuid",
            "tile",
            "sensed_at",
            F.col("current.uuid").alias("current_uuid"),
            "version_count",
        )
    )


def find_reclaimable_objects(
    granules: DataFrame, files: DataFrame, objects: DataFrame
) -> DataFrame:
    """Find objects that can be deleted without losing a scene, each with a ``reason``. Does not delete anything.

    A granule is valid if it is stored and the object at its location matches its checksum. An object is SUPERSEDED if
    every granule that references it is valid and has a valid replacement. It is a STRAY_COPY if it is unreferenced and
    has the same checksum as an object that must be retained. Objects that match the file name or checksum of any
    granule that is not valid are excluded, because a later repair or adoption may link that granule to them.
    """
    listing = objects.select(
        "object_path", "size_bytes", F.lower("checksum").alias("listed")
    )
    locations = granules.select(
        "uuid", "download_status", "checksum", F.col("s3_location").alias("object_path")
    )
    object_matches = checksums_match(
        F.col("checksum"), F.col("listed")
    ) & ~is_placeholder(F.col("object_path"))
    is_valid = (
        (F.col("download_status").isin(*STORED_STATUSES) & object_matches)
        .eqNullSafe(True)
        .alias("sound")
    )
    references = materialize(
        salted_join(locations, listing, ["object_path"]).select(
            "uuid", "object_path", "checksum", is_valid
        )
    )

    valid_uuids = references.where("sound").select(F.col("uuid").alias("current_uuid"))
    superseded = salted_join(
        materialize(find_superseded_granules(granules).select("uuid", "current_uuid")),
        valid_uuids,
        ["current_uuid"],
        "semi",
    )
    must_retain = F.bool_or(F.isnull("current_uuid") | ~F.col("sound")).alias("needed")
    retention_flags = (
        references.join(superseded, "uuid", "left")
        .groupBy("object_path")
        .agg(must_retain)
    )
    flagged_objects = materialize(
        listing.join(retention_flags, "object_path", "left").withColumn(
            "key", base_name(F.col("object_path"))
        )
    )
    retained_checksums = flagged_objects.where("needed").select("listed").distinct()
    orphan_copies = salted_join(
        flagged_objects.where(F.isnull("needed")),
        retained_checksums,
        ["listed"],
        "semi",
    )
    reclaimable = materialize(
        flagged_objects.where(~F.col("needed")).unionByName(orphan_copies)
    )

    invalid_references = references.where(~F.col("sound"))
    protected_keys = files.join(invalid_references, "uuid", "semi").select(
        base_name(F.col("file_path")).alias("key")
    )
    for exclusions in (
        protected_keys,
        invalid_references.select(F.lower("checksum").alias("listed")),
    ):
        reclaimable = salted_join(
            reclaimable, exclusions.distinct(), exclusions.columns, "anti"
        )
    reason = (
        F.when(F.isnull("needed"), "STRAY_COPY").otherwise("SUPERSEDED").alias("reason")
    )
    return reclaimable.select("object_path", reason, "size_bytes")


def estimate_latency_percentiles(granules: DataFrame) -> DataFrame:
    """Estimate ingestion-to-download latency percentiles in hours per ingestion day, using mergeable sketches."""
    ingested_at = F.col("ingestion_date")
    downloaded_at = F.col("downloaded_at")
    latency_hours = seconds_between(ingested_at, downloaded_at) / 3600
    daily_stats = (
        granules.where(downloaded_at >= ingested_at)
        .groupBy(day_of(ingested_at).alias("ingestion_day"))
        .agg(
            F.count("*").alias("granules"),
            F.percentile_approx(latency_hours, list(_QUANTILES.values()), 2000).alias(
                "hours"
            ),
        )
    )
    percentiles = (
        F.col("hours")[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return daily_stats.select("ingestion_day", "granules", *percentiles)
