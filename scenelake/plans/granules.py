"""Queries on the granule table: filters, ordered lists, lookups and archive reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from scenelake.functions.predicates import OrderBy, PredicateMap, build_predicate
from scenelake.operators import access, archive
from scenelake.operators.job_reports import with_first_job
from scenelake.plans.defaults import FIRST_BULK_DAY, SECOND_BULK_DAY, TODAY
from scenelake.schemas import GRANULE, GRANULE_CHANGE, JOB
from scenelake.sources.tables import read_table

EXAMPLE_PREDICATE_MAPS = {
    "everything": {},
    "failed": {"download_status": "ERROR"},
    "unsummed": {"download_status": "SUCCESS", "checksum": None},
    "checked": {"validated": True},
    "open_range": {
        "ingestion_date.ge": FIRST_BULK_DAY,
        "ingestion_date.le": SECOND_BULK_DAY,
    },
    "closed_range": {
        "ingestion_date.gte": FIRST_BULK_DAY,
        "ingestion_date.lte": SECOND_BULK_DAY,
        "validated": False,
    },
}
EXAMPLE_REQUESTS = {
    "oldest_failed": ({"download_status": "ERROR"}, "ingestion_date"),
    "newest_download": ({"download_status": "SUCCESS"}, [("downloaded_at", "desc")]),
    "first_title": ({}, "title"),
    "ingested_today": ({"ingestion_date.gte": TODAY}, "ingestion_date"),
}
NOT_VALIDATED = {"validated": False}


def granules_by_predicate_map(
    spark: SparkSession,
    data_dir: str,
    *,
    predicate_maps: Mapping[str, PredicateMap] = EXAMPLE_PREDICATE_MAPS,
) -> DataFrame:
    """Filter granules by named predicate maps in a single scan."""
    conditions = {
        name: build_predicate(predicates, GRANULE.columns)
        for name, predicates in predicate_maps.items()
    }
    labelled_df = access.label_matches(_read_granules(spark, data_dir), conditions)
    return labelled_df.select(
        "filter_name", "uuid", "ingestion_date", "download_status"
    )


def granule_list_ordered(
    spark: SparkSession,
    data_dir: str,
    *,
    where: PredicateMap = NOT_VALIDATED,
    order_by: OrderBy = (("downloaded_at", "desc"), "ingestion_date"),
    columns: Sequence[str] = ("uuid", "title", "downloaded_at", "ingestion_date"),
) -> DataFrame:
    """Return the selected columns of all matching granules, ranked in the requested sort order."""
    return access.find_ranked(
        _read_granules(spark, data_dir), where, _with_uuid_tiebreaker(order_by), columns
    )


def granule_first_match(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, tuple[PredicateMap, OrderBy]] = EXAMPLE_REQUESTS,
) -> DataFrame:
    """For each named request, return whether any granule matches and the first match in its sort order."""
    deterministic_requests = {
        name: (where, _with_uuid_tiebreaker(order_by))
        for name, (where, order_by) in requests.items()
    }
    output_columns = [
        "uuid",
        "title",
        "ingestion_date",
        "downloaded_at",
        "download_status",
    ]
    return access.find_first_matches(
        _read_granules(spark, data_dir), deterministic_requests, output_columns
    )


def granule_lookup_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the granules referenced by pending change requests, and join each to the job that discovered it."""
    keys_df = read_table(spark, data_dir, GRANULE_CHANGE).select("uuid")
    result_df = with_first_job(
        access.find_by_keys(_read_granules(spark, data_dir), keys_df),
        read_table(spark, data_dir, JOB),
    )
    return result_df.select(
        "uuid",
        "is_known",
        "title",
        "download_status",
        "s3_location",
        "downloader_job_id",
        "job_status",
        "date_handled",
    )


def tile_revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archive coverage per tile: the number of sensing days and the longest revisit gap."""
    return archive.compute_revisit_gaps(_read_granules(spark, data_dir))


def superseded_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloaded granules for which a newer processing version of the same scene was also downloaded."""
    return archive.find_superseded_granules(_read_granules(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the latency from hub ingestion to download, per ingestion day."""
    return archive.estimate_latency_percentiles(_read_granules(spark, data_dir))


def _read_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, GRANULE)


def _with_uuid_tiebreaker(order_by: OrderBy) -> OrderBy:
    return [order_by, "uuid"] if isinstance(order_by, str) else [*order_by, "uuid"]
