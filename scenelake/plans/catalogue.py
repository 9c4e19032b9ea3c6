"""Plans over the hub catalogue: search, tile filtering, title parsing and pending downloads."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.tile_filter import (
    DEFAULT_TILE_FILTER,
    TileFilter,
    matches_tile_filter,
)
from scenelake.operators import access, catalogue
from scenelake.plans.defaults import FIRST_INGESTION_DAY, HUB_URL, YESTERDAY
from scenelake.schemas import CATALOGUE_PRODUCT, GRANULE
from scenelake.settings import LEVEL, PAGE_SIZE, PLATFORM, Collection
from scenelake.sources.tables import read_table

EXAMPLE_TILE_FILTERS = {
    "one_tile": "33XWG",
    "band_e": "E",
    "not_north": "!X,!W",
    "nested": "!(X,!(33X,!33XWG)),!U",
    "everything": "",
}


def catalogue_search(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = PLATFORM,
    level: str = LEVEL,
    tile_filter: TileFilter = DEFAULT_TILE_FILTER,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the daily search results for all days, paginated in feed order."""
    products = catalogue.filter_eligible_products(
        _read_products(spark, data_dir), Collection(platform, level), tile_filter
    )
    return catalogue.build_daily_search_results(products, page_size)


def catalogue_page(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = PLATFORM,
    level: str = LEVEL,
    since: date = FIRST_INGESTION_DAY,
    until: date = YESTERDAY,
    start: int = 100,
    rows: int = 100,
) -> DataFrame:
    """Return one page of results for an ingestion time range. Bounds are inclusive; dates are treated as midnight."""
    products = catalogue.filter_eligible_products(
        _read_products(spark, data_dir), Collection(platform, level), tile_filter=()
    )
    range_filter = {"ingested_at.gte": since, "ingested_at.lte": until}
    matching_products = access.find_all(
        products, range_filter, columns=["uuid", "title", "ingested_at"]
    )
    return access.paginate(matching_products, ["ingested_at", "uuid"], start, rows)


def tile_filter_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the default tile filter, which excludes far-southern tiles, and report the reason for each exclusion."""
    return catalogue.evaluate_tile_filter(_read_products(spark, data_dir))


def tile_filter_custom(
    spark: SparkSession,
    data_dir: str,
    *,
    filters: Mapping[str, TileFilter] = EXAMPLE_TILE_FILTERS,
) -> DataFrame:
    """Select the products matching each named tile filter in a single scan."""
    conditions = {
        name: matches_tile_filter(F.col("title"), tile_filter)
        for name, tile_filter in filters.items()
    }
    return access.label_matches(_read_products(spark, data_dir), conditions).select(
        "filter_name", "uuid"
    )


def title_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse product titles into tile, satellite, level, orbit and timestamps."""
    return catalogue.parse_titles(_read_products(spark, data_dir))


def download_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    platform: str = PLATFORM,
    level: str = LEVEL,
    base_address: str = f"{HUB_URL}/odata/v1",
) -> DataFrame:
    """List eligible products not yet in the granule table, with their download and checksum URLs."""
    eligible_products = catalogue.filter_eligible_products(
        _read_products(spark, data_dir), Collection(platform, level)
    )
    return catalogue.build_manifest(
        eligible_products, read_table(spark, data_dir, GRANULE), base_address
    )


def daily_coverage(
    spark: SparkSession, data_dir: str, *, platform: str = PLATFORM, level: str = LEVEL
) -> DataFrame:
    """Report how many eligible products are stored, failed, pending or unrecorded per ingestion day."""
    eligible_products = catalogue.filter_eligible_products(
        _read_products(spark, data_dir), Collection(platform, level)
    )
    return catalogue.compute_daily_coverage(
        eligible_products, read_table(spark, data_dir, GRANULE)
    )


def duplicate_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate products, linked by matching titles or checksums."""
    return catalogue.find_duplicate_groups(_read_products(spark, data_dir))


def _read_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CATALOGUE_PRODUCT)
