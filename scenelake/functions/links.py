"""URL builders for the hub's paginated daily search and product endpoints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from scenelake.functions.tile_filter import (
    DEFAULT_TILE_FILTER,
    FilterNode,
    TileFilter,
    parse_tile_filter,
)
from scenelake.settings import LEVEL, PAGE_SIZE, PLATFORM

# Clause templates in the hub's query syntax, and fixed search parameters.
_PRODUCT_CLAUSE = "(platformname:{platform}) AND (processinglevel:{level})"
_DATE_RANGE_CLAUSE = "ingestiondate:[%sT00:00:00Z TO %sT00:00:00Z]"
_BAND_CLAUSE = "(filename:*T??{}*)"
_TILE_CLAUSE = "(filename:*T{}*)"
_MATCH_ALL_CLAUSE = "(filename:*)"
_PARAMETERS = "format=json&orderby=ingestiondate+asc"


@dataclass(frozen=True)
class SearchQuery:
    """Hub search criteria. Each search covers one ingestion day, in pages of ``page_size`` products."""

    platform: str = PLATFORM
    level: str = LEVEL
    tile_filter: TileFilter = DEFAULT_TILE_FILTER
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        if self.page_size < 1:
            raise ValueError(
                f"a page must hold at least one product, not {self.page_size}"
            )

    def text(self, day: Column) -> Column:
        """Build the search expression for ``day`` in the hub's query syntax."""
        date_range = F.format_string(
            _DATE_RANGE_CLAUSE, day.cast("string"), F.date_add(day, 1).cast("string")
        )
        tile_clauses = (
            F.lit(_build_clause(item))
            for item in parse_tile_filter(self.tile_filter).members
        )
        return F.concat_ws(
            " AND ",
            F.lit(_PRODUCT_CLAUSE.format(platform=self.platform, level=self.level)),
            date_range,
            *tile_clauses,
        )

    def link(self, search_url: str, day: Column, start_offset: Column) -> Column:
        """Build the URL for one page of results for ``day``, using the search endpoint ``search_url``."""
        url_prefix = F.lit(f"{search_url}?{_PARAMETERS}&rows={self.page_size}&start=")
        return F.concat(
            url_prefix,
            start_offset.cast("string"),
            F.lit("&q="),
            F.url_encode(self.text(day)),
        )


def product_links(uuid: Column, base_url: str) -> dict[str, Column]:
    """Build the OData URLs for a product, its content and its published checksum."""
    product_url = F.concat(
        F.lit(f"{base_url.rstrip('/')}/Products('"), uuid, F.lit("')/")
    )
    return {
        "product_link": product_url,
        "download_link": F.concat(product_url, F.lit("$value")),
        "checksum_link": F.concat(product_url, F.lit("?$format=json&$select=Checksum")),
    }


def _build_clause(item: FilterNode) -> str:
    match item:
        case FilterNode(negated=True):
            return "NOT" + _build_clause(FilterNode(item.word, item.members))
        case FilterNode(word="", members=()):
            return _MATCH_ALL_CLAUSE
        case FilterNode(word=""):
            return f"({' AND '.join(map(_build_clause, item.members))})"
        case _:
            return (_BAND_CLAUSE if item.is_band else _TILE_CLAUSE).format(item.word)
