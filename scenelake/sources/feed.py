"""Read, write and parse the hub's search feed: stored responses (pages) and the products they list (entries)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.functions.predicates import first_matching_label
from scenelake.functions.text import (
    SENTINEL_KEY,
    allow_duplicate_json_keys,
    regexp_extract_or_null,
    wrap_json,
    parse_json_strict,
    once,
)
from scenelake.schemas import FEED_PAGE
from scenelake.sources.tables import stream_options

_TOTAL_RESULTS_KEY = "opensearch:totalResults"
_ITEM_SCHEMA = "struct<id:string,title:string>"
_DATED_ITEM_SCHEMA = (
    "struct<id:string,title:string,date:array<struct<name:string,content:string>>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_PAGE_LINE_SCHEMA = f"{FEED_PAGE.ddl}, torn_line string"
# Compressed files are not splittable, so each is read by a single task.
_PAGES_PER_FILE = 10_000
_PAGE_FILE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "columnNameOfCorruptRecord": "torn_line",
    "maxStringLen": str(2**31 - 1),
}


def write_page_files(pages: DataFrame, folder: str) -> None:
    """Export stored pages to a new directory as compressed JSON files, one page per line."""
    pages.write.options(**_PAGE_FILE_OPTIONS, maxRecordsPerFile=_PAGES_PER_FILE).json(
        folder, compression="lz4"
    )


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages from JSON files. If they are partitioned by ``query_day``, filtering on it prunes partitions."""
    return _preserve_corrupt_records(
        spark.read.schema(_PAGE_LINE_SCHEMA).options(**_PAGE_FILE_OPTIONS).json(folder)
    )


def stream_page_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream pages from JSON files as they arrive."""
    reader = spark.readStream.schema(_PAGE_LINE_SCHEMA).options(
        **_PAGE_FILE_OPTIONS, **stream_options(spark, files_per_batch)
    )
    return _preserve_corrupt_records(reader.json(folder))


def parse_pages(pages: DataFrame, with_dates: bool = True) -> DataFrame:
    """Add each page's ``verdict``, plus ``total_results`` and ``items`` for USABLE pages.

    The other verdicts are REFUSED (not HTTP 200), BAD_BODY (invalid JSON or no feed object) and NO_RESULTS (missing
    total or entries). Nearly all bodies match the expected schema and are parsed once. The rest, such as a single entry
    instead of an array, are reparsed as variants. Skipping item dates cuts the parsing cost by more than a third.

    ``known_results`` is the search's result count according to any page with a feed: the reported total if present,
    otherwise the count up to and including the page's last item.
    """
    allow_duplicate_json_keys(pages.sparkSession)
    response_body = F.when(F.col("http_status") == 200, F.col("body"))
    item_schema = _DATED_ITEM_SCHEMA if with_dates else _ITEM_SCHEMA
    document_schema = f"struct<feed:struct<`{_TOTAL_RESULTS_KEY}`:string,entry:array<{item_schema}>>,{SENTINEL_KEY}:boolean>"
    envelope_schema = f"{SENTINEL_KEY} array<{document_schema}>, misfit string"
    parsed_json = F.col("declared")
    feed = F.col("feed")
    matches_schema = (
        parsed_json["misfit"].isNull()
        & F.get(parsed_json[SENTINEL_KEY], 1)[SENTINEL_KEY]
    )
    typed_feed = F.get(parsed_json[SENTINEL_KEY], 0)["feed"]
    total = regexp_extract_or_null(feed[_TOTAL_RESULTS_KEY], r"^(\d{1,9})\z").cast(
        "bigint"
    )
    is_usable = total.isNotNull() & feed["entry"].isNotNull()
    item_count = F.array_size(feed["entry"])
    end_offset = F.when(
        item_count > 0, F.col("start_offset").cast("bigint") + item_count
    ).when(feed.isNotNull(), 0)
    verdict_conditions = {
        "USABLE": is_usable,
        "REFUSED": F.col("http_status") != 200,
        "BAD_BODY": feed.isNull(),
        "NO_RESULTS": feed.isNotNull(),
    }
    return (
        pages.withColumn(
            "declared",
            F.from_json(
                wrap_json(response_body), envelope_schema, _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn(
            "feed",
            once(
                F.when(matches_schema, typed_feed).otherwise(
                    _parse_irregular_feed(response_body, item_schema)
                )
            ),
        )
        .select(
            *pages.columns,
            first_matching_label(verdict_conditions).alias("verdict"),
            F.when(is_usable, total).alias("total_results"),
            F.when(is_usable, feed["entry"]).alias("items"),
            F.coalesce(total, end_offset).alias("known_results"),
        )
    )


def is_entry(item: Column) -> Column:
    """Return whether a page item is a valid product entry, with a non-null id and title."""
    return item["id"].isNotNull() & item["title"].isNotNull()


def explode_page_entries(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per entry, including ``ingestion_date`` if they were parsed with dates.

    Invalid items are dropped but still count toward ``entry_index``.
    """
    item = F.col("item")
    items = parsed_pages.select(
        "*", F.posexplode_outer("items").alias("entry_index", "item")
    ).where(is_entry(item))
    entry_columns = [item["id"].alias("uuid"), item["title"].alias("title")]
    if "date" in items.schema["item"].dataType.names:
        entry_columns.append(
            _extract_ingestion_time(item["date"]).alias("ingestion_date")
        )
    return items.select(
        "page_id", "entry_index", "query_day", *entry_columns, "fetched_at"
    )


def _extract_ingestion_time(dates: Column) -> Column:
    """Return an item's first ``ingestiondate`` as a timestamp, or null if it is missing or invalid."""
    first_match = F.get(
        F.filter(dates, lambda date_field: date_field["name"] == "ingestiondate"), 0
    )
    timestamp_str = regexp_extract_or_null(
        first_match["content"],
        r"^((?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{3})?)Z\z",
    )
    return timestamp_str.try_cast("timestamp_ntz")


def _parse_irregular_feed(body: Column, item: str) -> Column:
    """Parse a nonconforming body and normalize its feed to the expected schema. Return null if it has no feed."""

    def normalize_feed(feed: Column) -> Column:
        single_entry = feed["entry"].try_cast(item)
        items = F.coalesce(
            feed["entry"].try_cast(f"array<{item}>"),
            F.when(single_entry.isNotNull(), F.array(single_entry)),
        )
        return F.when(
            feed.isNotNull(),
            F.struct(
                feed[_TOTAL_RESULTS_KEY].alias(_TOTAL_RESULTS_KEY), items.alias("entry")
            ),
        )

    raw_feed = F.try_variant_get(
        parse_json_strict(body),
        "$.feed",
        f"struct<`{_TOTAL_RESULTS_KEY}`:string,entry:variant>",
    )
    return F.get(F.transform(F.array(raw_feed), normalize_feed), 0)


def _preserve_corrupt_records(raw_df: DataFrame) -> DataFrame:
    """Keep each corrupt line of a page file as the body of an unusable page."""
    return raw_df.withColumn("body", F.coalesce("torn_line", "body")).select(
        FEED_PAGE.columns
    )
