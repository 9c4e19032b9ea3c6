"""Expected results of the catalogue plans, expressed in DuckDB SQL."""

from scenelake.plans.shared_sql import PASSES_TILE_FILTER, standard_titles_cte

_COLLECTION_FILTER = "platform_name = 'S2' AND processing_level = 'Level-1C'"
_WANTED_CTE = f"wanted AS (SELECT * FROM catalogue_product WHERE {_COLLECTION_FILTER} AND {PASSES_TILE_FILTER})"

CATALOGUE_SEARCH = f"""
WITH {_WANTED_CTE},
near AS (SELECT *, unnest([ingested_at::DATE - 1, ingested_at::DATE]) AS search_day FROM wanted)
SELECT search_day, uuid, ingested_at,
       row_number() OVER (PARTITION BY search_day ORDER BY ingested_at, uuid) - 1 AS result_index,
       result_index // 30 * 30 AS page_start, count(*) OVER (PARTITION BY search_day) AS total_results
FROM near WHERE ingested_at BETWEEN search_day::TIMESTAMP AND search_day + INTERVAL 1 DAY"""

CATALOGUE_PAGE = f"""
SELECT row_number() OVER (ORDER BY ingested_at, uuid) - 1 AS result_index, uuid, title, ingested_at,
       count(*) OVER () AS total_results
FROM catalogue_product WHERE {_COLLECTION_FILTER} AND ingested_at BETWEEN TIMESTAMP '2021-03-01' AND TIMESTAMP '2021-04-11'
QUALIFY result_index BETWEEN 100 AND 199"""

TILE_FILTER_DEFAULT = f"""
SELECT uuid, {PASSES_TILE_FILTER} AS kept,
       CASE WHEN title LIKE '%T__A%' THEN '!A' WHEN title LIKE '%T__B%' THEN '!B' WHEN title LIKE '%T__C%' THEN '!C'
            WHEN NOT kept THEN '!(E,!23E,!26E)' END AS dropped_by
FROM catalogue_product"""

TILE_FILTER_CUSTOM = """
SELECT 'one_tile' AS filter_name, uuid FROM catalogue_product WHERE title LIKE '%T33XWG%'
UNION ALL SELECT 'band_e', uuid FROM catalogue_product WHERE title LIKE '%T__E%'
UNION ALL SELECT 'not_north', uuid FROM catalogue_product WHERE title NOT LIKE '%T__X%' AND title NOT LIKE '%T__W%'
UNION ALL SELECT 'nested', uuid FROM catalogue_product
    WHERE (title NOT LIKE '%T__X%' OR (title LIKE '%T33X%' AND title NOT LIKE '%T33XWG%')) AND title NOT LIKE '%T__U%'
UNION ALL SELECT 'everything', uuid FROM catalogue_product"""

TITLE_PARTS = rf"""
WITH {standard_titles_cte("catalogue_product")},
tiles AS (SELECT uuid, nullif(regexp_extract(title, '_T(\d\d[A-Z]{{3}})_', 1), '') AS tile FROM catalogue_product)
SELECT uuid, tile, tile[1:2]::INT AS tile_zone, tile[3:3] AS band, tile[4:5] AS square, part.satellite AS satellite,
       part.level_code AS level_code, sensed_at, part.baseline::INT AS baseline, part.orbit::INT AS orbit, produced_at
FROM tiles LEFT JOIN standard USING (uuid)"""

DOWNLOAD_MANIFEST = f"""
WITH {_WANTED_CTE}
SELECT uuid, size_bytes, 'https://hub.example/odata/v1/Products(''' || uuid || ''')/' AS product_link,
       product_link || '$value' AS download_link, product_link || '?$format=json&$select=Checksum' AS checksum_link
FROM wanted WHERE uuid NOT IN (SELECT uuid FROM granule)"""

DAILY_COVERAGE = f"""
WITH {_WANTED_CTE}
SELECT ingested_at::DATE AS ingestion_day, count(*) AS offered,
       count(*) FILTER (download_status IN ('SUCCESS', 'ARCHIVED')) AS held,
       count(*) FILTER (download_status IN ('ERROR', 'INVALID')) AS failed,
       count(download_status) - held - failed AS pending, offered - count(download_status) AS unseen,
       held / offered AS coverage
FROM wanted LEFT JOIN granule USING (uuid) WHERE ingested_at IS NOT NULL GROUP BY 1"""

DUPLICATE_PRODUCT_GROUPS = """
WITH RECURSIVE marks AS (
    SELECT uuid, 'title ' || title AS mark FROM catalogue_product
    UNION ALL
    SELECT uuid, lower(checksum) FROM catalogue_product WHERE regexp_full_match(checksum, '[0-9a-fA-F]{32}')),
stars AS (SELECT uuid, min(uuid) OVER (PARTITION BY mark) AS other FROM marks QUALIFY uuid <> other),
links AS MATERIALIZED (SELECT uuid, other FROM stars UNION SELECT other, uuid FROM stars),
reach AS (
    SELECT uuid AS origin, uuid FROM links GROUP BY uuid HAVING uuid < min(other)
    UNION
    SELECT origin, other FROM reach JOIN links USING (uuid))
SELECT uuid, min(origin) AS group_uuid, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY uuid"""
