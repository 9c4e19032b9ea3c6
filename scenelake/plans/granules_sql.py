"""DuckDB reference queries for the granule plans."""

from scenelake.plans.shared_sql import standard_titles_cte

_DOWNLOADED_GRANULES = (
    "(SELECT * FROM granule WHERE download_status IN ('SUCCESS', 'ARCHIVED'))"
)

GRANULES_BY_PREDICATE_MAP = """
SELECT filter_name, uuid, ingestion_date, download_status FROM (
    SELECT 'everything' AS filter_name, * FROM granule
    UNION ALL SELECT 'failed', * FROM granule WHERE download_status = 'ERROR'
    UNION ALL SELECT 'unsummed', * FROM granule WHERE download_status = 'SUCCESS' AND checksum IS NULL
    UNION ALL SELECT 'checked', * FROM granule WHERE validated
    UNION ALL SELECT 'open_range', * FROM granule
        WHERE ingestion_date > TIMESTAMP '2021-03-18' AND ingestion_date < TIMESTAMP '2021-04-02'
    UNION ALL SELECT 'closed_range', * FROM granule
        WHERE ingestion_date BETWEEN TIMESTAMP '2021-03-18' AND TIMESTAMP '2021-04-02' AND NOT validated)"""

GRANULE_LIST_ORDERED = """
SELECT row_number() OVER (ORDER BY downloaded_at DESC NULLS FIRST, ingestion_date NULLS LAST, uuid) AS list_rank,
       uuid, title, downloaded_at, ingestion_date
FROM granule WHERE NOT validated"""

GRANULE_FIRST_MATCH = """
WITH firsts AS (
    (SELECT 'oldest_failed' AS request_name, * FROM granule WHERE download_status = 'ERROR'
     ORDER BY ingestion_date NULLS LAST, uuid LIMIT 1)
    UNION ALL (SELECT 'newest_download', * FROM granule WHERE download_status = 'SUCCESS'
               ORDER BY downloaded_at DESC NULLS FIRST, uuid LIMIT 1)
    UNION ALL (SELECT 'first_title', * FROM granule ORDER BY title, uuid LIMIT 1)
    UNION ALL (SELECT 'ingested_today', * FROM granule WHERE ingestion_date >= TIMESTAMP '2021-04-12'
               ORDER BY ingestion_date, uuid LIMIT 1))
SELECT request_name, uuid IS NOT NULL AS has_match, uuid, title, ingestion_date, downloaded_at, download_status
FROM (VALUES ('oldest_failed'), ('newest_download'), ('first_title'), ('ingested_today')) requests(request_name)
LEFT JOIN firsts USING (request_name)"""

GRANULE_LOOKUP_BY_KEYS = """
SELECT k.uuid, g.uuid IS NOT NULL AS is_known, title, download_status, s3_location, downloader_job_id,
       j.status AS job_status, date_handled
FROM (SELECT DISTINCT uuid FROM granule_change WHERE uuid IS NOT NULL) k
LEFT JOIN granule g ON g.uuid = k.uuid LEFT JOIN job j ON j.id = g.downloader_job_id"""

TILE_REVISIT_GAPS = f"""
WITH {standard_titles_cte(_DOWNLOADED_GRANULES)},
days AS (SELECT part.tile AS tile, sensed_at::DATE AS sensed_on, count(*) AS granules FROM standard GROUP BY 1, 2),
gaps AS (SELECT *, lead(sensed_on) OVER (PARTITION BY tile ORDER BY sensed_on) - sensed_on AS gap FROM days)
SELECT tile, sum(granules)::BIGINT AS granules, count(*) AS sensing_days, min(sensed_on) AS first_day,
       max(sensed_on) AS last_day, max(gap)::INT AS longest_gap_days,
       first(sensed_on ORDER BY gap DESC, sensed_on) FILTER (gap IS NOT NULL) AS gap_start
FROM gaps GROUP BY tile"""

SUPERSEDED_GRANULES = f"""
WITH {standard_titles_cte(_DOWNLOADED_GRANULES)}
SELECT uuid, part.tile AS tile, sensed_at,
       first_value(uuid) OVER (scene ORDER BY produced_at DESC, ingestion_date DESC NULLS LAST, uuid DESC)
           AS current_uuid,
       count(*) OVER scene AS version_count
FROM standard WINDOW scene AS (PARTITION BY part.satellite, part.level_code, sensed_at, part.tile)
QUALIFY uuid <> current_uuid"""

# The sorted latencies whose percentiles approx_latency_percentiles estimates.
LATENCIES = """
SELECT ingestion_date::DATE AS ingestion_day, list_sort(list(epoch(downloaded_at - ingestion_date) / 3600)) AS hours
FROM granule WHERE downloaded_at >= ingestion_date GROUP BY 1"""
