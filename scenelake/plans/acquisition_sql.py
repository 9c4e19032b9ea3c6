"""Expected results of the acquisition plans, expressed in DuckDB SQL."""

from scenelake.plans.shared_sql import (
    FILES_CTE,
    PASSES_TILE_FILTER,
    WANTED_ENTRIES_CTE,
    offers_cte,
)

_RUN_DAYS_CTE = """
run_days AS (
    SELECT n::INT AS run_order, if(n = 0, DATE '2021-04-09', DATE '2021-03-24' + n::INT) AS query_day
    FROM range(16) t(n))"""


def _outcome_sql(bucket: str, fetch_condition: str = "true") -> str:
    """Return SQL expressions for a feed entry's post-run status, checksum and S3 location."""
    return f"""
       CASE WHEN NOT ({fetch_condition}) THEN stored_status WHEN file_checksum IS NULL THEN 'ERROR'
            ELSE 'SUCCESS' END AS download_status,
       if({fetch_condition} AND file_checksum IS NOT NULL, file_checksum, stored_checksum) AS checksum,
       if({fetch_condition} AND file_checksum IS NOT NULL, '{bucket}/' || base_name, stored_location) AS s3_location"""


ACQUIRE_DEFAULT_DAY = f"""
WITH {offers_cte("query_day = DATE '2021-04-09'")}, {FILES_CTE}
SELECT uuid, title, ingestion_date, decision, {_outcome_sql("scene-store", "decision <> 'SKIP'")}
FROM offers LEFT JOIN files USING (uuid)"""

ACQUIRE_TRIAL_BUDGET = f"""
WITH {offers_cte("query_day = DATE '2021-04-02'")}, {FILES_CTE}
SELECT uuid, (row_number() OVER (ORDER BY ingestion_date, uuid))::INT AS fetch_rank, decision, {_outcome_sql("trial-store")}
FROM offers LEFT JOIN files USING (uuid) WHERE decision <> 'SKIP' QUALIFY fetch_rank <= 100"""

ACQUIRE_WITH_REPEAT = f"""
WITH {offers_cte("query_day = DATE '2021-04-02'")}, {FILES_CTE}
SELECT uuid, stored_status AS previous_status, {_outcome_sql("trial-store")},
       lower(file_checksum) <> lower(stored_checksum) AS content_changed
FROM offers LEFT JOIN files USING (uuid)"""

ACQUIRE_WITH_BACKFILL = f"""
WITH {WANTED_ENTRIES_CTE}, {FILES_CTE}, {_RUN_DAYS_CTE},
turns AS (
    SELECT query_day, file_checksum IS NOT NULL AS readable,
           CASE WHEN row_number() OVER (PARTITION BY uuid ORDER BY run_order) = 1
                  OR download_status NOT IN ('ERROR', 'INVALID') THEN download_status
                WHEN file_checksum IS NULL THEN 'ERROR' ELSE 'SUCCESS' END AS status_by_then
    FROM (SELECT DISTINCT query_day, uuid FROM wanted)
    JOIN run_days USING (query_day) LEFT JOIN granule USING (uuid) LEFT JOIN files USING (uuid)),
decided AS (
    SELECT *, CASE WHEN status_by_then IS NULL THEN 'INSERT' WHEN status_by_then IN ('ERROR', 'INVALID') THEN 'RETRY'
                   ELSE 'SKIP' END AS decision
    FROM turns)
SELECT query_day, run_order, count(*) FILTER (decision = 'INSERT') AS inserted,
       count(*) FILTER (decision = 'RETRY') AS retried, count(*) FILTER (decision = 'SKIP') AS skipped,
       count(*) FILTER (decision <> 'SKIP' AND readable) AS succeeded,
       count(*) FILTER (decision <> 'SKIP' AND NOT readable) AS failed, failed > 0 AS any_failure
FROM run_days LEFT JOIN decided USING (query_day) GROUP BY query_day, run_order"""

# The granule table after acquire_all_days, excluding the run-specific downloaded_at and downloader_job_id columns.
GRANULES_AFTER_CATCH_UP = f"""
WITH {offers_cte()}, {FILES_CTE},
fetched AS (
    SELECT uuid, title, ingestion_date, {_outcome_sql("scene-store")}
    FROM offers LEFT JOIN files USING (uuid) WHERE decision <> 'SKIP')
SELECT uuid, coalesce(g.title, f.title) AS title,
       if(g.title IS NULL, f.ingestion_date, g.ingestion_date) AS ingestion_date,
       coalesce(f.checksum, g.checksum) AS checksum,
       coalesce(g.validated AND f.download_status IS DISTINCT FROM 'SUCCESS', false) AS validated,
       coalesce(f.s3_location, g.s3_location) AS s3_location,
       coalesce(f.download_status, g.download_status) AS download_status
FROM granule g FULL JOIN fetched f USING (uuid)"""

ACQUIRE_RESTART_AFTER_STOP = f"""
WITH {offers_cte()}, {FILES_CTE}
SELECT query_day, count(*) AS admitted, count(file_size) AS succeeded, count(*) - count(file_size) AS failed,
       coalesce(sum(file_size), 0)::BIGINT AS fetched_bytes
FROM offers LEFT JOIN files USING (uuid) WHERE decision <> 'SKIP' GROUP BY query_day"""

BACKFILL_PLAN = f"""
WITH {_RUN_DAYS_CTE}
SELECT query_day AS plan_day, run_order, (SELECT count(*) FROM job WHERE date_handled = query_day) AS job_count,
       NOT EXISTS (SELECT 1 FROM job WHERE date_handled = query_day AND status = 'SUCCESS') AS lacks_success,
       (SELECT count(*) FROM granule
        WHERE ingestion_date::DATE = query_day AND download_status IN ('ERROR', 'INVALID')) AS retry_granules,
       (SELECT count(*) FROM granule
        WHERE ingestion_date::DATE = query_day AND download_status IN ('NOT_STARTED', 'DOWNLOADING')) AS stuck_granules
FROM run_days"""

TRANSFER_VERIFIED = f"""
WITH {FILES_CTE}
SELECT uuid, CASE WHEN file_checksum IS NULL THEN 'ERROR' WHEN lower(checksum) <> lower(file_checksum) THEN 'INVALID'
                  ELSE 'SUCCESS' END AS outcome,
       file_size AS size_bytes, file_checksum AS checksum,
       coalesce(lower(p.checksum) = lower(file_checksum), false) AS validated,
       CASE outcome WHEN 'SUCCESS' THEN 'scene-store/' || base_name END AS s3_location,
       CASE WHEN base_name IS NULL THEN 'the product has no file' WHEN outcome = 'ERROR' THEN 'the file cannot be read'
            WHEN outcome = 'INVALID' THEN 'the file fails the published checksum' END AS error_message
FROM catalogue_product p LEFT JOIN files USING (uuid)
WHERE uuid NOT IN (SELECT uuid FROM granule WHERE download_status IN ('SUCCESS', 'ARCHIVED'))"""

UPLOAD_FINISHED_DOWNLOADS = f"""
WITH {FILES_CTE}
SELECT uuid, if(file_size IS NULL, 'FAILED', 'STORED') AS outcome, file_size AS size_bytes, file_checksum AS checksum,
       CASE outcome WHEN 'STORED' THEN 'scene-store/' || base_name END AS s3_location,
       CASE WHEN uuid IN (SELECT uuid FROM granule) THEN if(file_size IS NULL, 'ERROR', 'SUCCESS')
       END AS download_status
FROM files"""

RESUME_STUCK_GRANULES = f"""
WITH {FILES_CTE},
stuck AS (
    SELECT g.*, file_checksum, p.checksum AS published, 'scene-store/' || base_name AS target,
           CASE WHEN lower(o.checksum) = lower(p.checksum) THEN 'ADOPTED'
                WHEN file_checksum IS NOT NULL THEN 'FETCHED' ELSE 'FAILED' END AS recovery
    FROM granule g LEFT JOIN files USING (uuid) LEFT JOIN catalogue_product p USING (uuid)
    LEFT JOIN bucket_object o ON o.object_path = 'scene-store/' || base_name
    WHERE download_status IN ('NOT_STARTED', 'DOWNLOADING')
      AND NOT EXISTS (SELECT 1 FROM download_event e WHERE e.uuid = g.uuid AND event_time >= TIMESTAMP '2021-04-11'))
SELECT uuid, recovery, if(recovery = 'FAILED', 'ERROR', 'SUCCESS') AS download_status,
       CASE recovery WHEN 'ADOPTED' THEN upper(published) WHEN 'FETCHED' THEN file_checksum ELSE checksum
       END AS checksum,
       if(recovery = 'FAILED', s3_location, target) AS s3_location
FROM stuck"""

CLOSE_OPEN_JOBS = """
WITH jobs AS (SELECT *, start_time::DATE + TIME '23:30' AS cutoff_at, TIMESTAMP '2021-04-11 22:00' AS now FROM job),
considered AS (
    SELECT e.* FROM download_event e JOIN jobs j ON j.id = e.job_id
    WHERE j.status = 'STARTED' AND event_time <= cutoff_at AND event_time <= now),
unfinished AS (
    SELECT job_id, uuid FROM considered WHERE status = 'DOWNLOADING' AND uuid IS NOT NULL
    EXCEPT SELECT job_id, uuid FROM considered WHERE status IN ('SUCCESS', 'ERROR')),
complete AS (
    SELECT job_id AS id, max(event_time) AS done_at FROM considered WHERE job_id NOT IN (SELECT job_id FROM unfinished)
    GROUP BY job_id HAVING bool_or(status = 'FEED_END'))
SELECT id, status AS previous_status,
       CASE WHEN done_at IS NOT NULL THEN 'SUCCESS' WHEN status = 'STARTED' AND cutoff_at <= now THEN 'FAILED'
            ELSE status END AS status,
       coalesce(done_at, end_time) AS end_time
FROM jobs LEFT JOIN complete USING (id)"""

RESTORE_LOST_OBJECTS = f"""
WITH {FILES_CTE},
booked AS (
    SELECT g.*, CASE WHEN object_path IS NULL THEN 'MISSING'
                     WHEN bool_and(coalesce(lower(g.checksum) <> lower(o.checksum), false))
                          OVER (PARTITION BY s3_location) THEN 'DAMAGED' END AS finding
    FROM granule g LEFT JOIN bucket_object o ON object_path = s3_location
    WHERE download_status = 'SUCCESS' AND NOT ends_with(s3_location, '/filename')),
fetched AS (
    SELECT b.*, file_checksum,
           CASE WHEN file_checksum IS NULL THEN 'ERROR' WHEN lower(p.checksum) <> lower(file_checksum) THEN 'INVALID'
                WHEN s3_location NOT LIKE '_%/_%' THEN 'ERROR' ELSE 'SUCCESS' END AS outcome
    FROM booked b LEFT JOIN files USING (uuid) LEFT JOIN catalogue_product p USING (uuid) WHERE finding IS NOT NULL)
SELECT uuid, finding, outcome AS download_status, if(outcome = 'SUCCESS', file_checksum, checksum) AS checksum,
       s3_location
FROM fetched"""

# Notifications from a run over the default collections, excluding the run-specific job IDs and timestamps.
COLLECTION_NOTIFICATIONS = f"""
WITH {FILES_CTE},
fetched AS (
    SELECT uuid, platform_name, processing_level, (ingested_at - INTERVAL 1 MICROSECOND)::DATE AS date_handled,
           file_checksum, if(download_status IS NULL, ['NOT_STARTED'], [])
                          || ['DOWNLOADING', if(file_checksum IS NULL, 'ERROR', 'SUCCESS')] AS statuses
    FROM catalogue_product LEFT JOIN (SELECT uuid, download_status FROM granule) USING (uuid)
    LEFT JOIN files USING (uuid)
    WHERE platform_name || '/' || processing_level IN ('S2/Level-1C', 'S2/Level-2A', 'S1/Level-1')
      AND ingested_at IS NOT NULL AND {PASSES_TILE_FILTER} AND coalesce(download_status IN ('ERROR', 'INVALID'), true)),
steps AS (SELECT *, generate_subscripts(statuses, 1)::INT AS step, unnest(statuses) AS status FROM fetched)
SELECT uuid, step, status, platform_name, processing_level, date_handled,
       if(status = 'SUCCESS', file_checksum, NULL) AS checksum
FROM steps"""
