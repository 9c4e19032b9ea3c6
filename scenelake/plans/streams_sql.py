"""DuckDB reference queries for the final output of the streaming plans."""

from scenelake.plans.changes_sql import CSV_UPSERT_GRANULES
from scenelake.plans.shared_sql import (
    ATTEMPTS_CTE,
    FILES_CTE,
    STATE_EVENTS_CTE,
    WANTED_ENTRIES_CTE,
)

STREAM_FEED_INGEST = f"""
WITH {WANTED_ENTRIES_CTE}
SELECT page_id, entry_index, query_day, uuid, title, ingestion_date FROM wanted"""


def _granule_state_sql(event_filter: str, source: str) -> str:
    """Build a query that applies the state events matching ``event_filter`` to the table or subquery ``source``."""
    return f"""
SELECT g.* REPLACE (coalesce(status, download_status) AS download_status,
                    coalesce(event_time, downloaded_at) AS downloaded_at,
                    if(event_time IS NULL, g.checksum, s.checksum) AS checksum,
                    if(event_time IS NULL, validated, false) AS validated)
FROM {source} g
LEFT JOIN (SELECT uuid, arg_min(status, age) AS status FROM state_events WHERE {event_filter} GROUP BY uuid) USING (uuid)
LEFT JOIN (SELECT uuid, event_time, checksum FROM state_events WHERE status = 'SUCCESS' AND {event_filter}
           QUALIFY age = min(age) OVER (PARTITION BY uuid)) s USING (uuid)"""


STREAM_GRANULE_STATE = (
    f"WITH {STATE_EVENTS_CTE} {_granule_state_sql('true', 'granule')}"
)

_IN_MARCH = "event_time < DATE '2021-04-01'"

STREAM_SHARED_GRANULE_TABLE = f"""
WITH {STATE_EVENTS_CTE},
notified AS ({_granule_state_sql(_IN_MARCH, "granule")}),
compared AS (
    SELECT g.*, if(download_status = 'SUCCESS', lower(g.checksum) = lower(p.checksum), NULL) AS agrees
    FROM notified g LEFT JOIN catalogue_product p USING (uuid)),
checked AS (
    SELECT * EXCLUDE (agrees) REPLACE (coalesce(agrees, validated) AS validated,
                                       if(NOT agrees, 'INVALID', download_status) AS download_status)
    FROM compared)
{_granule_state_sql(f"NOT {_IN_MARCH}", "checked")}"""

STREAM_UPLOAD_QUEUE = f"""
WITH {FILES_CTE}
SELECT uuid, if(file_size IS NULL, 'FAILED', 'STORED') AS outcome, file_checksum AS checksum, file_size AS size_bytes,
       CASE outcome WHEN 'STORED' THEN 'scene-store/' || base_name END AS s3_location
FROM (SELECT DISTINCT uuid FROM download_event WHERE status = 'SUCCESS' AND uuid IS NOT NULL)
LEFT JOIN files USING (uuid)"""

STREAM_CSV_UPSERT = CSV_UPSERT_GRANULES

STREAM_JOB_COMPLETION = f"""
WITH {ATTEMPTS_CTE},
feeds AS (SELECT job_id, max(event_time) AS feed_end_at FROM download_event WHERE status = 'FEED_END' GROUP BY job_id)
SELECT job_id, count(uuid) AS processed, count(*) FILTER (outcome = 'ERROR') AS errors,
       greatest(max(ended_at), max(feed_end_at)) AS done_at
FROM feeds LEFT JOIN attempts USING (job_id) GROUP BY job_id HAVING count(uuid) = count(outcome)"""

STREAM_JOB_CUTOFF = """
WITH jobs AS (
    SELECT id AS job_id, start_time::DATE + TIME '23:30' AS cutoff_at FROM job
    WHERE id IN (SELECT job_id FROM download_event)),
pairs AS (
    SELECT job_id, uuid, bool_or(status = 'DOWNLOADING' AND uuid IS NOT NULL) AS started,
           bool_or(status IN ('SUCCESS', 'ERROR')) AS ended, bool_or(status = 'FEED_END') AS feed_ended
    FROM download_event JOIN jobs USING (job_id) WHERE event_time <= cutoff_at GROUP BY ALL)
SELECT job_id, cutoff_at, count(*) FILTER (started) AS triggered, count(*) FILTER (started AND NOT ended) AS unfinished,
       CASE WHEN bool_or(feed_ended) AND unfinished = 0 THEN 'SUCCESS'
            WHEN (SELECT max(event_time) FROM download_event) >= cutoff_at THEN 'FAILED' ELSE 'STARTED' END AS status
FROM jobs LEFT JOIN pairs USING (job_id) GROUP BY job_id, cutoff_at"""

STREAM_STALLED_DOWNLOADS = f"""
WITH {ATTEMPTS_CTE}
SELECT job_id, uuid, started_at, ended_at, outcome FROM attempts
WHERE (ended_at IS NULL OR ended_at > started_at + INTERVAL 10 MINUTE)
  AND (SELECT max(event_time) FROM download_event) > started_at + INTERVAL 10 MINUTE"""

STREAM_LOG_ERROR_WINDOWS = """
SELECT time_bucket(INTERVAL 15 MINUTE, logged_at) - to_minutes(back) AS window_start, count(*) AS log_lines,
       count(*) FILTER (log_level = 'WARNING') AS warning_lines, count(*) FILTER (log_level = 'ERROR') AS error_lines,
       error_lines / log_lines AS error_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM job_log) GROUP BY 1"""
