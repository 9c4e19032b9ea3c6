"""DuckDB reference queries for the download plans."""

from scenelake.plans.shared_sql import (
    ATTEMPTS_CTE,
    PASSES_TILE_FILTER,
    STATE_EVENTS_CTE,
)

GRANULE_LATEST_STATE = f"""
WITH {STATE_EVENTS_CTE}
SELECT uuid, first(status ORDER BY age) AS status, max(event_time) AS state_time,
       first(job_id ORDER BY event_time, event_id) AS first_job_id, first(job_id ORDER BY age) AS last_job_id,
       max(event_time) FILTER (status = 'SUCCESS') AS downloaded_at,
       first(checksum ORDER BY age) FILTER (status = 'SUCCESS') AS checksum
FROM state_events GROUP BY uuid"""

STATUS_BACKLOG_BY_DAY = f"""
WITH {STATE_EVENTS_CTE},
days AS (SELECT DATE '2021-03-04' + n::INT AS report_day FROM range(39) t(n)),
grid AS (SELECT report_day, unnest(['NOT_STARTED', 'DOWNLOADING', 'SUCCESS', 'ERROR']) AS status FROM days),
standing AS (
    SELECT report_day, uuid, arg_min(status, age) AS status
    FROM days JOIN state_events ON event_time < report_day + INTERVAL 1 DAY GROUP BY ALL)
SELECT report_day, status, count(uuid) AS granules
FROM grid LEFT JOIN standing USING (report_day, status) GROUP BY ALL"""

JOB_PROGRESS = f"""
WITH {ATTEMPTS_CTE},
jobs AS (SELECT job_id, bool_or(status = 'FEED_END') AS feed_ended FROM download_event GROUP BY job_id)
SELECT job_id, count(uuid) AS triggered, count(outcome) AS finished, count(*) FILTER (outcome = 'ERROR') AS errors,
       triggered - finished AS in_flight, errors > 0 AS any_failure, feed_ended AND triggered = finished AS done
FROM jobs LEFT JOIN attempts USING (job_id) GROUP BY job_id, feed_ended"""

DOWNLOAD_ATTEMPTS = f"""
WITH {ATTEMPTS_CTE}
SELECT job_id, uuid, (row_number() OVER (PARTITION BY uuid ORDER BY started_at, job_id))::INT AS attempt_number,
       started_at, ended_at, coalesce(outcome, 'UNFINISHED') AS outcome, error_code,
       if(ended_at < started_at, 0, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS duration_seconds
FROM attempts"""

RETRY_SUCCESS_RATES = f"""
WITH {ATTEMPTS_CTE},
numbered AS (
    SELECT outcome, (row_number() OVER timeline)::INT AS attempt_number,
           epoch(started_at - lag(started_at) OVER timeline) / 3600 AS wait_hours
    FROM attempts WINDOW timeline AS (PARTITION BY uuid ORDER BY started_at, job_id))
SELECT attempt_number, count(*) AS attempts, count(*) FILTER (outcome = 'SUCCESS') AS succeeded,
       count(*) FILTER (outcome = 'ERROR') AS failed, count(*) FILTER (outcome IS NULL) AS unfinished,
       succeeded / nullif(succeeded + failed, 0) AS success_rate, avg(wait_hours) AS mean_wait_hours
FROM numbered GROUP BY attempt_number"""

CHRONIC_FAILURES = f"""
WITH {ATTEMPTS_CTE},
in_a_row AS (
    SELECT *, count(error_code) OVER (PARTITION BY uuid, error_code) AS code_count FROM attempts a
    WHERE outcome = 'ERROR' AND NOT EXISTS (
        SELECT 1 FROM attempts s WHERE s.uuid = a.uuid AND s.outcome = 'SUCCESS' AND s.started_at >= a.started_at))
SELECT uuid, count(*) AS failures, min(started_at) AS failing_since, max(started_at) AS last_tried_at,
       first(error_code ORDER BY code_count DESC, error_code) AS usual_error_code,
       uuid NOT IN (SELECT uuid FROM catalogue_product) AS withdrawn
FROM in_a_row WHERE uuid IN (SELECT uuid FROM granule WHERE download_status IN ('ERROR', 'INVALID'))
GROUP BY uuid HAVING failures >= 3"""

IN_FLIGHT_PEAK = f"""
WITH {ATTEMPTS_CTE},
flights AS (SELECT * FROM attempts WHERE ended_at IS NULL OR ended_at > started_at),
moves AS (
    SELECT job_id, started_at AS instant, 1 AS step FROM flights
    UNION ALL SELECT job_id, ended_at, -1 FROM flights WHERE ended_at IS NOT NULL),
levels AS (SELECT job_id, instant, sum(step) OVER (PARTITION BY job_id ORDER BY instant) AS flying FROM moves)
SELECT job_id, coalesce(max(flying), 0)::BIGINT AS peak, first(instant ORDER BY flying DESC, instant) AS peak_at,
       peak > 30 AS over_limit
FROM (SELECT DISTINCT job_id FROM attempts) LEFT JOIN levels USING (job_id) GROUP BY job_id"""

HOURLY_THROUGHPUT = f"""
WITH {ATTEMPTS_CTE},
hours AS (
    SELECT date_trunc('hour', ended_at) AS hour_start, count(*) FILTER (outcome = 'SUCCESS') AS succeeded,
           count(*) FILTER (outcome = 'ERROR') AS failed,
           count(*) FILTER (outcome = 'SUCCESS' AND size_bytes IS NULL) AS unsized,
           coalesce(sum(size_bytes) FILTER (outcome = 'SUCCESS'), 0)::BIGINT AS total_bytes
    FROM attempts LEFT JOIN catalogue_product USING (uuid) WHERE ended_at IS NOT NULL GROUP BY 1)
SELECT *, (sum(total_bytes) OVER (ORDER BY hour_start RANGE INTERVAL 23 HOUR PRECEDING))::BIGINT AS bytes_24h
FROM hours"""

# The products and features that backlog_forecast scores before summing the predictions.
OUTSTANDING_PRODUCTS = f"""
WITH {ATTEMPTS_CTE}
SELECT uuid, ingested_at::DATE AS plan_day, CASE WHEN size_bytes >= 0 THEN ln(1 + size_bytes) END AS log_size,
       (SELECT count(*) FROM attempts a WHERE a.uuid = p.uuid AND outcome = 'ERROR') AS earlier_failures
FROM catalogue_product p
WHERE platform_name = 'S2' AND processing_level = 'Level-1C' AND {PASSES_TILE_FILTER}
  AND plan_day BETWEEN DATE '2021-03-25' AND DATE '2021-04-09'
  AND uuid NOT IN (SELECT uuid FROM granule WHERE download_status NOT IN ('ERROR', 'INVALID'))"""
