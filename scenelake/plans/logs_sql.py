"""DuckDB reference queries for the log plans."""

from scenelake.plans.shared_sql import ENTRIES_CTE

_FETCH_FAILED = r"regexp_full_match(summary, 'Fetch failed \S+')"

_UPLOAD_LINES_CTE = r"""
upload_lines AS (
    SELECT id, logged_at, job_id, split_part(summary, ' ', 1) AS verb, split_part(summary, ' ', 2) AS uuid,
           try_cast(regexp_extract(summary, '\d+$') AS INT) AS worker
    FROM job_log WHERE regexp_full_match(summary, '(Storing|Stored) \S+ at #\d{1,9}'))"""

APPEND_JOB_LOG = """
SELECT (SELECT coalesce(max(id), 0) FROM job_log) + row_number() OVER (ORDER BY call_id) AS id, call_id,
       called_at AS logged_at, job_id, coalesce(log_level, 'INFO') AS log_level, left(message, 512) AS summary,
       coalesce(list_aggregate(detail_lines, 'string_agg', chr(10)), '') AS details
FROM log_call c WHERE coalesce(c.log_level, 'INFO') IN ('INFO', 'WARNING', 'ERROR')"""

DOWNLOAD_ERROR_CODES = rf"""
WITH failures AS (
    SELECT logged_at::DATE AS log_day, summary[14:] AS uuid, split_part(details, chr(10), 1) AS first_line
    FROM job_log WHERE {_FETCH_FAILED})
SELECT log_day, if(regexp_full_match(first_line, 'Code: \d{{1,9}}'), first_line[7:], 'unknown') AS error_code,
       count(*) AS log_lines, count(DISTINCT uuid) AS granules,
       count(DISTINCT uuid) FILTER (download_status IN ('SUCCESS', 'ARCHIVED')) AS recovered
FROM failures LEFT JOIN granule USING (uuid) GROUP BY 1, 2"""

EVENTS_FROM_LOG = r"""
SELECT id AS event_id, string_split(summary, ' ')[3] AS uuid, job_id,
       CASE string_split(summary, ' ')[2] WHEN 'started' THEN 'DOWNLOADING' WHEN 'finished' THEN 'SUCCESS'
            ELSE 'ERROR' END AS status,
       logged_at AS event_time, NULL::VARCHAR AS checksum,
       CASE status WHEN 'ERROR' THEN try_cast(regexp_extract(details, '^Code: (\d{1,9})(\n|$)', 1) AS INT)
       END AS error_code
FROM job_log WHERE job_id IS NOT NULL AND regexp_full_match(summary, 'Fetch (started|finished|failed) \S+')
UNION ALL
SELECT id, NULL, job_id, 'FEED_END', logged_at, NULL, NULL FROM job_log
WHERE job_id IS NOT NULL AND summary = 'Job finished'"""

LOST_NOTIFICATIONS = f"""
SELECT job_id, uuid, status, min(event_time) AS logged_at
FROM ({EVENTS_FROM_LOG}) ANTI JOIN download_event USING (job_id, uuid, status) WHERE uuid IS NOT NULL GROUP BY ALL"""

ERROR_BURSTS = f"""
WITH marked AS (
    SELECT *, coalesce(logged_at > lag(logged_at) OVER (PARTITION BY job_id ORDER BY logged_at, id) + INTERVAL 5 MINUTE,
                       true) AS opens
    FROM job_log WHERE log_level = 'ERROR' AND job_id IS NOT NULL),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY job_id ORDER BY logged_at, id) AS burst FROM marked)
SELECT job_id, min(logged_at) AS burst_start, max(logged_at) AS burst_end, count(*) AS error_lines,
       count(*) FILTER ({_FETCH_FAILED}) AS fetch_failures
FROM numbered GROUP BY job_id, burst"""

# Exact counts per error message template; approx_frequent_errors estimates the largest of these.
ERROR_FORMS = r"""
SELECT regexp_replace(regexp_replace(summary, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}', '<id>', 'g'),
                      '\d+', '#', 'g') AS message_form,
       count(*) AS log_lines
FROM job_log WHERE log_level = 'ERROR' AND summary IS NOT NULL GROUP BY 1"""

UPLOAD_WORKER_LOAD = f"""
WITH {_UPLOAD_LINES_CTE},
uploads AS (
    SELECT job_id, uuid, worker, min(logged_at) AS began_at FROM upload_lines
    WHERE verb = 'Storing' AND job_id IS NOT NULL GROUP BY ALL),
timed AS (
    SELECT *, (SELECT (epoch_us(min(logged_at)) - epoch_us(began_at)) / 1e6 FROM upload_lines l
               WHERE verb = 'Stored' AND l.job_id = u.job_id AND l.uuid = u.uuid AND l.worker = u.worker
                 AND logged_at >= began_at) AS took
    FROM uploads u)
SELECT job_id, worker, count(*) AS uploads, count(took) AS confirmed, avg(took) AS mean_seconds,
       max(took) AS max_seconds
FROM timed GROUP BY ALL"""

UNCONFIRMED_UPLOADS = f"""
WITH {_UPLOAD_LINES_CTE},
last_begun AS (
    SELECT * FROM upload_lines WHERE verb = 'Storing'
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY logged_at DESC, id DESC) = 1)
SELECT uuid, job_id, worker, logged_at AS began_at, s3_location
FROM last_begun b JOIN granule USING (uuid)
WHERE download_status = 'SUCCESS' AND NOT EXISTS (
    SELECT 1 FROM upload_lines l WHERE l.verb = 'Stored' AND l.uuid = b.uuid AND l.logged_at >= b.logged_at)"""

GRANULE_JOURNEY = f"""
WITH {ENTRIES_CTE}, {_UPLOAD_LINES_CTE},
listed AS (SELECT uuid, min(fetched_at) AS listed_at FROM entries GROUP BY ALL),
notified AS (
    SELECT uuid, min(event_time) FILTER (status = 'DOWNLOADING') AS started_at,
           min(event_time) FILTER (status = 'SUCCESS') AS finished_at
    FROM download_event WHERE uuid IS NOT NULL AND status IN ('DOWNLOADING', 'SUCCESS') GROUP BY ALL),
logged AS (
    SELECT uuid, min(logged_at) FILTER (verb = 'Storing') AS storing_at,
           min(logged_at) FILTER (verb = 'Stored') AS stored_at
    FROM upload_lines GROUP BY ALL)
SELECT uuid, listed_at, started_at, finished_at, storing_at, stored_at,
       CASE WHEN stored_at IS NOT NULL THEN 'STORED' WHEN storing_at IS NOT NULL THEN 'STORING'
            WHEN finished_at IS NOT NULL THEN 'FINISHED' WHEN started_at IS NOT NULL THEN 'STARTED'
            WHEN listed_at IS NOT NULL THEN 'LISTED' ELSE 'NONE' END AS furthest_stage, download_status
FROM granule FULL JOIN listed USING (uuid) FULL JOIN notified USING (uuid) FULL JOIN logged USING (uuid)"""

DOWNLOAD_DISK_USAGE = rf"""
WITH {_UPLOAD_LINES_CTE},
fetched AS (
    SELECT job_id, split_part(summary, ' ', 3) AS uuid, min(logged_at) AS came FROM job_log
    WHERE job_id IS NOT NULL AND regexp_full_match(summary, 'Fetch finished \S+') GROUP BY ALL),
copies AS (
    SELECT came, coalesce(size_bytes, 0) AS size,
           (SELECT min(logged_at) FROM upload_lines u
            WHERE verb = 'Stored' AND u.job_id = f.job_id AND u.uuid = f.uuid AND logged_at >= came) AS went
    FROM fetched f LEFT JOIN catalogue_product USING (uuid)),
days AS (SELECT came::DATE AS log_day FROM copies UNION SELECT went::DATE FROM copies WHERE went IS NOT NULL),
moves AS (
    SELECT came AS instant, size FROM copies UNION ALL SELECT went, -size FROM copies WHERE went IS NOT NULL
    UNION ALL SELECT log_day::TIMESTAMP, 0 FROM days),
peaks AS (
    SELECT instant::DATE AS log_day, max(occupied)::BIGINT AS peak_bytes
    FROM (SELECT instant, sum(size) OVER (ORDER BY instant) AS occupied FROM moves) GROUP BY ALL)
SELECT log_day, count(*) FILTER (came::DATE = log_day) AS appeared, count(*) FILTER (went::DATE = log_day) AS removed,
       peak_bytes, count(*) FILTER (coalesce(went::DATE > log_day, true)) AS end_files,
       sum(if(coalesce(went::DATE > log_day, true), size, 0))::BIGINT AS end_bytes,
       sum(if(went IS NULL, size, 0))::BIGINT AS stranded_bytes
FROM peaks JOIN copies ON came::DATE <= log_day GROUP BY log_day, peak_bytes"""
