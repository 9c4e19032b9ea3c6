"""DuckDB reference queries for the operations plans."""

from scenelake.plans.downloads_sql import DOWNLOAD_ATTEMPTS, JOB_PROGRESS

LOGS_ON_DAY = "SELECT * FROM job_log WHERE logged_at::DATE = DATE '2021-03-21'"

JOBS_FOR_DAY = "SELECT * FROM job WHERE date_handled = DATE '2021-03-18'"

GRANULES_DOWNLOADED_ON_DAY = (
    "SELECT * FROM granule WHERE downloaded_at::DATE = DATE '2021-03-21'"
)

LOGS_FOR_JOBS = f"""
SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY logged_at, id) AS line_number
FROM job_log WHERE job_id IN (SELECT id FROM ({JOBS_FOR_DAY}))"""

GRANULES_FOR_JOBS = f"""
SELECT g.*, j.status AS job_status, j.start_time AS job_start_time
FROM granule g JOIN ({JOBS_FOR_DAY}) j ON j.id = g.downloader_job_id"""

JOB_OVERVIEW = """
SELECT j.id AS job_id, date_handled, status,
       (SELECT count(*) FROM granule WHERE downloader_job_id = j.id) AS granules,
       (SELECT count(*) FROM granule WHERE downloader_job_id = j.id AND download_status = 'SUCCESS') AS succeeded,
       (SELECT count(*) FROM granule WHERE downloader_job_id = j.id AND download_status = 'ERROR') AS failed,
       (SELECT count(*) FROM job_log l WHERE l.job_id = j.id) AS log_lines,
       (SELECT count(*) FROM job_log l WHERE l.job_id = j.id AND log_level = 'ERROR') AS error_lines,
       (SELECT max(logged_at) FROM job_log l WHERE l.job_id = j.id) AS last_logged_at,
       (SELECT summary FROM job_log l WHERE l.job_id = j.id AND log_level = 'ERROR'
        ORDER BY logged_at DESC, l.id DESC LIMIT 1) AS last_error
FROM job j"""

JOB_STATUS_AUDIT = f"""
SELECT job_id, CASE WHEN id IS NULL THEN 'UNKNOWN_JOB' WHEN status <> 'SUCCESS' THEN 'DONE_BUT_NOT_SUCCESS'
                    WHEN done THEN 'SUCCESS_WITH_FAILURES' ELSE 'SUCCESS_BUT_NOT_DONE' END AS finding,
       status, triggered, errors, in_flight
FROM ({JOB_PROGRESS}) LEFT JOIN job ON id = job_id
WHERE id IS NULL OR done <> (status = 'SUCCESS') OR (status = 'SUCCESS' AND errors > 0)"""

SWEEP_YIELD = f"""
SELECT (start_time::DATE - date_handled)::INT AS age_days, count(DISTINCT id) AS jobs,
       count(*) FILTER (uuid IS NULL) AS idle_jobs, count(uuid) AS attempts,
       count(*) FILTER (outcome = 'SUCCESS' AND attempt_number = 1) AS new_granules,
       count(*) FILTER (outcome = 'SUCCESS' AND attempt_number > 1) AS recovered_granules
FROM job LEFT JOIN ({DOWNLOAD_ATTEMPTS}) ON id = job_id WHERE date_handled IS NOT NULL GROUP BY 1"""
