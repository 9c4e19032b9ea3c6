"""DuckDB reference queries for the storage plans."""

from scenelake.plans.shared_sql import (
    as_boolean,
    as_integer,
    as_timestamp,
    satisfies_granule_constraints,
)

_DUMPS_CTE = """
dumps AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM legacy_row WHERE schema_version IN (2, 3, 4))"""


def _json_field(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


SCHEMA_UPGRADE_GRANULES = f"""
WITH {_DUMPS_CTE},
upgraded AS (
    SELECT {_json_field("uuid")} AS uuid, {_json_field("title")} AS title, {as_timestamp(_json_field("ingestion_date"))} AS ingestion_date,
           {as_timestamp(_json_field("downloaded_at"))} AS downloaded_at,
           CASE schema_version WHEN 4 THEN {_json_field("checksum")} END AS checksum,
           {as_boolean(_json_field("validated"))} AS validated, {as_integer(_json_field("downloader_job_id"))} AS downloader_job_id,
           {_json_field("s3_location")} AS s3_location, {_json_field("download_status")} AS download_status,
           schema_version AS from_version, exported_at, row_id
    FROM dumps WHERE source_table = 'granule')
SELECT * EXCLUDE (exported_at, row_id) FROM upgraded WHERE {satisfies_granule_constraints("upgraded")}
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY exported_at DESC, row_id DESC) = 1"""

SCHEMA_UPGRADE_LOGS = f"""
WITH {_DUMPS_CTE},
upgraded AS (
    SELECT {as_integer(_json_field("id"))} AS id,
           if(schema_version = 2, exported_at, {as_timestamp(_json_field("logged_at"))}) AS logged_at,
           {as_integer(_json_field("job_id"))} AS job_id, {_json_field("log_level")} AS log_level, {_json_field("summary")} AS summary,
           {_json_field("details")} AS details, schema_version AS from_version, exported_at, row_id
    FROM dumps WHERE source_table = 'job_log')
SELECT * EXCLUDE (exported_at, row_id) FROM upgraded
WHERE id IS NOT NULL AND logged_at IS NOT NULL AND log_level IN ('INFO', 'WARNING', 'ERROR')
  AND coalesce(length(summary), 0) <= 512
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, row_id DESC) = 1"""

_FILLED_COLUMNS = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS source_table, column_name, (SELECT count(*) FROM {table}) AS row_count, filled_rows
    FROM (SELECT count(COLUMNS(*)) FROM {table}) UNPIVOT (filled_rows FOR column_name IN (COLUMNS(*)))"""
    for table in ("granule", "job", "job_log")
)

SCHEMA_ROLLBACK = f"""
WITH filled AS ({_FILLED_COLUMNS})
SELECT 3 AS schema_version, * FROM filled WHERE column_name <> 'checksum'
UNION ALL SELECT 2, * FROM filled WHERE column_name NOT IN ('checksum', 'logged_at')"""

WRITE_DAY_PARTITIONS = """
SELECT source_table, coalesce(strftime(moment, '%Y-%m-%d'), 'none') AS day_label, count(*) AS row_count,
       min(moment) AS first_time, max(moment) AS last_time
FROM (SELECT 'granule' AS source_table, ingestion_date AS moment FROM granule
      UNION ALL SELECT 'job_log', logged_at FROM job_log)
GROUP BY ALL"""
