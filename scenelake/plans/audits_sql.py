"""Expected results of the audit plans, expressed in DuckDB SQL."""

from scenelake.plans.granules_sql import SUPERSEDED_GRANULES
from scenelake.plans.shared_sql import FILES_CTE, STATE_EVENTS_CTE, STATUSES

_RULES = {
    "granule": {
        "required_null": "uuid IS NULL OR title IS NULL OR validated IS NULL OR download_status IS NULL",
        "duplicate_key": "uuid IN (SELECT uuid FROM granule GROUP BY uuid HAVING count(*) > 1)",
        "bad_enum": f"download_status NOT IN {STATUSES}",
        "too_long": "length(uuid) > 256 OR length(title) > 512 OR length(checksum) > 512 OR length(s3_location) > 1024",
        "success_incomplete": """download_status = 'SUCCESS'
            AND (downloaded_at IS NULL OR checksum IS NULL OR s3_location IS NULL)""",
        "time_order": "downloaded_at < ingestion_date",
    },
    "job": {
        "required_null": """id IS NULL OR job_name IS NULL OR start_time IS NULL OR needs_review IS NULL
            OR review_number IS NULL OR status IS NULL""",
        "duplicate_key": "id IN (SELECT id FROM job GROUP BY id HAVING count(*) > 1)",
        "bad_enum": "status NOT IN ('STARTED', 'SUCCESS', 'FAILED')",
        "too_long": "length(job_name) > 128 OR length(error_summary) > 1024",
        "success_incomplete": "status = 'SUCCESS' AND end_time IS NULL",
        "time_order": "end_time < start_time",
    },
    "job_log": {
        "required_null": "id IS NULL OR logged_at IS NULL OR log_level IS NULL",
        "duplicate_key": "id IN (SELECT id FROM job_log GROUP BY id HAVING count(*) > 1)",
        "bad_enum": "log_level NOT IN ('INFO', 'WARNING', 'ERROR')",
        "too_long": "length(summary) > 512",
    },
}

STORED_TABLE_AUDIT = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS source_table, '{rule_name}' AS rule_name, count(*) AS violations FROM {table} WHERE {violation_condition}"
    for table, rules in _RULES.items()
    for rule_name, violation_condition in rules.items()
)

ORPHAN_REFERENCES = """
SELECT source_table, job_id, count(*) AS orphan_rows
FROM (SELECT 'granule' AS source_table, downloader_job_id AS job_id FROM granule
      UNION ALL SELECT 'job_log', job_id FROM job_log)
WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT id FROM job) GROUP BY ALL"""

STATE_DRIFT_AUDIT = f"""
WITH {STATE_EVENTS_CTE}
SELECT uuid, CASE WHEN download_status IS NULL THEN 'NO_ROW' WHEN status IS NULL THEN 'NO_EVENTS'
                  WHEN download_status NOT IN (status, 'INVALID', 'ARCHIVED') THEN 'STATUS_DIFFERS' END AS finding,
       download_status AS stored_status, status AS event_status
FROM granule FULL JOIN (SELECT uuid, status FROM state_events WHERE age = 1) USING (uuid) WHERE finding IS NOT NULL"""

CHECKSUM_VERIFY = f"""
WITH {FILES_CTE}
SELECT uuid, file_size AS size_bytes, file_checksum, checksum AS catalogue_checksum,
       CASE WHEN file_checksum IS NULL OR checksum IS NULL THEN 'UNKNOWN'
            WHEN lower(file_checksum) = lower(checksum) THEN 'MATCH' ELSE 'MISMATCH' END AS verdict
FROM files LEFT JOIN catalogue_product USING (uuid)"""

BUCKET_RECONCILE = """
SELECT CASE WHEN s3_location IS NULL THEN 'NO_LOCATION' WHEN o.object_path IS NULL THEN 'OBJECT_MISSING'
            WHEN lower(g.checksum) <> lower(o.checksum) THEN 'CHECKSUM_DIFFERS' END AS finding,
       uuid AS subject, s3_location AS object_path, size_bytes
FROM granule g LEFT JOIN bucket_object o ON o.object_path = s3_location
WHERE download_status = 'SUCCESS' AND finding IS NOT NULL
UNION ALL
SELECT 'UNCLAIMED', object_path, object_path, size_bytes FROM bucket_object
WHERE NOT EXISTS (SELECT 1 FROM granule WHERE s3_location = object_path)"""

STORE_KEY_COLLISIONS = f"""
WITH {FILES_CTE}
SELECT 'scene-store/' || base_name AS object_path, count(*) AS granules, count(DISTINCT lower(g.checksum)) AS contents,
       sum((o.object_path IS NULL OR lower(g.checksum) <> lower(o.checksum))::INT)::BIGINT AS overwritten_granules
FROM granule g JOIN files USING (uuid) LEFT JOIN bucket_object o ON o.object_path = 'scene-store/' || base_name
WHERE download_status IN ('SUCCESS', 'ARCHIVED') AND g.checksum IS NOT NULL
GROUP BY base_name HAVING contents > 1"""

RECLAIMABLE_OBJECTS = f"""
WITH {FILES_CTE},
sound AS (
    SELECT uuid FROM granule g JOIN bucket_object o ON object_path = s3_location
    WHERE lower(g.checksum) = lower(o.checksum) AND download_status IN ('SUCCESS', 'ARCHIVED')
      AND NOT ends_with(s3_location, '/filename')),
replaced AS (SELECT uuid FROM ({SUPERSEDED_GRANULES}) WHERE uuid IN (FROM sound) AND current_uuid IN (FROM sound)),
claimed AS (SELECT * FROM bucket_object WHERE object_path IN (SELECT s3_location FROM granule)),
needed AS (
    SELECT * FROM claimed WHERE object_path IN (SELECT s3_location FROM granule ANTI JOIN replaced USING (uuid))),
spare AS (
    SELECT *, 'SUPERSEDED' AS reason FROM claimed ANTI JOIN needed USING (object_path)
    UNION ALL
    SELECT *, 'STRAY_COPY' FROM bucket_object ANTI JOIN claimed USING (object_path)
    WHERE lower(checksum) IN (SELECT lower(checksum) FROM needed)),
sought AS (SELECT checksum, base_name FROM granule ANTI JOIN sound USING (uuid) LEFT JOIN files USING (uuid))
SELECT object_path, reason, size_bytes FROM spare
ANTI JOIN sought by_name ON by_name.base_name = string_split(object_path, '/')[-1]
ANTI JOIN sought by_content ON lower(by_content.checksum) = lower(spare.checksum)"""

VALIDATE_STORED_GRANULES = """
WITH checked AS (
    SELECT uuid, lower(g.checksum) = lower(p.checksum) AS agrees FROM granule g JOIN catalogue_product p USING (uuid)
    WHERE download_status = 'SUCCESS')
SELECT g.* REPLACE (coalesce(agrees, validated) AS validated,
                    if(NOT agrees, 'INVALID', download_status) AS download_status)
FROM granule g LEFT JOIN checked USING (uuid)"""

REPAIR_STORE_LOCATIONS = f"""
WITH {FILES_CTE}
SELECT uuid, g.s3_location AS old_location, coalesce(object_path, g.s3_location) AS s3_location,
       object_path IS NOT NULL AS repaired
FROM granule g LEFT JOIN files USING (uuid)
LEFT JOIN bucket_object o
  ON object_path = g.s3_location[:-9] || base_name AND coalesce(lower(o.checksum) = lower(g.checksum), true)
WHERE ends_with(g.s3_location, '/filename')"""
