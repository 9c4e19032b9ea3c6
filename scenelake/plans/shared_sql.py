"""Shared SQL fragments for the DuckDB reference queries. Names ending in ``_CTE`` are common table expressions."""

GRANULE_COLUMNS = "uuid, title, ingestion_date, downloaded_at, checksum, validated, downloader_job_id, s3_location, download_status"
STATUSES = "('NOT_STARTED', 'DOWNLOADING', 'SUCCESS', 'ERROR', 'INVALID', 'ARCHIVED')"

PASSES_TILE_FILTER = """(
    title NOT LIKE '%T__A%' AND title NOT LIKE '%T__B%' AND title NOT LIKE '%T__C%'
    AND (title NOT LIKE '%T__E%' OR title LIKE '%T23E%' OR title LIKE '%T26E%'))"""


def satisfies_granule_constraints(row: str) -> str:
    """Return a SQL predicate that checks the row or struct named ``row`` against the granule table's constraints."""
    return f"coalesce(length({row}.uuid) <= 256 AND {satisfies_value_constraints(row)}, false)"


def satisfies_value_constraints(row: str) -> str:
    """Return a SQL predicate that checks the non-key columns of ``row`` against the granule table's constraints."""
    return f"""coalesce(
        length({row}.title) <= 512 AND {row}.validated IS NOT NULL
        AND coalesce(length({row}.checksum), 0) <= 512 AND coalesce(length({row}.s3_location), 0) <= 1024
        AND {row}.download_status IN {STATUSES}, false)"""


def as_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{6})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END"


def as_integer(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def as_boolean(expr: str) -> str:
    return f"CASE {expr} WHEN 'true' THEN true WHEN 'false' THEN false END"


PAGES_CTE = r"""
documents AS MATERIALIZED (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_page),
judged_pages AS (
    SELECT *, json_extract_string(doc, '$.feed."opensearch:totalResults"') AS total_text,
           json_type(doc, '$.feed.entry') AS entry_type,
           CASE WHEN http_status <> 200 THEN 'REFUSED'
                WHEN json_type(doc, '$.feed') IS DISTINCT FROM 'OBJECT' THEN 'BAD_BODY'
                WHEN regexp_full_match(total_text, '\d{1,9}') AND entry_type IN ('ARRAY', 'OBJECT') THEN 'USABLE'
                ELSE 'NO_RESULTS' END AS verdict
    FROM documents),
usable AS MATERIALIZED (
    SELECT page_id, read_id, query_day, start_offset, fetched_at, total_text::BIGINT AS total,
           CASE entry_type WHEN 'ARRAY' THEN json_extract(doc, '$.feed.entry[*]')
                ELSE [json_extract(doc, '$.feed.entry')] END AS items
    FROM judged_pages WHERE verdict = 'USABLE')"""

ENTRIES_CTE = PAGES_CTE + r""",
items AS (
    SELECT * EXCLUDE (items), (generate_subscripts(items, 1) - 1)::INT AS entry_index, unnest(items) AS item
    FROM usable),
named_items AS (
    SELECT *, json_extract_string(item, '$.id') AS uuid, json_extract_string(item, '$.title') AS title,
           json_extract_string(
               [d FOR d IN json_extract(item, '$.date[*]') IF json_extract_string(d, '$.name') = 'ingestiondate'][1],
               '$.content') AS stamp
    FROM items),
entries AS MATERIALIZED (
    SELECT * EXCLUDE (item, stamp),
           CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{3})?Z')
                 AND stamp >= '0001' THEN try_cast(rtrim(stamp, 'Z') AS TIMESTAMP) END AS ingestion_date
    FROM named_items WHERE uuid IS NOT NULL AND title IS NOT NULL)"""

WANTED_ENTRIES_CTE = f"""{ENTRIES_CTE},
wanted AS (
    SELECT * FROM entries
    WHERE ingestion_date BETWEEN query_day::TIMESTAMP AND query_day + INTERVAL 1 DAY
      AND title LIKE 'S2_!_MSIL1C%' ESCAPE '!' AND {PASSES_TILE_FILTER})"""


def offers_cte(condition: str = "true") -> str:
    """Build the ``offers`` CTE: the first eligible entry per uuid that meets ``condition``, with its decision."""
    return f"""{WANTED_ENTRIES_CTE},
offers AS (
    SELECT w.uuid, w.query_day, w.title, w.ingestion_date, g.download_status AS stored_status,
           g.checksum AS stored_checksum, g.s3_location AS stored_location,
           CASE WHEN g.uuid IS NULL THEN 'INSERT' WHEN g.download_status IN ('ERROR', 'INVALID') THEN 'RETRY'
                ELSE 'SKIP' END AS decision
    FROM wanted w LEFT JOIN granule g ON g.uuid = w.uuid
    WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY w.uuid ORDER BY query_day, page_id, entry_index) = 1)"""


FILES_CTE = """
files AS (
    SELECT uuid, string_split(file_path, '/')[-1] AS base_name, upper(md5(content)) AS file_checksum,
           octet_length(content) AS file_size
    FROM product_file)"""

STATE_EVENTS_CTE = """
state_events AS (
    SELECT *, row_number() OVER (
        PARTITION BY uuid ORDER BY event_time DESC, status IN ('SUCCESS', 'ERROR') DESC, event_id DESC) AS age
    FROM download_event WHERE uuid IS NOT NULL AND status IN ('NOT_STARTED', 'DOWNLOADING', 'SUCCESS', 'ERROR'))"""

ATTEMPTS_CTE = """
starts AS (
    SELECT job_id, uuid, min(event_time) AS started_at FROM download_event
    WHERE status = 'DOWNLOADING' AND uuid IS NOT NULL GROUP BY ALL),
ends AS (
    SELECT job_id, uuid, event_time AS ended_at, status AS outcome, error_code FROM download_event
    WHERE status IN ('SUCCESS', 'ERROR')
    QUALIFY row_number() OVER (PARTITION BY job_id, uuid ORDER BY event_time, event_id) = 1),
attempts AS (SELECT * FROM starts LEFT JOIN ends USING (job_id, uuid))"""


def standard_titles_cte(source: str) -> str:
    """Build the ``standard`` CTE: the rows of ``source`` with a standard title, plus the parsed title fields."""
    ts_pattern = r"(\d{8}T(?:[01]\d|2[0-3])\d\d[0-5]\d)"
    title_pattern = rf"^(S2[A-Z])_MSIL(\d[A-Z])_{ts_pattern}_N(\d{{4}})_R(\d{{3}})_T(\d\d[A-Z]{{3}})_{ts_pattern}$"
    return f"""
matched AS (
    SELECT *, regexp_extract(title, '{title_pattern}',
                             ['satellite', 'level_code', 'sensed', 'baseline', 'orbit', 'tile', 'produced']) AS part
    FROM {source}),
timed AS (
    SELECT *, try_strptime(part.sensed, '%Y%m%dT%H%M%S') AS sensed_at,
           try_strptime(part.produced, '%Y%m%dT%H%M%S') AS produced_at
    FROM matched),
standard AS (SELECT * FROM timed WHERE year(sensed_at) > 0 AND year(produced_at) > 0)"""
