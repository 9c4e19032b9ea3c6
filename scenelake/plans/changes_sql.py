"""Expected results of the change plans, expressed in DuckDB SQL. A recursive CTE replays changes in order."""

from scenelake.plans.shared_sql import (
    GRANULE_COLUMNS,
    STATUSES,
    as_boolean,
    as_integer,
    as_timestamp,
    satisfies_granule_constraints,
    satisfies_value_constraints,
)

_COLUMNS = GRANULE_COLUMNS.split(", ")
_FIELDS = _COLUMNS[1:]
_DEFAULTS = {"validated": "false", "download_status": "'NOT_STARTED'"}


def _is_field_given(name: str) -> str:
    return f"coalesce(list_contains(c.given_fields, '{name}'), false)"


def _struct_with_fallbacks(fallbacks: dict[str, str]) -> str:
    """Build a SQL struct from request ``c``, using ``fallbacks`` (or null) for unspecified fields."""
    fields = ", ".join(
        f"{name} := if({_is_field_given(name)}, c.{name}, {fallbacks.get(name, 'NULL')})"
        for name in _FIELDS
    )
    return f"struct_pack(uuid := c.uuid, {fields})"


_POST_ROW = _struct_with_fallbacks(_DEFAULTS)
_PUT_ROW = _struct_with_fallbacks({name: f"r.held.{name}" for name in _FIELDS})
_STORED_ROW = f"struct_pack({', '.join(f'{name} := g.{name}' for name in _COLUMNS)})"

# Must follow a WITH RECURSIVE clause that defines "requests", with a per-uuid sequence number in the "turn" column.
_REPLAY_SQL = f"""
replay AS (
    SELECT k.uuid, 0 AS turn, CASE WHEN g.uuid IS NOT NULL THEN {_STORED_ROW} END AS held
    FROM (SELECT uuid FROM granule UNION SELECT uuid FROM requests) k LEFT JOIN granule g ON g.uuid = k.uuid
    UNION ALL
    SELECT uuid, turn,
           CASE WHEN op = 'delete' THEN NULL WHEN {satisfies_granule_constraints("proposed")} THEN proposed ELSE held END
    FROM (SELECT r.uuid, r.turn + 1 AS turn, c.op, r.held,
                 CASE WHEN r.held IS NULL AND c.op IN ('post', 'upsert') THEN {_POST_ROW}
                      WHEN r.held IS NOT NULL AND c.op IN ('put', 'upsert') THEN {_PUT_ROW} END AS proposed
          FROM replay r JOIN requests c ON c.uuid = r.uuid AND c.turn = r.turn + 1)),
final AS (SELECT * FROM replay QUALIFY turn = max(turn) OVER (PARTITION BY uuid))
SELECT unnest(held) FROM final WHERE held IS NOT NULL"""

APPLY_GRANULE_CHANGES = f"""
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY change_id) AS turn
    FROM (SELECT DISTINCT * FROM granule_change WHERE uuid IS NOT NULL AND op IN ('post', 'put', 'delete'))),
{_REPLAY_SQL}"""

GRANULE_INSERT_DEFAULTS = f"""
WITH proposals AS (SELECT change_id, {_POST_ROW} AS proposed FROM granule_change c WHERE op = 'post'),
winners AS (
    SELECT * FROM proposals
    WHERE {satisfies_granule_constraints("proposed")} AND proposed.uuid NOT IN (SELECT uuid FROM granule)
    QUALIFY row_number() OVER (PARTITION BY proposed.uuid ORDER BY change_id) = 1)
SELECT unnest(proposed), change_id FROM winners"""

_LAST_GIVEN_VALUES = ", ".join(
    f"if(bool_or({_is_field_given(name)}), last(c.{name} ORDER BY change_id) FILTER ({_is_field_given(name)}), first(g.{name})) AS {name}"
    for name in _FIELDS
)

GRANULE_UPDATE_BY_KEY = f"""
WITH puts AS (
    SELECT DISTINCT *, {_struct_with_fallbacks(_DEFAULTS | {"title": "''"})} AS given FROM granule_change c WHERE op = 'put')
SELECT uuid, {_LAST_GIVEN_VALUES}, count(*) AS requests
FROM puts c JOIN granule g USING (uuid) WHERE {satisfies_value_constraints("given")} GROUP BY uuid"""

GRANULE_DELETE_BY_KEY = """
SELECT * FROM granule g WHERE NOT EXISTS (SELECT 1 FROM granule_change c WHERE c.op = 'delete' AND c.uuid = g.uuid)"""

_IS_WRITE_OP = "op IN ('post', 'put')"
_REQUEST_RULES = {
    "op_unknown": "op NOT IN ('post', 'put', 'delete')",
    "uuid_null": "uuid IS NULL",
    "uuid_long": "length(uuid) > 256",
    "title_null": f"{_IS_WRITE_OP} AND {_is_field_given('title')} AND title IS NULL",
    "validated_null": f"{_IS_WRITE_OP} AND {_is_field_given('validated')} AND validated IS NULL",
    "title_long": f"{_IS_WRITE_OP} AND {_is_field_given('title')} AND length(title) > 512",
    "checksum_long": f"{_IS_WRITE_OP} AND {_is_field_given('checksum')} AND length(checksum) > 512",
    "location_long": f"{_IS_WRITE_OP} AND {_is_field_given('s3_location')} AND length(s3_location) > 1024",
    "status_invalid": f"{_IS_WRITE_OP} AND {_is_field_given('download_status')} AND coalesce(download_status, '') NOT IN {STATUSES}",
    "job_unknown": f"""{_IS_WRITE_OP} AND {_is_field_given("downloader_job_id")} AND downloader_job_id IS NOT NULL
        AND downloader_job_id NOT IN (SELECT id FROM job)""",
    "title_missing": f"op = 'post' AND NOT {_is_field_given('title')}",
    "key_taken": "op = 'post' AND uuid IN (SELECT uuid FROM granule)",
    "key_repeated": """op = 'post' AND change_id > (
        SELECT min(o.change_id) FROM granule_change o WHERE o.op = 'post' AND o.uuid = c.uuid)""",
}

CHANGE_VALIDATION_REPORT = "\nUNION\n".join(
    f"SELECT change_id, '{rule_name}' AS rule_name, uuid FROM granule_change c WHERE {violation_condition}"
    for rule_name, violation_condition in _REQUEST_RULES.items()
)

# Tokenize each CSV body into cells: a field plus its trailing comma or line terminator.
_RECORDS_CTE = rf"""
cut AS (
    SELECT upload_id, body || chr(13) || chr(10) AS ended,
           regexp_extract_all(ended, '(?:"(?:[^"]|"")*"|[^",\n]*?)(?:,|\r?\n)') AS cells
    FROM csv_upload),
cells AS (
    SELECT upload_id, generate_subscripts(cells, 1) AS place, unnest(cells) AS cell FROM cut
    WHERE array_to_string(cells, '') = ended),
placed AS (
    SELECT *, regexp_replace(cell, '(,|\r?\n)$', '') AS raw,
           count(*) FILTER (NOT ends_with(cell, ',')) OVER (
               PARTITION BY upload_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line
    FROM cells),
lines AS (
    SELECT upload_id, row_number() OVER (PARTITION BY upload_id ORDER BY line) - 1 AS record_number,
           list(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) ORDER BY place) AS fields
    FROM placed GROUP BY upload_id, line HAVING count(*) > 1 OR max(raw) <> ''),
headers AS (
    SELECT upload_id, fields AS header FROM lines
    WHERE record_number = 0 AND list_contains(fields, 'uuid') AND list_has_all({_COLUMNS}, fields)
      AND list_unique(fields) = len(fields)),
records AS MATERIALIZED (
    SELECT *, len(fields) = len(header) AS whole, nullif(fields[list_position(header, 'uuid')], '') AS uuid
    FROM lines JOIN headers USING (upload_id) WHERE record_number > 0)"""

CSV_UPLOAD_RECEIPTS = f"""
WITH {_RECORDS_CTE}
SELECT upload_id, if(upload_id IN (SELECT upload_id FROM headers), 'success', 'rejected') AS status,
       count(record_number) AS updated_rows, count(*) FILTER (NOT whole) AS malformed_records,
       count(DISTINCT uuid) FILTER (whole) AS distinct_uuids
FROM csv_upload LEFT JOIN records USING (upload_id) GROUP BY upload_id"""


def _csv_field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


CSV_UPSERT_GRANULES = f"""
WITH RECURSIVE {_RECORDS_CTE},
requests AS MATERIALIZED (
    SELECT uuid, 'upsert' AS op, header AS given_fields,
           row_number() OVER (PARTITION BY uuid ORDER BY upload_id, record_number) AS turn,
           {_csv_field("title")} AS title, {as_timestamp(_csv_field("ingestion_date"))} AS ingestion_date,
           {as_timestamp(_csv_field("downloaded_at"))} AS downloaded_at, {_csv_field("checksum")} AS checksum,
           {as_boolean(_csv_field("validated"))} AS validated, {as_integer(_csv_field("downloader_job_id"))} AS downloader_job_id,
           {_csv_field("s3_location")} AS s3_location, {_csv_field("download_status")} AS download_status
    FROM records WHERE whole AND uuid IS NOT NULL),
{_REPLAY_SQL}"""
