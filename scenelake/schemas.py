"""Table schemas: columns, primary keys, defaults and constraints."""

from __future__ import annotations

from dataclasses import dataclass, replace

GRANULE_STATUSES = (
    "NOT_STARTED",
    "DOWNLOADING",
    "SUCCESS",
    "ERROR",
    "INVALID",
    "ARCHIVED",
)
JOB_STATUSES = ("STARTED", "SUCCESS", "FAILED")
LOG_LEVELS = ("INFO", "WARNING", "ERROR")

# Granule statuses grouped by acquisition state: stored, eligible for retry, or pending.
STORED_STATUSES = ("SUCCESS", "ARCHIVED")
RETRYABLE_STATUSES = ("ERROR", "INVALID")
PENDING_STATUSES = ("NOT_STARTED", "DOWNLOADING")


@dataclass(frozen=True)
class Field:
    """A column with its Spark SQL type and its constraints."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table schema, keyed by its first ``key_size`` columns and optionally partitioned by day on ``day_of``."""

    name: str
    fields: tuple[Field, ...]
    key_size: int = 1
    day_of: str | None = None

    @classmethod
    def of(
        cls, name: str, /, key_size: int = 1, day_of: str | None = None, **types: str
    ) -> Table:
        """Declare a table without constraints from ``column="type"`` pairs."""
        return cls(
            name,
            tuple(Field(column, data_type) for column, data_type in types.items()),
            key_size,
            day_of,
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def key(self) -> list[str]:
        return self.columns[: self.key_size]

    @property
    def value_fields(self) -> tuple[Field, ...]:
        """The non-key fields."""
        return self.fields[self.key_size :]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def without(self, *names: str) -> Table:
        """Return a copy of this schema with the given columns dropped."""
        fields = tuple(field for field in self.fields if field.name not in names)
        return replace(
            self, fields=fields, day_of=None if self.day_of in names else self.day_of
        )

    def extended(self, name: str, /, **types: str) -> Table:
        """Return a new schema called ``name`` with the given columns appended."""
        return Table(name, self.fields + Table.of(name, **types).fields, self.key_size)


def build_change_table(table: Table) -> Table:
    """Build the change request schema for ``table``. A request sets only the columns listed in ``given_fields``."""
    key_types = {name: table.field(name).type for name in table.key}
    value_types = {field.name: field.type for field in table.value_fields}
    name = f"{table.name}_change"
    return Table.of(
        name,
        change_id="bigint",
        op="string",
        **key_types,
        given_fields="array<string>",
        **value_types,
    )


GRANULE = Table(
    "granule",
    (
        Field("uuid", "string", required=True, max_length=256),
        Field("title", "string", required=True, max_length=512),
        Field("ingestion_date", "timestamp_ntz"),
        Field("downloaded_at", "timestamp_ntz"),
        Field("checksum", "string", max_length=512),
        Field("validated", "boolean", required=True, default=False),
        Field("downloader_job_id", "bigint"),
        Field("s3_location", "string", max_length=1024),
        Field(
            "download_status",
            "string",
            required=True,
            allowed=GRANULE_STATUSES,
            default="NOT_STARTED",
        ),
    ),
)

JOB = Table(
    "job",
    (
        Field("id", "bigint", required=True),
        Field("job_name", "string", required=True, max_length=128),
        Field("start_time", "timestamp_ntz", required=True),
        Field("end_time", "timestamp_ntz"),
        Field("date_handled", "date"),
        Field("needs_review", "boolean", required=True, default=True),
        Field("review_number", "int", required=True, default=0),
        Field(
            "status", "string", required=True, allowed=JOB_STATUSES, default="STARTED"
        ),
        Field("error_summary", "string", max_length=1024),
    ),
)

JOB_LOG = Table(
    "job_log",
    (
        Field("id", "bigint", required=True),
        Field("logged_at", "timestamp_ntz", required=True),
        Field("job_id", "bigint"),
        Field("log_level", "string", required=True, allowed=LOG_LEVELS, default="INFO"),
        Field("summary", "string", max_length=512),
        Field("details", "string"),
    ),
    day_of="logged_at",
)

LEDGER_TABLES = (GRANULE, JOB, JOB_LOG)

FEED_PAGE = Table.of(
    "feed_page",
    page_id="bigint",
    read_id="bigint",
    query_day="date",
    start_offset="int",
    fetched_at="timestamp_ntz",
    http_status="int",
    body="string",
)

CATALOGUE_PRODUCT = Table.of(
    "catalogue_product",
    uuid="string",
    title="string",
    platform_name="string",
    processing_level="string",
    ingested_at="timestamp_ntz",
    size_bytes="bigint",
    checksum="string",
)

PRODUCT_FILE = Table.of(
    "product_file", uuid="string", file_path="string", content="binary"
)

DOWNLOAD_EVENT = Table.of(
    "download_event",
    event_id="bigint",
    uuid="string",
    job_id="bigint",
    status="string",
    event_time="timestamp_ntz",
    checksum="string",
    error_code="int",
)

BUCKET_OBJECT = Table.of(
    "bucket_object",
    object_path="string",
    size_bytes="bigint",
    checksum="string",
    modified_at="timestamp_ntz",
)

GRANULE_CHANGE = build_change_table(GRANULE)

# A change request identifies its target job by ``job_id``.
JOB_CHANGE = build_change_table(
    replace(JOB, fields=(Field("job_id", "bigint"), *JOB.value_fields))
)

CSV_UPLOAD = Table.of(
    "csv_upload", upload_id="bigint", received_at="timestamp_ntz", body="string"
)

LOG_CALL = Table.of(
    "log_call",
    call_id="bigint",
    called_at="timestamp_ntz",
    job_id="bigint",
    log_level="string",
    message="string",
    detail_lines="array<string>",
)

LEGACY_ROW = Table.of(
    "legacy_row",
    row_id="bigint",
    source_table="string",
    schema_version="int",
    exported_at="timestamp_ntz",
    body="string",
)

INPUT_TABLES = (
    *LEDGER_TABLES,
    FEED_PAGE,
    CATALOGUE_PRODUCT,
    PRODUCT_FILE,
    DOWNLOAD_EVENT,
    BUCKET_OBJECT,
    GRANULE_CHANGE,
    CSV_UPLOAD,
    LOG_CALL,
    LEGACY_ROW,
    JOB_CHANGE,
)
