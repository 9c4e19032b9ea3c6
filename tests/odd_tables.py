"""Generate small synthetic test tables with ties, nulls, duplicates, hot keys and malformed text.

Values are drawn from short lists so that they collide often and fall exactly on the boundaries used by the queries.
"""

from __future__ import annotations

import csv
import json
from datetime import date, datetime, time, timedelta
from io import StringIO
from pathlib import Path
from random import Random

from scenelake import schemas
from tests.support import make_feed_body, md5, title, write_table

UUIDS = [f"u{n:03d}" for n in range(150)] + [
    "U001",
    "u001 ",
    "ü",
    "🛰",
    "￿",
    "a'b",
    "x" * 256,
    "x" * 257,
]
DAYS = [date(2021, 3, day) for day in (1, 14, 18, 21, 25, 26, 31)] + [
    date(2021, 4, day) for day in (1, 2, 8, 9, 11)
]
CLOCK_TIMES = [
    time(0),
    time(0, 0, 0, 1),
    time(2, 30),
    time(22),
    time(23, 30),
    time(23, 59, 59, 999999),
]
TILES = [
    "33XWG",
    "33XWH",
    "34XAA",
    "23EAB",
    "26EAB",
    "24EAB",
    "05CNT",
    "01ABC",
    "41UFW",
    "43WMW",
    "20TTB",
    "20TTB",
]
EDGE_CASE_TITLES = [
    "",
    "S2A_MSIL1C",
    "S2🛰_MSIL1C_T🛰\nB",
    "S2\n_MSIL1C_T33XWG_",
    "S2AxMSIL1C_T33XWG_",
    "S2A_MSIL1C_T24EAB_T23E",
    title().lower(),
    " " + title(),
    title() + "\n",
    title(sensed="20210230T094512"),
    title(sensed="20210301T094560"),
    title(produced="20210301T240000"),
    title(sensed="00000301T094512"),
    title("٣٣XWG"),
    "🛰" * 512,
    "t" * 513,
]
STATUSES = [*schemas.GRANULE_STATUSES, "SUCCESS", "SUCCESS", "ERROR"]
DETAILS = [
    None,
    "",
    "Code: 3",
    "Code: 03\nmore",
    "Code: 3\r\n",
    "Code: 1234567890",
    "\nCode: 3",
]
OPS = ["post", "post", "put", "put", "put", "delete"]
JOB_IDS = list(range(1, 25))
# File contents by UUID for downloaded granules whose files have the same base name.
SAME_NAME_CONTENTS = {"twin-a": b"kept", "twin-b": b"kept", "twin-c": b"overwritten"}
# Error codes for a granule's download attempts, one per day. Code 0 marks its only success; all later attempts fail.
HOPELESS = {"hopeless": [3, 3, 0, 22, None, 2, None]}


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    generator = _RowGenerator(seed)
    for table in schemas.INPUT_TABLES:
        write_table(data_dir, table, getattr(generator, table.name)())


class _RowGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.contents = {
            uuid: self.pick(uuid.encode() * 3, b"", b"shared", rate=0.2)
            for uuid in UUIDS
        }
        edge_case_names = [
            "same.zip",
            "_hidden",
            ".dot",
            "é 再.zip",
            "a%20b+c:d",
            "x.gz",
            "...",
            " ",
            "n" * 255,
            "filename",
        ]
        self.names = {
            uuid: self.pick(f"{index}.zip", *edge_case_names, rate=0.2)
            for index, uuid in enumerate(UUIDS)
        }

    def pick(self, default, *alternatives, rate: float = 0.15):
        return self.choice(alternatives) if self.random() < rate else default

    def some_uuids(self, fraction: float) -> list[str]:
        return [uuid for uuid in UUIDS if self.random() < fraction]

    def any_uuid(self, among: int = len(UUIDS)) -> str:
        return self.pick(self.choice(UUIDS[-among:]), UUIDS[0], rate=0.25)

    def any_time(self) -> datetime:
        return datetime.combine(self.choice(DAYS), self.choice(CLOCK_TIMES))

    def any_title(self) -> str:
        sensed, produced = (f"{self.choice(DAYS[:5]):%Y%m%d}T023000" for _ in range(2))
        return self.pick(
            title(self.choice(TILES), sensed, produced), *EDGE_CASE_TITLES, rate=0.2
        )

    def checksum(self, uuid: str) -> str | None:
        correct_md5 = md5(self.contents.get(uuid, b""))
        other_md5 = md5(self.contents[self.choice(UUIDS)])
        return self.pick(
            correct_md5,
            correct_md5.lower(),
            correct_md5.lower(),
            other_md5,
            None,
            "",
            f" {correct_md5}",
            "c" * 513,
            rate=0.5,
        )

    def granule_row(self, uuid: str) -> dict:
        edge_case_locations = (
            None,
            "scene-store/filename",
            "trial-store/filename",
            "filename",
            "l" * 1025,
        )
        return {
            "uuid": uuid,
            "title": self.any_title(),
            "ingestion_date": self.pick(self.any_time(), None),
            "downloaded_at": self.pick(self.any_time(), None, rate=0.3),
            "checksum": self.checksum(uuid),
            "validated": self.random() < 0.3,
            "downloader_job_id": self.pick(self.choice(JOB_IDS), None, 99),
            "s3_location": self.pick(
                f"scene-store/{self.names.get(uuid)}", *edge_case_locations, rate=0.45
            ),
            "download_status": self.pick(
                self.choice(STATUSES), "success", "LOST", rate=0.1
            ),
        }

    def feed_item(self, day: date) -> object:
        ts = datetime.combine(day, time()) + timedelta(
            hours=self.choice([0, 0, 2.5, 12, 24, 24, 25, -1])
        )
        invalid_timestamps = (
            f"{ts:%F}T24:00:00Z",
            f"{ts:%F %T}Z",
            f"{ts:%FT%T}",
            f"{ts:%FT%T}.5Z",
            f"{ts:%FT%T}Z\n",
            "",
            None,
            7,
        )
        raw_timestamp = self.pick(
            f"{ts:%FT%T}{self.choice(['', '.000', '.001'])}Z",
            "2021-02-30T00:00:00Z",
            *invalid_timestamps,
            rate=0.1,
        )
        dates = [
            {
                "name": self.pick("ingestiondate", "IngestionDate", rate=0.03),
                "content": raw_timestamp,
            }
        ]
        extra_date = {"name": "ingestiondate", "content": f"{ts:%FT%T}Z"}
        dates = self.pick(dates, [], None, [None, 3, *dates], [*dates, extra_date])
        item = {
            "id": self.pick(self.any_uuid(), "", None, rate=0.04),
            "title": self.any_title(),
            "date": dates,
        }
        return self.pick(item, None, "text", 5, [], {}, {"id": "untitled"}, rate=0.05)

    def feed_page(self) -> list[dict]:
        pages = []
        for read_index in range(45):
            day, offset, total = (
                self.choice([*DAYS, DAYS[8], DAYS[10]]),
                0,
                self.choice([0, 1, 30, 31, 45, 61]),
            )
            for _ in range(self.randint(1, 6)):
                items = [
                    self.feed_item(day)
                    for _ in range(self.choice([0, 1, 1, 2, 7, 15, 30]))
                ]
                body = make_feed_body(
                    items[0] if len(items) == 1 else items,
                    str(self.pick(total, total + 1, 2)),
                )
                edge_case_bodies = (
                    *(
                        None,
                        "",
                        "[]",
                        "null",
                        "{}",
                        '{"feed":null}',
                        '{"feed":[]}',
                        '{"feed":{}}',
                        f"[{body}]",
                    ),
                    *(
                        body[:-1],
                        body + "}",
                        body + " x",
                        body + body,
                        f"{body},{body}",
                        f" {body}\n",
                    ),
                    *(
                        make_feed_body(items, raw_total)
                        for raw_total in (
                            None,
                            "",
                            "-1",
                            " 3",
                            "3\n",
                            "1234567890",
                            "٣",
                            12,
                        )
                    ),
                    *(make_feed_body(raw_items, "5") for raw_items in (None, "[]", 3)),
                    body.replace('"feed"', "'feed'"),
                )
                for _ in range(self.pick(1, 0, 2, 2)):
                    pages.append(
                        {
                            "read_id": read_index // 2,
                            "query_day": day,
                            "start_offset": self.pick(
                                offset, -1, offset + 1, rate=0.05
                            ),
                            "fetched_at": self.any_time(),
                            "http_status": self.pick(200, 500, 204, rate=0.06),
                            "body": self.pick(body, *edge_case_bodies, rate=0.25),
                        }
                    )
                offset += len(items)
        return self.numbered(pages, "page_id")

    def catalogue_product(self) -> list[dict]:
        return [
            {
                "uuid": uuid,
                "title": self.any_title(),
                "platform_name": self.pick("S2", "S1", "s2", None, rate=0.05),
                "processing_level": self.pick("Level-1C", "Level-2A", None, rate=0.05),
                "ingested_at": self.pick(self.any_time(), None, rate=0.05),
                "size_bytes": self.pick(len(self.contents[uuid]), None, -1, 2**40),
                "checksum": self.checksum(uuid),
            }
            for uuid in self.some_uuids(0.95)
        ]

    def product_file(self) -> list[dict]:
        same_name_files = [
            {
                "uuid": uuid,
                "file_path": f"/{uuid}/twin.zip",
                "content": SAME_NAME_CONTENTS[uuid],
            }
            for uuid in SAME_NAME_CONTENTS
        ]
        return same_name_files + [
            {
                "uuid": uuid,
                "file_path": self.choice(["", "/in box/", "a//"]) + self.names[uuid],
                "content": self.pick(self.contents[uuid], None),
            }
            for uuid in self.some_uuids(0.9)
        ]

    def granule(self) -> list[dict]:
        downloaded_fields = {
            "title": title(),
            "s3_location": "scene-store/twin.zip",
            "download_status": "SUCCESS",
        }
        same_name_granules = [
            downloaded_fields | {"uuid": uuid, "checksum": md5(content)}
            for uuid, content in SAME_NAME_CONTENTS.items()
        ]
        failing_granules = [
            {"uuid": uuid, "title": title(), "download_status": "ERROR"}
            for uuid in HOPELESS
        ]
        return (
            same_name_granules
            + failing_granules
            + [self.granule_row(uuid) for uuid in self.some_uuids(0.7)]
        )

    def job(self) -> list[dict]:
        return [
            {
                "id": job_id,
                "job_name": self.pick("daily", "j" * 129),
                "start_time": datetime.combine(
                    DAYS[job_id % len(DAYS)], self.choice(CLOCK_TIMES)
                ),
                "end_time": self.pick(None, self.any_time(), rate=0.5),
                "date_handled": self.pick(
                    self.choice(DAYS), None, DAYS[2], DAYS[2], rate=0.4
                ),
                "status": self.pick(
                    "STARTED", "SUCCESS", "FAILED", "started", rate=0.4
                ),
                "error_summary": self.pick(None, "", "e" * 1025),
            }
            for job_id in JOB_IDS
        ]

    def log_row(self) -> dict:
        uuid = self.any_uuid(among=30)
        worker = self.pick("1", "01", "2", "1234567890", "", rate=0.3)
        summaries = [
            f"Fetch failed {uuid}",
            *(
                f"{verb} {uuid} at #{worker}"
                for verb in ("Storing", "Storing", "Stored")
            ),
        ]
        summary = self.choice(summaries)
        seconds = self.choice(
            [0, 299.999999, 300, 600, 900.000001, 1500, 86_100, 86_400]
        )
        return {
            "logged_at": datetime.combine(
                self.choice(DAYS[1:4]), self.choice(CLOCK_TIMES[:3])
            )
            + timedelta(0, seconds),
            "job_id": self.pick(self.choice(JOB_IDS), 1, 1, 2, None, 99, rate=0.7),
            "log_level": self.pick(self.choice(schemas.LOG_LEVELS), "ERROR", "error"),
            "summary": self.pick(
                summary, None, "", summary + "\n", "Fetch failed ", "s" * 513
            ),
            "details": self.choice(DETAILS),
        }

    def job_log(self) -> list[dict]:
        rows = self.numbered([self.log_row() for _ in range(500)], "id")
        upload_rows = [row for row in rows if (row["summary"] or "").startswith("Stor")]
        fetch_rows = [
            row | {"summary": f"Fetch finished {row['summary'].split(' ')[1]}"}
            for row in upload_rows[::2]
        ]
        return rows + [
            row | {"id": log_id} for log_id, row in enumerate(fetch_rows, 10_000)
        ]

    def delay(self, status: str) -> timedelta:
        """Return an event delay: usually zero for start and feed-end events, and the 10-minute stall threshold for others."""
        return timedelta(
            seconds=self.pick(0 if "D" in status else 600, 0, 5, 600.000001, rate=0.3)
        )

    def download_event(self) -> list[dict]:
        events = []
        for job_id in [*JOB_IDS[:-2], 99]:
            start = datetime.combine(
                DAYS[job_id % len(DAYS)],
                self.choice([time(1, 50), time(21, 50), time(23, 20)]),
            )
            status_updates = [(None, "FEED_END")] * self.choice([0, 1, 1, 2])
            for _ in range(120 if job_id == 1 else self.choice([0, 1, 1, 2, 6])):
                uuid = self.pick(self.any_uuid(), None, rate=0.05)
                statuses = [
                    "NOT_STARTED",
                    "DOWNLOADING",
                    self.choice(["SUCCESS", "ERROR"]),
                ]
                status_updates += [
                    (uuid, status) for status in statuses if self.random() < 0.9
                ]
                status_updates += [
                    (uuid, self.choice([*STATUSES, "FEED_END", "lost"]))
                ] * self.pick(0, 1, rate=0.3)
            events += [
                {
                    "uuid": uuid,
                    "job_id": job_id,
                    "status": status,
                    "event_time": start + self.delay(status),
                    "checksum": self.checksum(uuid),
                    "error_code": self.choice([None, 2, 22]),
                }
                for uuid, status in status_updates
            ]
        retry_events = [
            {
                "uuid": uuid,
                "job_id": 50 + attempt,
                "status": status,
                "event_time": midnight,
                "error_code": code,
            }
            for uuid, codes in HOPELESS.items()
            for attempt, (code, midnight) in enumerate(
                zip(codes, (datetime.combine(day, time()) for day in DAYS))
            )
            for status in ("DOWNLOADING", "SUCCESS" if code == 0 else "ERROR")
        ]
        retry_events = [
            event | {"event_id": event_id}
            for event_id, event in enumerate(retry_events, 100_000)
        ]
        return retry_events + self.with_copies(self.numbered(events, "event_id"))

    def bucket_object(self) -> list[dict]:
        uuid_by_path = {
            f"{self.pick('scene-store', 'trial-store')}/{self.names[uuid]}": uuid
            for uuid in self.some_uuids(0.8)
        }
        same_name_object = {
            "object_path": "scene-store/twin.zip",
            "size_bytes": 4,
            "checksum": md5(b"kept").lower(),
        }
        return [same_name_object | {"modified_at": datetime(2021, 3, 4)}] + [
            {
                "object_path": path,
                "size_bytes": 3,
                "checksum": self.checksum(uuid),
                "modified_at": self.any_time(),
            }
            for path, uuid in uuid_by_path.items()
        ]

    def given_fields(self) -> list[str]:
        return [
            name
            for name in schemas.GRANULE.columns[1:]
            if self.random() < (0.7 if name == "title" else 0.3)
        ]

    def granule_change(self) -> list[dict]:
        requests = []
        for _ in range(700):
            row = self.granule_row(self.any_uuid())
            field_names = self.given_fields()
            requests.append(
                {name: self.pick(value, None, rate=0.05) for name, value in row.items()}
                | {
                    "op": self.pick(self.choice(OPS), "PUT", "upsert", rate=0.05),
                    "given_fields": self.pick(
                        field_names,
                        None,
                        [],
                        [*field_names, None, "uuid", "other", *field_names],
                    ),
                }
            )
        return self.with_copies(self.numbered(requests, "change_id"))

    def job_change(self) -> list[dict]:
        values = {
            "job_name": "by hand",
            "start_time": datetime(2021, 4, 1),
            "needs_review": False,
            "review_number": 1,
        }
        requests = [
            {name: self.pick(value, None, rate=0.05) for name, value in values.items()}
            | {
                "op": self.pick(self.choice(OPS), "PUT", rate=0.05),
                "job_id": self.pick(self.randint(1, 60), None, 1),
                "given_fields": self.pick(
                    [name for name in schemas.JOB.columns if self.random() < 0.7], None
                ),
                "status": self.pick("FAILED", "failed", rate=0.05),
                "error_summary": self.pick(None, "🛰" * 1024, "x" * 1025),
            }
            for _ in range(300)
        ]
        return self.with_copies(self.numbered(requests, "change_id"))

    def as_text(self, value: object) -> str:
        text = (
            ""
            if value is None
            else str(value).lower() if isinstance(value, bool) else str(value)
        )
        edge_cases = (
            "",
            f" {text}",
            'a "b", c\r\n\nd\\',
            "TRUE",
            "2021-02-30 00:00:00",
            "-7",
            "007",
            "9" * 19,
            "1.0",
        )
        return self.pick(text, *edge_cases, rate=0.1)

    def csv_upload(self) -> list[dict]:
        uploads = []
        for _ in range(60):
            header = self.sample(
                columns := ["uuid", *self.given_fields()], len(columns)
            )
            header = self.pick(
                header, header[1:], [*header, "remark"], [*header, "uuid"], ["UUID"]
            )
            buffer = StringIO()
            line_end = self.choice(["\n", "\r\n"])
            writer = csv.writer(
                buffer,
                lineterminator=line_end,
                quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            )
            writer.writerow(header)
            for _ in range(self.randint(0, 15)):
                row = self.granule_row(self.any_uuid())
                fields = [self.as_text(row.get(name)) for name in header]
                writer.writerow(
                    self.pick(fields, fields[1:], [*fields, ""], [], rate=0.1)
                )
            body = buffer.getvalue()
            edge_case_bodies = (
                "",
                line_end + body,
                body.removesuffix(line_end),
                body + '"open',
                body + '"a"b',
                body + 'a"b"',
            )
            uploads.append(
                {
                    "received_at": self.any_time(),
                    "body": self.pick(body, *edge_case_bodies, rate=0.25),
                }
            )
        return self.numbered(uploads, "upload_id")

    def log_call(self) -> list[dict]:
        calls = [
            {
                "called_at": self.any_time(),
                "job_id": self.choice([1, None, 99]),
                "log_level": self.choice([*schemas.LOG_LEVELS, None, "info", ""]),
                "message": self.choice([None, "", " padded ", "🛰" * 600]),
                "detail_lines": self.choice(
                    [None, [], [None], [""], ["", ""], ["a", None, "", "b"]]
                ),
            }
            for _ in range(80)
        ]
        return self.numbered(calls, "call_id")

    def legacy_row(self) -> list[dict]:
        rows = []
        for _ in range(400):
            table_name = self.choice(["granule", "job_log"])
            if table_name == "granule":
                row = self.granule_row(self.any_uuid(60))
            else:
                row = self.log_row() | {"id": self.randint(1, 40)}
            payload = {
                key: self.pick(value, None, "n/a", rate=0.04)
                for key, value in row.items()
                if self.random() > 0.02
            }
            body = json.dumps(payload, default=str)
            rows.append(
                {
                    "source_table": self.pick(table_name, "job", rate=0.03),
                    "schema_version": self.pick(self.choice([2, 3, 4]), 1, 9, rate=0.1),
                    "exported_at": datetime(2021, 2, self.randint(1, 3)),
                    "body": self.pick(
                        body, body[:-1], body + "x", f"[{body}]", "", "null", rate=0.1
                    ),
                }
            )
        return self.numbered(rows, "row_id")

    def numbered(self, rows: list[dict], id_column: str) -> list[dict]:
        """Assign each row a unique random ID. IDs are unordered, have gaps and may be negative."""
        return [
            row | {id_column: row_id}
            for row, row_id in zip(
                rows, self.sample(range(-20, 3 * len(rows)), len(rows))
            )
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))
