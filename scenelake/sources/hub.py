"""Hub client that fetches search pages, product files and checksums on the executors."""

from __future__ import annotations

import sys
import time
from base64 import b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from netrc import netrc
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scenelake.functions.links import SearchQuery, product_links
from scenelake.functions.times import from_unix_seconds
from scenelake.settings import IN_FLIGHT_LIMIT, RunClock
from scenelake.sources.downloads import Fetcher
from scenelake.sources.object_store import CHUNK_BYTES, Reader

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The ``http_status`` of a request that did not receive a complete response.
NO_ANSWER = 0

_ANSWER = "answered double, http_status int, body string"
_ANSWERS_PER_BATCH = 100
# JSON path of the checksum in the hub's product response.
_CHECKSUM_PATH = "$.d.Checksum.Value"


@dataclass(frozen=True)
class UrlReader:
    """A ``Reader`` for URLs. ``netrc_file`` is a file on the executors with credentials for the URL's host.

    The password is read at request time, so it never appears in query plans, logs or serialized tasks.
    """

    netrc_file: str | None = None
    timeout_seconds: float = 120

    def request(self, url: str) -> Request:
        """Build the request for a URL. Credentials are not forwarded on redirects."""
        request = Request(url)
        if self.netrc_file and (
            credentials := netrc(self.netrc_file).authenticators(urlsplit(url).hostname)
        ):
            user, _, password = credentials
            token = b64encode(f"{user}:{password}".encode()).decode()
            request.add_unredirected_header("Authorization", f"Basic {token}")
        return request

    def __call__(self, url: str) -> Iterator[bytes]:
        with urlopen(self.request(url), timeout=self.timeout_seconds) as response:
            content_length, bytes_received = response.headers.get("Content-Length"), 0
            while chunk := response.read(CHUNK_BYTES):
                bytes_received += len(chunk)
                yield chunk
        if content_length is not None and bytes_received < int(content_length):
            raise ConnectionError(
                f"the answer broke off after {bytes_received} of {content_length} bytes"
            )


@dataclass(frozen=True)
class Hub:
    """Client for the hub at ``address``, limited to ``in_flight`` concurrent requests across the cluster."""

    address: str
    read: Reader = UrlReader()
    in_flight: int = IN_FLIGHT_LIMIT

    def __post_init__(self) -> None:
        if self.in_flight < 1:
            raise ValueError(
                f"at least one call must be allowed in flight, not {self.in_flight}"
            )

    @property
    def fetcher(self) -> Fetcher:
        """A ``Fetcher`` that downloads each product's file."""
        return Fetcher(self._product_link("download_link"), self.read, self.in_flight)

    def search(
        self, requests: DataFrame, search: SearchQuery, clock: RunClock
    ) -> DataFrame:
        """Add ``fetched_at``, ``http_status`` and ``body`` to each request (``query_day``, ``start_offset``).

        HTTP errors are returned as rows and never fail the task. The result is lazy, so callers should materialize it.
        """
        url = search.link(
            f"{self.address.rstrip('/')}/search",
            F.col("query_day"),
            F.col("start_offset"),
        )
        fetched_at = from_unix_seconds(F.col("answered") + clock.offset_seconds)
        return (
            self._ask(requests, url)
            .withColumn("fetched_at", fetched_at)
            .drop("answered")
        )

    def checksums(self, products: DataFrame) -> DataFrame:
        """Return each ``uuid`` with its published ``checksum`` (null if unavailable). The result is lazy."""
        responses = self._ask(
            products.select("uuid"), self._product_link("checksum_link")
        )
        checksum = F.when(
            F.col("http_status") == 200, F.get_json_object("body", _CHECKSUM_PATH)
        )
        return responses.select("uuid", checksum.alias("checksum"))

    def _product_link(self, kind: str) -> Column:
        return product_links(
            F.url_encode("uuid"), f"{self.address.rstrip('/')}/odata/v1"
        )[kind]

    def _ask(self, requests: DataFrame, url: Column) -> DataFrame:
        partitioned_df = requests.withColumn("link", url).repartition(
            self.in_flight, "link"
        )
        schema = StructType([*requests.schema, *StructType.fromDDL(_ANSWER)])
        return partitioned_df.mapInArrow(partial(_fetch_batches, self.read), schema)


def _fetch_batches(
    read: Reader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ANSWERS_PER_BATCH):
            requests = batch.slice(start, _ANSWERS_PER_BATCH)
            timestamps, statuses, bodies = zip(
                *(_fetch_response(read, url) for url in requests["link"].to_pylist())
            )
            yield (
                requests.drop_columns(["link"])
                .append_column("answered", pa.array(timestamps, pa.float64()))
                .append_column("http_status", pa.array(statuses, pa.int32()))
                .append_column("body", pa.array(bodies, pa.string()))
            )


def _fetch_response(read: Reader, url: str) -> tuple[float, int, str]:
    try:
        status, body = 200, b"".join(read(url)).decode(errors="replace")
    except Exception as error:
        status, body = (
            error.code if isinstance(error, HTTPError) else NO_ANSWER
        ), f"{type(error).__name__}: {error}"
    return time.time(), status, body
