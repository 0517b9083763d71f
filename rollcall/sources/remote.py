"""Client for the web API that publishes the rosters and votings."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollcall.schemas import STRING, struct_of
from rollcall.sources.raw import Delivery

_TIMEOUT_SECONDS = 30
_RESPONSES_PER_BATCH = 100


def http_get(url: str) -> str:
    """Fetch ``url`` and return the response body decoded as UTF-8."""
    with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode()


def _is_permanent_error(error: Exception) -> bool:
    is_client_error = (
        isinstance(error, HTTPError) and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
    )
    return is_client_error and error.code != HTTPStatus.TOO_MANY_REQUESTS


@dataclass(frozen=True)
class RemoteSource:
    """An HTTP document source with rate limiting and retries.

    :param base_url: URL prefix for resource paths such as ``term10/MP``.
    :param connections: number of concurrent fetch tasks.
    :param pause_seconds: per-task delay before each request. It doubles on every retry (exponential backoff).
    :param get: function that fetches one URL; override it to add headers or a proxy.
    """

    base_url: str
    connections: int = 4
    pause_seconds: float = 0.2
    retries: int = 3
    get: Callable[[str], str] = http_get

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Fetch each row's ``resource``, adding the response body as ``json_text`` or the failure as ``error``.

        Every evaluation of the result repeats the HTTP requests, so write it out before using it.
        """
        schema = StructType(
            [*requests.schema, *struct_of(json_text=STRING, error=STRING)]
        )
        return requests.repartition(self.connections, "resource").mapInArrow(
            self._fetch_batches, schema
        )

    def _fetch_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.slice(offset, _RESPONSES_PER_BATCH)
                bodies, errors = zip(
                    *map(self._fetch_one, chunk["resource"].to_pylist())
                )
                chunk = chunk.append_column("json_text", pa.array(bodies, pa.string()))
                yield chunk.append_column("error", pa.array(errors, pa.string()))

    def _fetch_one(
        self, resource: str, attempt: int = 0
    ) -> tuple[str | None, str | None]:
        time.sleep(self.pause_seconds * 2**attempt)
        try:
            return self.get(f"{self.base_url.rstrip('/')}/{resource}"), None
        except (OSError, HTTPException, UnicodeDecodeError) as error:
            if attempt == self.retries or _is_permanent_error(error):
                return None, repr(error)
        return self._fetch_one(resource, attempt + 1)


@dataclass(frozen=True)
class MirrorSource:
    """A table-backed mirror of the remote source: its ``listings`` and the documents it serves."""

    listings: DataFrame
    delivery: Delivery

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Look up ``json_text`` by exact match on ``doc_type`` and ``file_path``, setting ``error`` if it is missing."""
        responses = requests.join(
            self.delivery.documents().drop("landed_at"),
            ["doc_type", "file_path"],
            "left",
        )
        return responses.withColumn(
            "error", F.when(F.isnull("json_text"), "the mirror has no such document")
        )
