"""HTTP client for the clubs' servers, which return one feed and one day per request."""

import json
import time
from base64 import b64encode
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from http.client import HTTPException
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    date_add,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from tillgate.schemas import TABLES
from tillgate.sources.shipping import ship_package

# The HTTP method and path of each feed.
ENDPOINTS = {
    "visits": ("POST", "v1/"),
    "sales": ("GET", "v3/purchase_history_new"),
    "refunds": ("GET", "v3/refunds_history_new"),
}

# All servers use this time zone for day boundaries. DAY_START is appended to request dates.
SERVER_ZONE = timezone(timedelta(hours=3))
DAY_START = " 00:00 +03:00"

# Sentinel status recorded when the server does not respond.
NO_RESPONSE = 0

_RETRYABLE_STATUSES = {NO_RESPONSE, 429, 500, 502, 503, 504}

_REPLY_SCHEMA = pa.schema(
    {
        "reply_id": pa.int64(),
        "feed": pa.string(),
        "club_id": pa.string(),
        "day": pa.date32(),
        "status": pa.int32(),
        "body": pa.string(),
        "fetched_at": pa.timestamp("us"),
    }
)

ApiResponse = tuple[int, str | None]


def send_over_http(request: Request, timeout: float) -> ApiResponse:
    try:
        with urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8-sig", "replace")
    except HTTPError as error:
        return error.code, str(error.reason)
    except (OSError, HTTPException) as error:
        return NO_RESPONSE, str(error)


@dataclass(frozen=True)
class ClubServer:
    url: str
    api_key: str = field(repr=False)


@dataclass(frozen=True)
class ClubApi:
    """API client. URLs and credentials are serialized with tasks, never put in columns or plans."""

    servers: Mapping[str, ClubServer]
    login: str
    password: str = field(repr=False)
    connections_per_club: int = 2
    timeout_seconds: float = 120
    attempts: int = 3
    pause_seconds: float = 2
    send: Callable[[Request, float], ApiResponse] = send_over_http

    @classmethod
    def from_file(cls, path: str) -> "ClubApi":
        """Load the client's fields from a JSON file, with ``servers`` keyed by club id."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        servers = {
            club_id: ClubServer(**server)
            for club_id, server in settings["servers"].items()
        }
        return cls(**settings | {"servers": servers})

    def request(self, request_spec: Mapping[str, str]) -> Request:
        """Build the HTTP request for one row of ``describe_requests``."""
        club_id = request_spec["club_id"]
        start = request_spec["start_text"]
        end = request_spec["end_text"]
        server = self.servers[club_id]
        url = f"{server.url.rstrip('/')}/{request_spec['path']}"
        auth_headers = {
            "Authorization": "Basic "
            + b64encode(f"{self.login}:{self.password}".encode()).decode()
        }
        if request_spec["feed"] == "visits":
            payload = {
                "Method": "post_visits_history",
                "ClubId": club_id,
                "Parameters": {"StartDate": start, "EndDate": end},
                "Request_id": str(uuid4()),
            }
            request = Request(
                url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
            )
        else:
            request = Request(
                f"{url}?{urlencode({'start_date': start, 'end_date': end})}"
            )
            auth_headers |= {"clubid": club_id, "apikey": server.api_key}
        for name, value in auth_headers.items():
            request.add_unredirected_header(name, value)
        return request

    def ask(self, request_spec: Mapping[str, str]) -> ApiResponse:
        """Send the request, retrying transient failures with exponential backoff."""
        status, body = self.send(self.request(request_spec), self.timeout_seconds)
        for retry in range(self.attempts - 1):
            if status not in _RETRYABLE_STATUSES:
                break
            time.sleep(self.pause_seconds * 2**retry)
            status, body = self.send(self.request(request_spec), self.timeout_seconds)
        return status, body


def describe_requests(days: DataFrame) -> DataFrame:
    """Add the time range, HTTP method and path to rows of ``club_id``, ``feed`` and ``day``."""

    def format_day_start(day: Column) -> Column:
        return concat(day.cast("string"), lit(DAY_START))

    def get_endpoint_field(index: int) -> Column:
        return coalesce(
            *(
                when(col("feed") == feed, endpoint[index])
                for feed, endpoint in ENDPOINTS.items()
            )
        )

    return days.withColumns(
        {
            "start_text": format_day_start(col("day")),
            "end_text": format_day_start(date_add("day", 1)),
            "http_method": get_endpoint_field(0),
            "path": get_endpoint_field(1),
        }
    )


def fetch_replies(days: DataFrame, api: ClubApi, first_reply_id: int) -> DataFrame:
    """Fetch each club, feed and day on the executors, recording failed requests as replies too.

    Each club's requests are hashed into ``connections_per_club`` queues, each processed by one
    task, so server load does not grow with cluster size. Every evaluation of the result resends
    the requests, so write it only once. ``fetched_at`` is in the servers' time zone.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request_spec in batch.to_pylist():
                status, body = api.ask(request_spec)
                now = datetime.now(SERVER_ZONE).replace(tzinfo=None)
                reply = request_spec | {
                    "status": status,
                    "body": body,
                    "fetched_at": now,
                }
                yield pa.RecordBatch.from_pylist([reply], _REPLY_SCHEMA)

    ship_package(days.sparkSession)
    queues_per_club = api.connections_per_club
    num_queues = max(len(api.servers), 1) * queues_per_club
    server_index = (
        array_position(lit(sorted(api.servers)).cast("array<string>"), col("club_id"))
        - 1
    )
    queue_id = server_index * queues_per_club + pmod(
        xxhash64("feed", "day"), lit(queues_per_club)
    )
    queue_position = (
        row_number().over(Window.partitionBy("queue").orderBy("day", "feed")) - 1
    )
    return (
        describe_requests(days)
        .withColumn("queue", queue_id.cast("int"))
        .repartitionById(num_queues, "queue")
        .withColumn(
            "reply_id",
            first_reply_id + queue_position.cast("bigint") * num_queues + col("queue"),
        )
        .mapInArrow(fetch_partition, TABLES["api_replies"].ddl)
    )
