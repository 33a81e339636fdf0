"""Tests for fetching from the club API. URLs and credentials are fake, and no requests are sent."""

import json
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse
from urllib.request import Request

import pytest
from pyspark import TaskContext

from tests.rows import club, day, payment, reply, visit, write_tables
from tests.support import collect_sorted_rows
from tillgate.plans.feeds.fetching import feed_fetch_live
from tillgate.plans.feeds.planning import fetch_gaps
from tillgate.sources import club_api
from tillgate.sources.club_api import (
    NO_RESPONSE,
    ClubApi,
    ClubServer,
    describe_requests,
    fetch_replies,
    send_over_http,
)
from tillgate.sources.tables import Tables

pytestmark = pytest.mark.side_by_side

SERVERS = {
    name: ClubServer(f"https://{name}.invalid/api/", f"key-{name}") for name in "AB"
}


def api(**settings) -> ClubApi:
    return ClubApi(SERVERS, "user", "sesame", pause_seconds=0, **settings)


@pytest.fixture(scope="module")
def windows(spark):
    feed_days = [
        ("A", feed, day("2024-12-31")) for feed in ("visits", "sales", "refunds")
    ]
    requests_df = describe_requests(
        spark.createDataFrame(feed_days, "club_id string, feed string, day date")
    )
    return {row.feed: row.asDict() for row in requests_df.collect()}


def test_visits_request_uses_post(windows):
    request = api().request(windows["visits"])
    payload = json.loads(request.data)
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://A.invalid/api/v1/",
    )
    assert request.get_header("Authorization") == "Basic dXNlcjpzZXNhbWU="
    assert (payload["Method"], payload["ClubId"]) == ("post_visits_history", "A")
    assert payload["Parameters"] == {
        "StartDate": "2024-12-31 00:00 +03:00",
        "EndDate": "2025-01-01 00:00 +03:00",
    }


def test_refunds_request_uses_get(windows):
    request = api().request(windows["refunds"])
    url = urlparse(request.full_url)
    assert (request.get_method(), url.path) == ("GET", "/api/v3/refunds_history_new")
    assert (request.get_header("Clubid"), request.get_header("Apikey")) == (
        "A",
        "key-A",
    )
    assert parse_qs(url.query) == {
        "start_date": ["2024-12-31 00:00 +03:00"],
        "end_date": ["2025-01-01 00:00 +03:00"],
    }


@pytest.mark.parametrize(
    ("statuses", "landed"),
    [([503, NO_RESPONSE, 200], 200), ([401, 200], 401), ([500, 502, 504, 200], 504)],
)
def test_retries_only_transient_errors(windows, statuses, landed):
    status_iter = iter(statuses)
    assert (
        api(send=lambda request, timeout: (next(status_iter), "")).ask(
            windows["sales"]
        )[0]
        == landed
    )


@pytest.mark.parametrize(
    ("failure", "status"),
    [(HTTPError("", 429, "slow down", None, None), 429), (TimeoutError(), NO_RESPONSE)],
)
def test_http_errors_are_returned_as_status_codes(monkeypatch, failure, status):
    def failing_urlopen(request, timeout):
        raise failure

    monkeypatch.setattr(club_api, "urlopen", failing_urlopen)
    assert send_over_http(Request("https://A.invalid/"), 1)[0] == status


def test_settings_load_from_file_and_repr_hides_secrets(tmp_path):
    settings = {
        "login": "user",
        "password": "sesame",
        "servers": {"A": {"url": "https://A.invalid", "api_key": "sesame"}},
    }
    (tmp_path / "api.json").write_text(json.dumps(settings))
    api_client = ClubApi.from_file(tmp_path / "api.json")
    assert api_client.servers["A"].api_key == "sesame"
    assert "sesame" not in repr(api_client)


def test_tasks_per_server_respect_connection_limit(spark):
    def respond_with_partition_id(request, timeout):
        return 200, str(TaskContext.get().partitionId())

    feed_days = [
        (club_id, "sales", day(f"2025-06-{n:02}"))
        for club_id in "AB"
        for n in range(1, 31)
    ]
    feed_days_df = spark.createDataFrame(
        feed_days, "club_id string, feed string, day date"
    )
    replies_pdf = fetch_replies(
        feed_days_df, api(send=respond_with_partition_id, connections_per_club=3), 100
    ).toPandas()
    assert replies_pdf.groupby("club_id").body.nunique().tolist() == [3, 3]
    assert replies_pdf.reply_id.nunique() == 60 and replies_pdf.reply_id.min() >= 100


def test_due_and_failed_days_are_fetched_until_successful(spark, tmp_path):
    def fail_sales_requests(request, timeout):
        if "purchase" in request.full_url:
            return 500, "down"
        return 200, '{"Parameters": [], "data": [{}]}'

    data_dir = write_tables(
        tmp_path / "data",
        clubs=[club("A")],
        total_visits=[visit("2025-09-12 10:00")],
        payments=[payment("s", "2025-09-13 10:00", 1)],
        api_replies=[
            reply(1, "visits", "2025-08-01", [], status=502),
            reply(2, "visits", "2025-09-13", []),
            reply(3, "visits", "2025-09-14", [], fetched_at="2025-09-14 12:00"),
            *(reply(reply_id, "refunds", "2025-08-02", []) for reply_id in (4, 5, 6)),
        ],
    )

    def fetch(send):
        fetched_df = feed_fetch_live(
            spark, data_dir, api=api(send=send), store_dir=tmp_path
        )
        return collect_sorted_rows(fetched_df, "feed", "day", "trouble")

    assert fetch(fail_sales_requests) == [
        ("refunds", day("2025-08-02"), None),
        ("refunds", day("2025-09-14"), None),
        ("sales", day("2025-09-14"), "failed"),
        ("visits", day("2025-08-01"), None),
        ("visits", day("2025-09-14"), None),
    ]
    assert fetch(lambda request, timeout: (200, '{"data": [{}]}')) == [
        ("sales", day("2025-09-14"), None)
    ]
    assert fetch(fail_sales_requests) == []
    assert (
        Tables(spark, tmp_path)
        .read("api_replies")
        .select("reply_id")
        .distinct()
        .count()
        == 12
    )


def test_missing_server_error_includes_club_name(spark, tmp_path):
    with pytest.raises(ValueError, match="Купальни C"):
        feed_fetch_live(spark, write_tables(tmp_path, clubs=[club("C")]), api=api())


def test_unresolved_fetch_gaps_are_listed_once(spark, tmp_path):
    replies = [
        reply(1, "visits", "2025-06-01", [], status=500),
        reply(2, "visits", "2025-06-01", []),
        reply(3, "sales", "2025-06-01", [], status=500),
        reply(4, "sales", "2025-06-01", []),
    ]
    fetch_gaps(
        spark, write_tables(tmp_path / "data", api_replies=replies), store_dir=tmp_path
    )
    retry_days_df = spark.read.parquet(f"{tmp_path}/days_to_ask_again.parquet")
    assert collect_sorted_rows(retry_days_df) == [("sales", "A", day("2025-06-01"))]
