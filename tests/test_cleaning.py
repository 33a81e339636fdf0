"""Test the cleaning rules on hand-computed examples. All names and phone numbers are synthetic."""

import pytest

from tests.rows import at, club, day, raw_visit, reply, write_tables
from tests.support import collect_sorted_rows
from tillgate.plans.visits.backfill import visits_backfill, visits_extract
from tillgate.sources.tables import Tables

RUN_DATE = day("2025-06-20")
CLUBS = [club("A"), club("B", time_close="22:00"), club("C")]

BETA_CLIENT = {"club_id": "B", "client_id": "c2", "surname": "Beta", "phone": "200"}
DUMMY_CLIENT = {"client_id": "c3", "surname": "ТЕСТОВ", "phone": "300"}
GAMMA_CLIENT = {"client_id": "c4", "surname": "Gamma", "phone": "300"}
DELTA_CLIENT = {"client_id": "c6", "surname": "Delta", "phone": ""}

# Each case pairs a raw visit with its expected duration or rejection reason.
CASES = [
    (raw_visit("v01", "02.06.2025 10:00:00", "02.06.2025 12:30:59", 150), 150),
    (raw_visit("v02", "02.06.2025 18:00:00", "04.06.2025 09:00:00", 2340), 360),
    (raw_visit("v02", "02.06.2025 18:00:00", "02.06.2025 19:00:00"), "outlier_twin"),
    (raw_visit("v03", "03.06.2025 20:15:00", None, 0, **BETA_CLIENT), 105),
    (raw_visit("v04", "04.06.2025 22:30:30", None, 0, **BETA_CLIENT), -30),
    (
        raw_visit("v05", "05.06.2025 10:00:00", "05.06.2025 11:00:00", **DUMMY_CLIENT),
        "test_account",
    ),
    (
        raw_visit("v06", "05.06.2025 10:00:00", "05.06.2025 11:00:00", **GAMMA_CLIENT),
        "test_account",
    ),
    (
        raw_visit(
            "v07",
            "06.06.2025 10:00:00",
            "06.06.2025 11:00:00",
            **GAMMA_CLIENT,
            club_id="B",
        ),
        60,
    ),
    (
        raw_visit("v08", "06.06.2025 10:00:00", "06.06.2025 11:00:00", surname=None),
        "unnamed",
    ),
    (raw_visit("v09", "07.06.2025 10:00:00", "31.06.2025 11:00:00"), "bad_exit"),
    (raw_visit("v10", "10.06.2025 6:00:00", "10.06.2025 22:40:00", 1000), 1000),
    (
        raw_visit(
            "v11", "19.06.2025 23:00:00", "20.06.2025 01:59:59", 179, **DELTA_CLIENT
        ),
        179,
    ),
    (
        raw_visit(
            "v12", "19.06.2025 23:00:00", "20.06.2025 02:00:00", 180, **DELTA_CLIENT
        ),
        180,
    ),
    (
        raw_visit("v13", "11.06.2025 10:00:00", None, surname="Test", phone=""),
        "test_account",
    ),
    (raw_visit("v14", "20.06.2025 00:00:01", "20.06.2025 01:00:00"), "future"),
    (
        raw_visit("v15", "1.6.2025 9:0:0", "1.6.2025 10:0:0", visit_date="?"),
        "bad_visit_date",
    ),
]
EXPECTED_ACCEPTED = [
    (visit["visit_id"], outcome) for visit, outcome in CASES if isinstance(outcome, int)
]
EXPECTED_REJECTED = [
    (visit["visit_id"], outcome) for visit, outcome in CASES if isinstance(outcome, str)
]
FIRST_CONTACTS = [
    ("c1", day("2025-06-02")),
    ("c2", day("2025-06-03")),
    ("c4", day("2025-06-06")),
    ("c6", day("2025-06-19")),
]


@pytest.fixture
def landed(tmp_path):
    replies = [
        reply(reply_id, "visits", "2025-06-19", [visit], club_id=visit["club_id"])
        for reply_id, (visit, _) in enumerate(CASES)
    ]
    failed_reply = reply(99, "visits", "2025-06-18", [], status=500)
    return write_tables(
        tmp_path / "data", clubs=CLUBS, api_replies=[*replies, failed_reply]
    )


def test_backfill_cleans_csv_export_into_four_tables(spark, landed, tmp_path):
    store_dir = tmp_path / "store"
    visits_extract(spark, landed, store_dir=store_dir, run_date=RUN_DATE)
    visits_df = visits_backfill(spark, landed, store_dir=store_dir, run_date=RUN_DATE)

    def read_rows(table_name, *columns):
        return collect_sorted_rows(
            spark.read.parquet(f"{store_dir}/{table_name}.parquet"), *columns
        )

    assert collect_sorted_rows(visits_df, "visit_id", "duration") == EXPECTED_ACCEPTED
    assert read_rows("visit_rejects", "visit_id", "reason") == EXPECTED_REJECTED
    assert read_rows("total_clients", "client_id", "first_contact") == FIRST_CONTACTS
    assert read_rows("total_clubs", "id", "time_close") == [
        ("A", "00:00"),
        ("B", "22:00"),
    ]
    assert read_rows("raw_visits-gaps", "day", "reason") == [
        (day("2025-06-18"), "failed")
    ]


def test_partial_export_is_not_treated_as_full_export(spark, landed, tmp_path):
    store_dir = tmp_path / "store"
    export_df = visits_extract(
        spark, landed, store_dir=store_dir, club="Купальни B", since=day("2025-06-19")
    )
    assert collect_sorted_rows(export_df, "visit_id") == [("v03",), ("v04",), ("v07",)]
    assert Tables(spark, store_dir).locate("raw_visits") is None


def test_latest_patch_applies_and_updates_imputed_exit_time(spark, tmp_path):
    def make_patch(seq, club_id, arrival):
        return {
            "seq": seq,
            "club_id": club_id,
            "visit_id": "v",
            "date_of_arrival": arrival,
        }

    patches = [
        make_patch(2, "A", "05.06.2025 22:00:00"),
        make_patch(1, "A", "04.06.2025 10:00:00"),
        make_patch(3, "B", "06.06.2025 10:00:00"),
    ]
    raw_visits = [
        raw_visit("v", "01.01.2099 10:00:00", None, 0),
        raw_visit("w", "01.06.2025 10:00:00", "01.06.2025 11:00:00", float("nan")),
    ]
    data_dir = write_tables(
        tmp_path, clubs=CLUBS, raw_visits=raw_visits, visit_patches=patches
    )
    assert collect_sorted_rows(
        visits_backfill(spark, data_dir), "visit_id", "dt_exit", "duration"
    ) == [
        ("v", at("2025-06-06 00:00"), 120),
        ("w", at("2025-06-01 11:00"), 60),
    ]
