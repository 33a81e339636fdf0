"""Row factories and writers for test tables. All names, phone numbers and amounts are synthetic."""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import SOURCE_TABLES
from tillgate.schemas import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,3)": pa.decimal128(18, 3),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def write_tables(data_dir: Path, **tables: list[dict]) -> Path:
    """Write all source tables to ``data_dir``. Omitted tables are written empty."""
    for table_name in SOURCE_TABLES:
        append_rows(data_dir, table_name, tables.get(table_name, []))
    return data_dir


def append_rows(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append rows to a table. Dates and timestamps may be ISO strings; decimals may be numbers."""

    def cast_value(value, dtype: str):
        if value is not None and dtype.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and dtype in ("date", "timestamp_ntz"):
            return day(value) if dtype == "date" else at(value)
        return value

    schema = TABLES[table_name]
    columns = {
        column: pa.array(
            [cast_value(row.get(column), dtype) for row in rows], _ARROW_TYPES[dtype]
        )
        for column, dtype in schema.fields.items()
        if column not in schema.optional
    }
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = data_dir / f"{table_name}.parquet" / ".draft"
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), temp_path)
    temp_path.rename(temp_path.with_name(f"{uuid4().hex}.parquet"))


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def club(club_id: str, **overrides) -> dict:
    return {
        "club_id": club_id,
        "club_name": f"Купальни {club_id}",
        "dt_open": "2024-01-01",
        "region": "North",
        "time_open": "09:00",
        "time_close": "00:00",
        "utc_offset": "+03:00",
    } | overrides


def tenant_rule(
    order: int, pattern: str, category: str, share: float, club_id: str = "A"
) -> dict:
    return {
        "club_id": club_id,
        "rule_order": order,
        "pattern": pattern,
        "category": category,
        "revenue_share": share,
    }


def raw_visit(
    visit_id: str | None,
    arrival: str,
    departure: str | None,
    minutes: float | None = 60,
    **overrides,
) -> dict:
    return {
        "visit_id": visit_id,
        "club_id": "A",
        "client_id": "c1",
        "surname": "Alpha",
        "name": "Ann",
        "patronymic": "B",
        "birthday": "01.02.1990",
        "email": "ann@mail.example",
        "sex": "F",
        "phone": "100",
        "visit_date": arrival.split(" ")[0],
        "date_of_arrival": arrival,
        "date_of_departure": departure,
        "duration_min": minutes,
        "nomenklature_name": "2 часа",
        "nomenklature_id": "t1",
    } | overrides


def visit(
    entry_ts: str, minutes: int = 60, client: str | None = "c1", **overrides
) -> dict:
    return {
        "visit_id": f"{client} at {entry_ts}",
        "id_club": "A",
        "id_client": client,
        "dt_entry": entry_ts,
        "dt_exit": at(entry_ts) + timedelta(minutes=minutes),
        "duration": minutes,
        "nomenklature_name": "2 часа",
        "nomenklature_id": "t1",
    } | overrides


def client(client_id: str, first_contact: str = "2025-01-01", **overrides) -> dict:
    return {
        "client_id": client_id,
        "surname": "Alpha",
        "name": "Ann",
        "middle_name": "B",
        "dt_birth": "01.02.1990",
        "email": "",
        "sex": "F",
        "phone": "100",
        "first_contact": first_contact,
    } | overrides


def bill(sale_id: str, ts: str | None, amount: float | None, **overrides) -> dict:
    header = {"sale_id": sale_id, "club_id": "A", "client_id": "c1", "dt": ts}
    return header | {"total_discount": 0, "total_payment_amount": amount} | overrides


def line(
    sale_id: str,
    ts: str | None,
    product_id: str | None,
    amount: float | None,
    line_no: int = 0,
    **overrides,
) -> dict:
    header = {"sale_id": sale_id, "club_id": "A", "dt": ts, "line_no": line_no}
    item = {"product_id": product_id, "count": 1, "discount": 0, "price": amount}
    return header | item | {"total_piece": amount} | overrides


def refund_line(
    refund_id: str,
    ts: str | None,
    product_id: str | None,
    amount: float | None,
    **overrides,
) -> dict:
    header = {"refund_id": refund_id, "dt_refund": ts, "total_payment_amount": amount}
    return line("s1", ts, product_id, amount) | header | overrides


def payment(sale_id: str, ts: str | None, amount: float | None, **overrides) -> dict:
    header = {"sale_id": sale_id, "club_id": "A", "payment_id": f"{sale_id} at {ts}"}
    return (
        header
        | {"dt_payment": ts, "payment_amount": amount, "type_payment": "card"}
        | overrides
    )


def product(
    product_id: str,
    division: str | None,
    last_seen: str | None = "2025-01-01",
    **overrides,
) -> dict:
    return {
        "product_id": product_id,
        "division": division,
        "last_seen": last_seen,
    } | overrides


def reply(
    reply_id: int, feed: str, requested_day: str, records: list, **overrides
) -> dict:
    return {
        "reply_id": reply_id,
        "feed": feed,
        "club_id": "A",
        "day": requested_day,
        "status": 200,
        "body": json.dumps({"Parameters" if feed == "visits" else "data": records}),
        "fetched_at": at(requested_day) + timedelta(hours=27),
    } | overrides


def sale_document(
    sale_id: str | None, ts: str, *amounts: float, division: str = "Baths", **overrides
) -> dict:
    """Build a sale document with one line item per amount and a single payment for the total."""
    product_fields = {"product_id": "p1", "division": division}
    return {
        "sale_id": sale_id,
        "client_id": "c1",
        "datetime": ts,
        "total_discount": 0,
        "total_amount": sum(amounts),
        "products": [
            {
                "product": product_fields,
                "count": 1,
                "discount": 0,
                "price": amount,
                "total": amount,
            }
            for amount in amounts
        ],
        "payments": [
            {
                "payment_id": f"pay {sale_id}",
                "datetime": ts,
                "payment_amount": sum(amounts),
                "type": "card",
            }
        ],
    } | overrides
