"""Explicit schemas for every table that a job reads.

Schemas are never inferred, because inference turns phone numbers and tax ids into numeric types.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
COMMISSION = "decimal(28,6)"
QUANTITY = "decimal(18,3)"
PERCENT = "decimal(5,2)"


@dataclass(frozen=True)
class Table:
    """A table's schema and the columns used to partition and filter it.

    A stored table has one partition (*section*) per month of its ``time_column``. Tables that are
    looked up and upserted by ``bucket_key`` have one partition per hash bucket of that key instead.
    """

    fields: dict[str, str]
    time_column: str | None = None
    club_column: str | None = "club_id"
    optional: tuple[str, ...] = ()
    bucket_key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.fields.items())

    @property
    def split_by(self) -> tuple[str, ...]:
        """The columns that determine a row's partition; empty if no load writes to the table."""
        return (self.time_column,) if self.time_column else self.bucket_key

    @property
    def section_column(self) -> str:
        return "month" if self.time_column else "bucket"

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns from ``df`` in schema order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.fields.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_cols = (
            lit(None).cast(dtype).alias(name) for name, dtype in self.fields.items()
        )
        return spark.range(1).select(*null_cols).limit(0)


def _text_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, TEXT)


def index_name(table_name: str) -> str:
    return f"{table_name}_ids"


SALE_KEY = ["club_id", "sale_id"]
CLIENT_DETAILS = ["surname", "name", "middle_name", "dt_birth", "email", "sex", "phone"]
PRODUCT_DETAILS = ["division", "agent_name", "agent_inn", "title"]

_REPLY_FIELDS = {
    "reply_id": "bigint",
    "feed": TEXT,
    "club_id": TEXT,
    "day": "date",
    "status": "int",
}
_RAW_VISIT_FIELDS = {
    **_text_columns(
        "visit_id", "club_id", "client_id", "surname", "name", "patronymic", "birthday"
    ),
    **_text_columns(
        "email", "sex", "phone", "visit_date", "date_of_arrival", "date_of_departure"
    ),
    "duration_min": "double",
    **_text_columns("nomenklature_name", "nomenklature_id"),
}
_VISIT_FIELDS = {
    **_text_columns("visit_id", "id_club", "id_client"),
    "dt_exit": TIME,
    "dt_entry": TIME,
    "duration": "bigint",
    **_text_columns("nomenklature_name", "nomenklature_id"),
}
_CLIENT_FIELDS = {
    **_text_columns("client_id", *CLIENT_DETAILS),
    "first_contact": "date",
}
_PRODUCT_FIELDS = {**_text_columns("product_id", *PRODUCT_DETAILS), "last_seen": TIME}
_TOTAL_FIELDS = {"total_discount": MONEY, "total_payment_amount": MONEY}
_ITEM_FIELDS = {
    "product_id": TEXT,
    "count": QUANTITY,
    "discount": MONEY,
    "price": MONEY,
    "total_piece": MONEY,
    "line_no": "int",
}
_BILL_FIELDS = {
    "sale_id": TEXT,
    "client_id": TEXT,
    "dt": TIME,
    **_TOTAL_FIELDS,
    "club_id": TEXT,
}
_LINE_FIELDS = {"sale_id": TEXT, "dt": TIME, "club_id": TEXT, **_ITEM_FIELDS}
_PAYMENT_FIELDS = {
    **_text_columns("sale_id", "club_id", "payment_id"),
    "dt_payment": TIME,
    "payment_amount": MONEY,
    "type_payment": TEXT,
}
_DAILY_REVENUE_FIELDS = {
    "club_id": TEXT,
    "date": "date",
    "category": TEXT,
    "is_sub": "boolean",
    "gross": MONEY_TOTAL,
    "refunded": MONEY_TOTAL,
}

# Source tables, maintained manually or supplied by the clubs' servers.
_INPUT_TABLES = {
    "clubs": Table(
        {
            **_text_columns("club_id", "club_name"),
            "dt_open": "date",
            **_text_columns("region", "time_open", "time_close", "utc_offset"),
        }
    ),
    "tenant_rules": Table(
        {
            "club_id": TEXT,
            "rule_order": "int",
            **_text_columns("pattern", "category"),
            "revenue_share": PERCENT,
        }
    ),
    "visit_patches": Table(
        {"seq": "bigint", **_text_columns("club_id", "visit_id", "date_of_arrival")}
    ),
    "raw_visits": Table(_RAW_VISIT_FIELDS),
    "api_replies": Table({**_REPLY_FIELDS, "body": TEXT, "fetched_at": TIME}, "day"),
}

# Warehouse tables maintained by the load jobs.
_WAREHOUSE_TABLES = {
    "total_visits": Table(_VISIT_FIELDS, "dt_entry", "id_club"),
    "total_clients": Table(_CLIENT_FIELDS, "first_contact", None),
    "bills": Table(_BILL_FIELDS, "dt"),
    "bill_lines": Table(_LINE_FIELDS, "dt"),
    "payments": Table(_PAYMENT_FIELDS, "dt_payment"),
    "products": Table(
        {**_PRODUCT_FIELDS, "extra": TEXT}, "last_seen", None, optional=("extra",)
    ),
    "refunds": Table(
        {
            **_text_columns("refund_id", "sale_id", "client_id"),
            "dt_refund": TIME,
            **_TOTAL_FIELDS,
            "club_id": TEXT,
            **_ITEM_FIELDS,
        },
        "dt_refund",
    ),
    "current_clients": Table(
        {**_CLIENT_FIELDS, "variants": "bigint", "origin": TEXT}, "first_contact", None
    ),
    "current_products": Table(_PRODUCT_FIELDS, "last_seen", None),
    "ledger": Table({**_DAILY_REVENUE_FIELDS, "revenue_share": PERCENT}, "date"),
    "ledger_products": Table(
        {
            "club_id": TEXT,
            "first_day": "date",
            **_text_columns("product_id", "division"),
        },
        "first_day",
    ),
    "attendance": Table(
        {
            "club_id": TEXT,
            "date": "date",
            **_text_columns("type_visit", "newcomer"),
            **dict.fromkeys(["visits", "minutes"], "bigint"),
        },
        "date",
    ),
    "daily_audiences": Table(
        {"id_club": TEXT, "date": "date", "visits": "bigint", "audience": "binary"},
        "date",
        "id_club",
    ),
}

# Audit tables written by the load jobs.
_LOG_TABLES = {
    "reply_log": Table(
        {**_REPLY_FIELDS, "fetched_at": TIME, "records": "int", "trouble": TEXT}, "day"
    ),
    "troubled_visit_replies": Table(
        {**_REPLY_FIELDS, "reason": TEXT, "recovered": "boolean"}, "day"
    ),
    "troubled_sales_replies": Table(
        {**_REPLY_FIELDS, "reason": TEXT, "recovered": "boolean"}, "day"
    ),
    "unreadable_replies": Table({**_REPLY_FIELDS, "reason": TEXT, "body": TEXT}, "day"),
    "unidentified_documents": Table(
        {**_REPLY_FIELDS, "position": "int", "document": TEXT}, "day"
    ),
    "loaded_documents": Table(
        {
            **_text_columns("kind", "club_id", "document_id"),
            "dt": TIME,
            "total_amount": MONEY,
            "line_count": "bigint",
            "line_amount": MONEY_TOTAL,
            "payment_count": "bigint",
            "paid_amount": MONEY_TOTAL,
        },
        "dt",
    ),
    "late_sales": Table(
        {**_BILL_FIELDS, "feed_day": "date", "days_late": "int"}, "feed_day"
    ),
}

# Tables maintained by the streaming jobs.
_LIVE_TABLES = {
    "live_visits": Table(_VISIT_FIELDS, "dt_entry", "id_club"),
    "live_visit_rejects": Table(
        {**_RAW_VISIT_FIELDS, "day": "date", "reason": TEXT}, "day"
    ),
    "live_bills": Table(
        {**_BILL_FIELDS, "reply_id": "bigint"}, bucket_key=(*SALE_KEY,)
    ),
    "live_bill_lines": Table(_LINE_FIELDS, bucket_key=(*SALE_KEY,)),
    "live_payments": Table(_PAYMENT_FIELDS, bucket_key=(*SALE_KEY,)),
    "live_revenue": Table(
        {**_DAILY_REVENUE_FIELDS, "club_revenue": COMMISSION}, "date"
    ),
    "feed_health": Table(
        {
            **_text_columns("feed", "club_id"),
            "day": "date",
            **dict.fromkeys(["replies", "failed", "malformed", "records"], "bigint"),
            "last_status": "int",
        },
        "day",
    ),
    "entry_windows": Table(
        {
            "id_club": TEXT,
            "window_start": TIME,
            "window_end": TIME,
            "entries": "bigint",
            "pass_entries": "bigint",
        },
        "window_start",
        "id_club",
    ),
    "client_profiles": Table(
        {
            "id_client": TEXT,
            **dict.fromkeys(["visits", "minutes", "club_count"], "bigint"),
            "first_entry": TIME,
            "last_entry": TIME,
            "last_club": TEXT,
        },
        club_column=None,
        bucket_key=("id_client",),
    ),
    "purchase_sessions": Table(
        {
            **_text_columns("club_id", "client_id"),
            "first_bill": TIME,
            "last_bill": TIME,
            "bill_count": "bigint",
            "spend": MONEY_TOTAL,
        },
        "last_bill",
    ),
    "till_events": Table(
        {
            **_text_columns(*SALE_KEY),
            "day": "date",
            "is_bill": "boolean",
            "dt": TIME,
            "amount": MONEY,
        },
        "day",
    ),
    "unpaid_bills": Table(
        {
            **_text_columns(*SALE_KEY),
            "dt": TIME,
            "total_payment_amount": MONEY,
            "payment_count": "bigint",
            "paid": MONEY_TOTAL,
        },
        "dt",
    ),
}

# Deduplication keys that loads use to detect already stored records. Each has its own index table.
RECORD_KEYS = {
    "total_visits": ["id_club", "visit_id"],
    "bills": SALE_KEY,
    "refunds": ["club_id", "refund_id"],
}
_ID_INDEX = Table(
    {"id_hash": "bigint", "stored_in": TEXT}, None, None, bucket_key=("id_hash",)
)
_INDEX_TABLES = {index_name(name): _ID_INDEX for name in RECORD_KEYS}

TABLES = _INPUT_TABLES | _WAREHOUSE_TABLES | _LOG_TABLES | _LIVE_TABLES | _INDEX_TABLES

VISIT_TABLES = ("total_visits", "total_clients")
SALES_TABLES = ("bills", "bill_lines", "payments", "products", "refunds")
RAW_VISIT_COLUMNS = list(_RAW_VISIT_FIELDS)
