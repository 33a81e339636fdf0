"""Decode sale and refund documents and flatten them into the five sales tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    inline,
    map_filter,
    map_from_entries,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tillgate.functions.dates import parse_document_time
from tillgate.functions.money import array_total, zero_if_null
from tillgate.operators.keys import keep_max_per_key
from tillgate.operators.replies import explode_records
from tillgate.schemas import MONEY, PRODUCT_DETAILS, QUANTITY, TABLES

_PRODUCT_KEYS = ["product_id", *PRODUCT_DETAILS]

# Schema shared by both feeds. Products are maps so that unknown keys are preserved. Numbers are
# variants: as strings they would pass through a double, and as decimals "1,5" would parse as 15.
_DOCUMENT_SCHEMA = """struct<
    sale_id: string, refund_id: string, client_id: string, club_id: string, datetime: string,
    total_discount: variant, total_amount: variant,
    products: array<struct<
        product: map<string, string>,
        count: variant, discount: variant, price: variant, total: variant>>,
    payments: array<struct<
        payment_id: string, datetime: string, payment_amount: variant, type: string>>>"""


def decode_documents(responses: DataFrame) -> DataFrame:
    """Parse the sales and refund feeds with ``explode_records`` into typed warehouse columns.

    ``document_id`` is the sale or refund id. ``club_id`` remains the club that was queried;
    ``booked_club_id`` is the club the document is booked to. Documents without an id are also
    serialized as JSON in ``nameless``.
    """

    def parse_number(value: Column, dtype: str = MONEY) -> Column:
        return value.try_cast("string").try_cast(dtype)

    def parse_item(entry: Column) -> Column:
        return struct(
            entry["product"].alias("product"),
            parse_number(entry["count"], QUANTITY).alias("count"),
            parse_number(entry["discount"]).alias("discount"),
            parse_number(entry["price"]).alias("price"),
            parse_number(entry["total"]).alias("total_piece"),
        )

    def parse_payment(entry: Column) -> Column:
        return struct(
            entry["payment_id"].alias("payment_id"),
            parse_document_time(entry["datetime"]).alias("dt_payment"),
            parse_number(entry["payment_amount"]).alias("payment_amount"),
            entry["type"].alias("type_payment"),
        )

    record = col("record")
    is_refund = col("feed") == "refunds"
    fields = {
        "document_id": when(is_refund, record["refund_id"]).otherwise(
            record["sale_id"]
        ),
        "booked_club_id": coalesce(when(is_refund, record["club_id"]), "club_id"),
        "sale_id": record["sale_id"],
        "client_id": record["client_id"],
        "dt": parse_document_time(record["datetime"]),
        "total_discount": parse_number(record["total_discount"]),
        "total_payment_amount": parse_number(record["total_amount"]),
        "items": transform(record["products"], parse_item),
        "payments": when(~is_refund, transform(record["payments"], parse_payment)),
    }
    is_missing_id = col("is_record") & col("document_id").isNull()
    return (
        explode_records(responses, _DOCUMENT_SCHEMA)
        .withColumns(fields)
        .withColumn("nameless", when(is_missing_id, to_json(record)))
        .drop("record", "body")
    )


def get_latest_versions(decoded: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each document per club, by ``reply_id`` and then ``position``.

    Pass the required ``columns`` to prune the others before the shuffle.
    """
    keys = ["feed", "club_id", "document_id"]
    order_by = ["reply_id", "position"]
    identified = decoded.filter(col("document_id").isNotNull())
    projected = identified.select(*keys, *order_by, *columns) if columns else identified
    return keep_max_per_key(projected, keys, order_by)


def unidentified_documents(decoded: DataFrame) -> DataFrame:
    """Return documents that have no id and cannot be loaded, as JSON with source metadata."""
    invalid = decoded.filter(col("nameless").isNotNull()).withColumnRenamed(
        "nameless", "document"
    )
    return TABLES["unidentified_documents"].conform(invalid)


def bills(sales: DataFrame) -> DataFrame:
    return TABLES["bills"].conform(sales)


def extract_sale_lines(sales: DataFrame) -> DataFrame:
    return TABLES["bill_lines"].conform(_items(sales))


def payments(sales: DataFrame) -> DataFrame:
    exploded = sales.select("sale_id", "club_id", inline("payments"))
    return TABLES["payments"].conform(exploded)


def extract_refund_lines(refunds: DataFrame) -> DataFrame:
    """Return one row per refunded item with its header fields, omitting refunds without items."""
    header = {
        "refund_id": col("document_id"),
        "club_id": col("booked_club_id"),
        "dt_refund": col("dt"),
    }
    return TABLES["refunds"].conform(_items(refunds).withColumns(header))


def build_product_catalog(sales: DataFrame) -> DataFrame:
    """Return one row per product variant sold, with its latest sale time as ``last_seen``.

    ``extra`` is a JSON object with the latest value of each of the variant's additional keys.
    """
    product = col("product")
    extra_fields = map_filter(product, lambda key, _: ~key.isin(_PRODUCT_KEYS))
    entries = collect_list(when(col("key").isNotNull(), struct("key", "latest.value")))
    extra_json = when(size(entries) > 0, to_json(map_from_entries(sort_array(entries))))
    return (
        sales.select("dt", explode("items.product").alias("product"))
        .select(
            "dt",
            *(product[key].alias(key) for key in _PRODUCT_KEYS),
            explode_outer(extra_fields)
        )
        .filter(col("product_id").isNotNull())
        .groupBy(*_PRODUCT_KEYS, "key")
        .agg(F.max(struct("dt", "value")).alias("latest"))
        .groupBy(*_PRODUCT_KEYS)
        .agg(F.max("latest.dt").alias("last_seen"), extra_json.alias("extra"))
    )


def build_sale_tables(sales: DataFrame) -> dict[str, DataFrame]:
    """Return the rows to load from sale documents, keyed by target table."""
    return {
        "bills": bills(sales),
        "bill_lines": extract_sale_lines(sales),
        "payments": payments(sales),
        "products": build_product_catalog(sales),
    }


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document with the counts and totals of its lines and payments."""
    return TABLES["loaded_documents"].conform(
        documents.withColumns(
            {
                "kind": when(col("feed") == "refunds", "refund").otherwise("sale"),
                "club_id": col("booked_club_id"),
                "total_amount": col("total_payment_amount"),
                "line_count": zero_if_null(array_size("items")),
                "line_amount": array_total("items.total_piece"),
                "payment_count": zero_if_null(array_size("payments")),
                "paid_amount": array_total("payments.payment_amount"),
            }
        )
    )


def _items(documents: DataFrame) -> DataFrame:
    exploded = documents.select("*", posexplode("items").alias("line_no", "item"))
    return exploded.select("*", "item.*").withColumn(
        "product_id", col("product")["product_id"]
    )
