"""Reload one club's sales into the tables shared by all clubs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct

from tillgate.functions.money import total
from tillgate.operators import documents
from tillgate.operators.keys import filter_new_keys, union_all
from tillgate.operators.resume import build_full_history_periods
from tillgate.plans.feeds.landing import (
    read_due_replies,
    find_reply_gaps,
    build_feed_load_label,
    build_idempotent_log_append,
)
from tillgate.plans.sales.migration import control_amount
from tillgate.schemas import PRODUCT_DETAILS, SALE_KEY, SALES_TABLES, TABLES
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Folder, Folders


def club_sales_reload(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
    club: str | None = None,
) -> DataFrame:
    """Reload a club's sales and refunds from its opening date, picking up amended documents.

    Defaults to the oldest club. Upserts the latest landed version of each document and appends
    new product observations. All other rows are preserved, including the club's documents that
    appear in no reply. Returns the stored row count, reloaded row count and control total per
    table, club and month.
    """
    store = Store(spark, data_dir, store_dir)
    target_club = store.read("clubs", club).orderBy("dt_open", "club_id").limit(1)

    def build_changes() -> list[Change]:
        replies = read_due_replies(
            store,
            ["sales", "refunds"],
            build_full_history_periods(target_club, run_date),
        )
        decoded = materialize(documents.decode_documents(replies))
        latest = materialize(documents.get_latest_versions(decoded))
        is_sale = col("feed") == "sales"
        sales = latest.filter(is_sale)
        refunds = latest.filter(~is_sale)
        sale_tables = documents.build_sale_tables(sales)
        new_products = filter_new_products(store, sale_tables.pop("products"))
        refund_keys = refunds.select("booked_club_id", "document_id").toDF(
            "club_id", "refund_id"
        )
        return [
            *(
                Change(name, df, sales.select(*SALE_KEY))
                for name, df in sale_tables.items()
            ),
            Change("products", new_products),
            Change("refunds", documents.extract_refund_lines(refunds), refund_keys),
            build_idempotent_log_append(
                store,
                "unidentified_documents",
                documents.unidentified_documents(decoded),
            ),
            build_idempotent_log_append(
                store, "troubled_sales_replies", find_reply_gaps(decoded)
            ),
        ]

    load_label = build_feed_load_label(store, "reload", run_date, club, corrects=True)
    store.load(load_label, build_changes)
    return union_all(_summarize_table(store, name, load_label) for name in SALES_TABLES)


def filter_new_products(store: Store, observations: DataFrame) -> DataFrame:
    """Return product observations with no exact match in the store, ignoring ``extra``."""
    observation_key = struct("product_id", *PRODUCT_DETAILS, "last_seen")
    stored_keys = store.read_or_empty("products").select(
        observation_key.alias("sighting")
    )
    new_products = filter_new_keys(
        observations.withColumn("sighting", observation_key), stored_keys, ["sighting"]
    )
    return new_products.drop("sighting")


def _summarize_table(store: Store, table_name: str, load_label: str) -> DataFrame:
    club_col = col("club_id") if TABLES[table_name].club_column else lit("")
    return (
        store.partitioned(table_name)
        .groupBy(
            lit(table_name).alias("table_name"), club_col.alias("club_id"), "month"
        )
        .agg(
            count("*").alias("stored_rows"),
            count_if(col("load") == load_label).alias("reloaded_rows"),
            total(control_amount(table_name)).alias("amount"),
        )
    )
