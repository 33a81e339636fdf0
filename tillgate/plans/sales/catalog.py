"""Current snapshot and version history of the product catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, struct, when

from tillgate.functions.dates import truncate_to_date
from tillgate.operators.keys import keep_max_per_key, union_all
from tillgate.operators.sequences import with_previous, with_running_aggregate
from tillgate.plans.sales.full_loads import read_sold_products
from tillgate.schemas import PRODUCT_DETAILS, TABLES
from tillgate.settings import RUN_DATE
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders


def products_upsert(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert each product's latest record from the store or sales feed into ``current_products``.

    Returns the catalog with an ``action`` column: 'inserted' for a new product, 'changed' if its
    details differ from the stored ones, otherwise 'kept'.
    """
    store = Store(spark, data_dir, store_dir)
    stored_products = union_all(
        store.read_or_empty(name) for name in ("products", "current_products")
    )
    product_records = union_all(
        [
            stored_products.withColumn("is_stored", lit(True)),
            read_sold_products(store, run_date),
        ]
    )

    record_struct = struct("last_seen", struct(*PRODUCT_DETAILS).alias("details"))
    action = (
        when(col("before").isNull(), "inserted")
        .when(col("before.details") != col("now.details"), "changed")
        .otherwise("kept")
    )
    catalog = materialize(
        product_records.groupBy("product_id")
        .agg(
            F.max(record_struct).alias("now"),
            F.max(when(col("is_stored"), record_struct)).alias("before"),
        )
        .select("product_id", "now.details.*", "now.last_seen", action.alias("action"))
    )
    store.upsert("current_products", catalog, ["product_id"])
    return catalog


def product_versions(
    spark: SparkSession, data_dir: Folders, *, store_dir: Folder | None = None
) -> DataFrame:
    """Publish SCD Type 2 product history, with one row per period of unchanged details.

    ``valid_to`` is the next version's ``valid_from``, so the periods have no overlaps or gaps.
    Reverting to earlier details starts a new version.
    """
    store = Store(spark, data_dir, store_dir)
    product_key = ["product_id"]
    order_by = ["last_seen"]
    day = truncate_to_date("last_seen")
    dated_products = (
        TABLES["current_products"]
        .conform(store.read("products"))
        .dropna(subset=order_by)
    )
    product_records = keep_max_per_key(
        dated_products, [*product_key, *order_by], PRODUCT_DETAILS
    )

    is_new_version = ~col("previous").eqNullSafe(struct(*PRODUCT_DETAILS))
    lagged_df = with_previous(
        product_records, product_key, order_by, day, PRODUCT_DETAILS
    )
    flagged_df = materialize(
        lagged_df.withColumn("opens", is_new_version.cast("int")).drop("previous")
    )
    numbered_df = with_running_aggregate(
        flagged_df, product_key, order_by, day, F.sum, col("opens")
    )

    # Also assign each version's first record to the previous version to supply its valid_to.
    version_no = col("running").cast("int")
    is_own_version = col("version_no") == col("running")
    versions = (
        numbered_df.withColumn(
            "version_no", explode(sequence(version_no - col("opens"), version_no))
        )
        .filter(col("version_no") > 0)
        .groupBy("product_id", "version_no")
        .agg(
            F.max(when(is_own_version, struct(*PRODUCT_DETAILS))).alias("details"),
            F.min("last_seen").alias("valid_from"),
            F.max(when(~is_own_version, col("last_seen"))).alias("valid_to"),
            count_if(is_own_version).alias("sightings"),
        )
        .select(
            "product_id",
            "version_no",
            "details.*",
            "valid_from",
            "valid_to",
            "sightings",
        )
    )
    return store.publish("product_versions", versions)
