"""Data quality checks for warehouse completeness and consistency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    inline,
    lag,
    lit,
    struct,
    when,
)

from tillgate.functions.dates import truncate_to_date
from tillgate.functions.money import zero_if_null
from tillgate.operators.cleaning import is_duration_outlier, is_test_surname
from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.schemas import SALE_KEY
from tillgate.sources.tables import Folders, Tables

# Foreign key columns and the key columns they reference, by table and check.
_FOREIGN_KEYS = {
    "total_visits": {"unknown_client": ["id_client"], "unknown_club": ["id_club"]},
    "total_clients": {},
    "bills": {"unknown_client": ["client_id"]},
    "bill_lines": {"unknown_product": ["product_id"], "unknown_bill": SALE_KEY},
    "payments": {"unknown_bill": SALE_KEY},
    "products": {},
    "refunds": {"unknown_product": ["product_id"], "unknown_bill": SALE_KEY},
}
_REFERENCED_KEYS = {
    "clubs": {"unknown_club": ["club_id"]},
    "total_clients": {"unknown_client": ["client_id"]},
    "bills": {"unknown_bill": SALE_KEY},
    "products": {"unknown_product": ["product_id"]},
}
_CHECKS = [
    *(
        (name, check)
        for name, keys in _FOREIGN_KEYS.items()
        for check in ("repeated", *keys)
    ),
    ("total_visits", "bad_duration"),
]


def warehouse_integrity_audit(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Count duplicate rows, orphaned foreign keys and invalid durations per table and check.

    Each table is scanned once, with no joins. Rows are grouped by check and key (the ``case``
    column, such as a client ID), and fail unless at least one table marks that key as valid.
    """
    tables = Tables(spark, data_dir)
    cases = union_all(
        _count_check_cases(name, tables.read(name))
        for name in _FOREIGN_KEYS | _REFERENCED_KEYS
    )
    validated = cases.groupBy("check", "case").agg(
        bool_or("sound").alias("sound"),
        *(F.sum(name).alias(name) for name in _FOREIGN_KEYS)
    )

    def summarize_check(table_name: str, check: str) -> Column:
        row_count = when(col("check") == check, col(table_name))
        return struct(
            lit(table_name).alias("table_name"),
            lit(check).alias("check_name"),
            zero_if_null(F.sum(row_count)).alias("total_rows"),
            zero_if_null(F.sum(when(~col("sound"), row_count))).alias("failed_rows"),
        )

    check_results = array(*(summarize_check(*check) for check in _CHECKS)).alias(
        "outcomes"
    )
    return validated.agg(check_results).select(inline("outcomes"))


def _count_check_cases(table_name: str, df: DataFrame) -> DataFrame:
    """Return a table's check cases and referenced keys, with counts in column ``table_name``."""
    occurrences = col("copies")

    def build_case(
        check: str, values: list, count: Column | int, is_valid: Column | bool
    ) -> Column:
        return struct(
            lit(check).alias("check"),
            array(*values).cast("array<string>").alias("case"),
            lit(count).cast("long").alias(table_name),
            lit(is_valid).alias("sound"),
        )

    def build_bool_case(
        check: str, count: Column | int, is_valid: Column | bool
    ) -> Column:
        return build_case(check, [lit(is_valid)], count, is_valid)

    cases = [
        build_bool_case("repeated", 1, True),
        build_bool_case("repeated", occurrences - 1, False),
    ]
    if (table_name, "bad_duration") in _CHECKS:
        cases.append(
            build_bool_case(
                "bad_duration", occurrences, ~is_duration_outlier("duration")
            )
        )
    for check, key_cols in _FOREIGN_KEYS.get(table_name, {}).items():
        cases.append(build_case(check, key_cols, occurrences, False))
    for check, key_cols in _REFERENCED_KEYS.get(table_name, {}).items():
        cases.append(build_case(check, key_cols, 0, concat(*key_cols).isNotNull()))
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return distinct_rows.select(inline(array(*cases)))


def missing_visit_days(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """Find date ranges with no visits between each club's first and last stored day."""
    visits = Tables(spark, data_dir).read("total_visits")
    visit_dates = visits.select(
        "id_club", truncate_to_date("dt_entry").alias("date")
    ).distinct()
    previous_date = lag("date").over(Window.partitionBy("id_club").orderBy("date"))
    return visit_dates.select(
        "id_club",
        date_add(previous_date, 1).alias("first_day"),
        date_sub("date", 1).alias("last_day"),
        (datediff("date", previous_date) - 1).alias("days"),
    ).filter(col("days") > 0)


def phones_of_test_accounts(spark: SparkSession, data_dir: Folders) -> DataFrame:
    """List each club's test phone numbers and count the visits and clients excluded with them."""
    key = ["club_id", "phone"]
    is_test = col("marked")
    raw_visits = Tables(spark, data_dir).read("raw_visits")
    visits = raw_visits.filter(col("phone") != "").withColumn(
        "marked", is_test_surname()
    )
    return (
        skew_aware_join(
            visits, visits.filter(is_test).select(*key).distinct(), key, "semi"
        )
        .groupBy(*key)
        .agg(
            count_if(is_test).alias("marked_rows"),
            count_if(~is_test).alias("other_rows"),
            count_distinct(when(~is_test, col("client_id"))).alias("other_clients"),
        )
    )
