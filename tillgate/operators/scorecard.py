"""The weekly scorecard: revenue and attendance by club and week, and its spreadsheet layout."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    create_map,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from tillgate.functions.dates import (
    truncate_to_date,
    start_of_day,
    week_label,
    truncate_to_week,
)
from tillgate.functions.money import (
    commission,
    floor_divide,
    net_of_refunds,
    zero_if_null,
    percentage,
)
from tillgate.functions.tickets import ticket_type
from tillgate.operators.clients import get_first_contacts
from tillgate.operators.keys import skew_aware_join
from tillgate.schemas import COMMISSION, MONEY_TOTAL
from tillgate.settings import FIRST_REPORTED_DAY, SCORECARD_CATEGORIES

WEEK_KEY = ["club_id", "week"]

# Maps each ticket type to its hours column in the scorecard.
_HOUR_COLUMNS_BY_TYPE = {
    "full": "hours_full",
    "hours": "hours_hourly",
    "season": "hours_season",
}
_HOUR_COLUMNS = ["hours", *_HOUR_COLUMNS_BY_TYPE.values()]


def select_reported_visits(
    visits: DataFrame, clubs: DataFrame, start_date: date = FIRST_REPORTED_DAY
) -> DataFrame:
    """Select visits to ``clubs`` from ``start_date`` on, adding club name, week and ticket type."""
    club_names = clubs.select(col("club_id").alias("id_club"), "club_id", "club_name")
    recent_visits = visits.filter(col("dt_entry") >= start_of_day(start_date))
    return skew_aware_join(recent_visits, club_names, ["id_club"], "inner").withColumns(
        {"week": truncate_to_week("dt_entry"), "type_visit": ticket_type()}
    )


def aggregate_daily_visits(
    visits: DataFrame, weight: Column, newcomer: Column
) -> DataFrame:
    """Aggregate ``visits`` and ``minutes`` by club, date, ticket type and ``newcomer``.

    Both are weighted by ``weight``; ``rows`` is the unweighted row count.
    """
    entry_date = truncate_to_date("dt_entry").alias("date")
    return visits.groupBy(
        "club_id", entry_date, "type_visit", newcomer.alias("newcomer")
    ).agg(
        count("*").alias("rows"),
        F.sum(weight).alias("visits"),
        F.sum(weight * col("duration")).alias("minutes"),
    )


def aggregate_weekly_hours(daily: DataFrame, new_clients: Column) -> DataFrame:
    """Roll up ``aggregate_daily_visits`` output to weekly visits, hours and new clients per club.

    ``new_clients`` is an aggregate expression. Hours are rounded down separately for each ticket
    type, so they may not add up to the total.
    """

    def sum_whole_hours(minutes: Column) -> Column:
        return floor_divide(zero_if_null(F.sum(minutes)), lit(60))

    return daily.groupBy("club_id", truncate_to_week("date").alias("week")).agg(
        F.sum("visits").alias("visits"),
        sum_whole_hours(col("minutes")).alias("hours"),
        *(
            sum_whole_hours(
                when(col("type_visit") == visit_type, col("minutes"))
            ).alias(name)
            for visit_type, name in _HOUR_COLUMNS_BY_TYPE.items()
        ),
        new_clients.alias("new_clients"),
    )


def aggregate_daily_attendance(visits: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate reported visits by day. ``newcomer`` is the client ID on the first contact date."""
    # Including the date in the join key avoids skew from the shared walk-in card.
    dated_visits = visits.withColumn("first_contact", truncate_to_date("dt_entry"))
    first_contacts = get_first_contacts(clients).withColumn("is_first", lit(True))
    flagged = skew_aware_join(
        dated_visits, first_contacts, ["id_client", "first_contact"]
    )
    new_client_id = when(col("is_first"), col("id_client"))
    return aggregate_daily_visits(flagged, lit(1), new_client_id)


def aggregate_weekly_attendance(daily: DataFrame) -> DataFrame:
    return aggregate_weekly_hours(daily, count_distinct("newcomer"))


def club_week_window() -> WindowSpec:
    return Window.partitionBy("club_id").orderBy("week")


def with_client_base(weekly: DataFrame) -> DataFrame:
    return weekly.withColumn(
        "client_base", F.sum("new_clients").over(club_week_window())
    )


def aggregate_weekly_revenue(
    ledger: DataFrame, categories: Mapping[str, str] = SCORECARD_CATEGORIES
) -> DataFrame:
    """Sum own net revenue, commission and tenant turnover by club and week; null where absent."""
    net = net_of_refunds("gross", "refunded")

    def sum_for_tenants(amount: Column) -> Column:
        return F.sum(when(col("is_sub"), amount))

    return ledger.groupBy("club_id", truncate_to_week("date").alias("week")).agg(
        F.sum(when(~col("is_sub"), net)).cast(MONEY_TOTAL).alias("own_revenue"),
        sum_for_tenants(commission(net, "revenue_share"))
        .cast(COMMISSION)
        .alias("commission"),
        sum_for_tenants(net).cast(MONEY_TOTAL).alias("week_turnover"),
        *(
            sum_for_tenants(when(col("category") == name, net))
            .cast(MONEY_TOTAL)
            .alias(f"turnover_{key}")
            for key, name in categories.items()
        ),
    )


def scorecard(
    ledger: DataFrame,
    attendance: DataFrame,
    categories: Mapping[str, str] = SCORECARD_CATEGORIES,
) -> DataFrame:
    """Build the scorecard, with one row per club and week that has revenue or visits."""
    weekly = aggregate_weekly_revenue(ledger, categories).join(
        attendance, WEEK_KEY, "full"
    )
    metrics = {
        "total_revenue": zero_if_null("own_revenue") + zero_if_null("commission"),
        "client_growth": col("new_clients"),
        "tenant_turnover": col("week_turnover"),
    }
    return format_scorecard(with_client_base(weekly).withColumns(metrics), categories)


def format_scorecard(weekly: DataFrame, categories: Mapping[str, str]) -> DataFrame:
    """Derive the ratios, fill null metrics with 0 and select the columns in sheet order.

    Expenses, profit and margin are zero placeholders for the accountants to fill in. The average
    bill is revenue per visit.
    """
    metrics = {
        "total_revenue": col("total_revenue").cast(COMMISSION),
        **dict.fromkeys(["expenses", "profit", "margin"], lit(0)),
        "average_bill": floor_divide("total_revenue", col("visits")),
        **{
            name: col(name)
            for name in ["visits", "client_base", "client_growth", *_HOUR_COLUMNS]
        },
        "tenant_turnover": col("tenant_turnover"),
    }
    for key in categories:
        metrics[f"turnover_{key}"] = col(f"turnover_{key}")
        metrics[f"share_{key}"] = percentage(f"turnover_{key}", "week_turnover")
    return weekly.select(
        *WEEK_KEY,
        week_label("week").alias("week_label"),
        *(zero_if_null(metric).alias(name) for name, metric in metrics.items()),
    )


def unpivot_scorecard(scorecard_df: DataFrame) -> DataFrame:
    """Unpivot the scorecard to one row per club, metric and week.

    Row 0 holds the week labels. ``text`` is the exact value and ``value`` is its cast to double.
    """
    metrics = scorecard_df.columns[scorecard_df.columns.index("week_label") :]
    cells = create_map(
        *(part for name in metrics for part in (lit(name), col(name).cast("string")))
    )
    return (
        scorecard_df.withColumn("column_no", row_number().over(club_week_window()))
        .select(
            "club_id",
            "column_no",
            "week_label",
            posexplode(cells).alias("row_no", "metric", "text"),
        )
        .withColumn("value", col("text").try_cast("double"))
    )


def build_sheet_rows(cells: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Group cells into each club's sheet rows: a metric label followed by its weekly values."""
    label = coalesce(
        *(when(col("metric") == key, text) for key, text in labels.items()), "metric"
    )
    weekly_values = sort_array(collect_list(struct("column_no", "text")))["text"]
    return cells.groupBy("club_id", "row_no", "metric").agg(
        concat(array(label), weekly_values).alias("cells")
    )
