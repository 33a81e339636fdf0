"""Guest churn prediction."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from tillgate.functions.dates import truncate_to_date
from tillgate.models.saving import save_and_reload
from tillgate.plans.guests.journeys import read_identified_visits
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders

log = logging.getLogger(__name__)

# A guest is active with a visit in the last RECENT_DAYS, and has churned with no visit in the next
# INACTIVITY_DAYS.
RECENT_DAYS = 180
INACTIVITY_DAYS = 60


def client_churn_scores(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    scoring_day: date = date(2025, 5, 1),
    example_days: int = 2,
    example_spacing: int = 30,
) -> DataFrame:
    """Predict each active guest's probability of not visiting in the 60 days from ``scoring_day``.

    A logistic regression on recency and frequency features is trained on historical snapshots.
    ``churned`` is the actual outcome, included for backtesting the scores.

    The training set holds all active guests on ``example_days`` snapshot dates, ``example_spacing``
    days apart. The latest snapshot is 60 days before ``scoring_day``, so its labels are known.
    """
    store = Store(spark, data_dir, store_dir)
    lags = [INACTIVITY_DAYS + i * example_spacing for i in range(example_days)]
    snapshot_dates = [scoring_day - timedelta(days=lag) for lag in (0, *lags)]
    snapshots = _with_features(
        materialize(_build_snapshots(read_identified_visits(store), snapshot_dates))
    )
    training_df = snapshots.filter(col("as_of") < scoring_day)
    scoring_df = snapshots.filter(col("as_of") == scoring_day)

    if training_df.isEmpty():
        log.warning(
            "No visits are old enough to learn churn from; all guests get even odds"
        )
        predictions = scoring_df.withColumn("prediction", lit(0.5))
    else:
        model = GeneralizedLinearRegression(family="binomial", regParam=1e-3).fit(
            training_df
        )
        predictions = save_and_reload(store, "churn", model).transform(scoring_df)
    return predictions.select(
        "id_client",
        "recent_visits",
        "days_since_last",
        "churned",
        col("prediction").alias("churn_probability"),
    )


def _build_snapshots(visits: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Aggregate visit history and the churn label per active guest and ``as_of`` date."""
    age = col("age")
    return (
        visits.withColumn("as_of", explode(lit(list(snapshot_dates))))
        .withColumn("age", datediff("as_of", truncate_to_date("dt_entry")))
        .filter((age > -INACTIVITY_DAYS) & (age <= RECENT_DAYS))
        .groupBy("id_client", "as_of")
        .agg(
            count_if(age > 0).alias("recent_visits"),
            count_if(age.between(1, 30)).alias("last_month"),
            count_if(age.between(1, 90)).alias("last_quarter"),
            F.min(when(age > 0, age)).alias("days_since_last"),
            F.max(age).alias("days_since_first"),
            (F.min(age) > 0).alias("churned"),
        )
        .filter(col("recent_visits") > 0)
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    # Add 30 days so that guests with a single visit also get a nonzero average visit interval.
    avg_interval = (col("days_since_first") - col("days_since_last") + 30) / col(
        "recent_visits"
    )
    count_cols = [
        "recent_visits",
        "last_month",
        "last_quarter",
        "days_since_last",
        "days_since_first",
    ]
    features = [
        *(log1p(name) for name in count_cols),
        log1p(col("days_since_last") / avg_interval),
        col("days_since_last") / INACTIVITY_DAYS,
    ]
    label = col("churned").cast("double")
    return snapshots.withColumns(
        {"features": array_to_vector(array(*features)), "label": label}
    )
