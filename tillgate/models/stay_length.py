"""Visit duration prediction."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
)

from tillgate.functions.dates import start_of_day
from tillgate.functions.text import coalesce_text
from tillgate.operators.cleaning import is_duration_outlier
from tillgate.operators.keys import skew_aware_join
from tillgate.settings import MAX_STAY_MINUTES
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders

# Shrinkage strength: a client's own history gets half the weight at this many visits.
_PRIOR_WEIGHT_VISITS = 5

# Fallback prediction when there is no training data.
_DEFAULT_STAY_MINUTES = 120.0


def stay_length_model(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    learn_before: date = date(2025, 6, 1),
) -> DataFrame:
    """Predict the duration of visits on or after ``learn_before`` from data available at entry.

    This imputes a missing check-out better than closing time does. The prediction is the ticket's
    median duration multiplied by a per-client factor. The model is stored as three tables, so it
    scales to any number of clients.
    """
    store = Store(spark, data_dir, store_dir)
    visits = store.read("total_visits").withColumn(
        "ticket", coalesce_text("nomenklature_name", "")
    )
    is_training = col("dt_entry") < start_of_day(learn_before)
    training = visits.filter(is_training & ~is_duration_outlier("duration"))

    # Exact medians are cheap here, as there are only a thousand distinct durations.
    global_median = store.publish(
        "models/stay_length/overall", training.agg(median("duration").alias("usual"))
    )
    ticket_medians = store.publish(
        "models/stay_length/tickets",
        training.groupBy("ticket").agg(median("duration").alias("usual")),
    )
    factor = exp(
        F.sum(log(col("duration") / col("usual"))) / (count("*") + _PRIOR_WEIGHT_VISITS)
    )
    client_factors = store.publish(
        "models/stay_length/clients",
        skew_aware_join(training, ticket_medians, ["ticket"], "inner")
        .groupBy("id_client")
        .agg(factor.alias("pace")),
    )

    baseline = coalesce("usual", global_median.scalar(), lit(_DEFAULT_STAY_MINUTES))
    predicted_minutes = least(
        greatest(baseline * coalesce("pace", lit(1.0)), lit(1)), lit(MAX_STAY_MINUTES)
    )
    with_median = skew_aware_join(
        visits.filter(~is_training), ticket_medians, ["ticket"]
    )
    return skew_aware_join(with_median, client_factors, ["id_client"]).select(
        "visit_id",
        "id_club",
        "dt_entry",
        "nomenklature_name",
        "duration",
        F.round(predicted_minutes, 1).alias("predicted_minutes"),
    )
