"""Client segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log, stddev_pop, struct

from tillgate.functions.dates import is_weekend
from tillgate.functions.tickets import is_season_pass
from tillgate.plans.guests.journeys import read_identified_visits
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders

_FEATURE_COLUMNS = ["visits", "mean_minutes", "weekend_share", "pass_share"]


def client_segments(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    segments: int = 5
) -> DataFrame:
    """Cluster clients by visit count, mean duration, weekend share and season pass share.

    The size and feature means of each segment are published as ``segment_profiles``.
    """
    store = Store(spark, data_dir, store_dir)
    clients = materialize(
        read_identified_visits(store)
        .groupBy("id_client")
        .agg(
            count("*").alias("visits"),
            avg("duration").alias("mean_minutes"),
            avg(is_weekend("dt_entry").cast("int")).alias("weekend_share"),
            avg(is_season_pass().cast("int")).alias("pass_share"),
        )
    )
    if clients.isEmpty():
        assignments = clients.withColumn("segment", lit(0))
    else:
        # Log-transform visit counts so the walk-in card, an outlier, does not dominate the scale.
        features = _standardize_features(
            clients, [log("visits"), *map(F.col, _FEATURE_COLUMNS[1:])]
        )
        model = KMeans(
            k=segments, predictionCol="segment", maxIter=50, tol=0.01, seed=1
        ).fit(features)
        assignments = model.transform(features).drop("features")

    profiles = assignments.groupBy("segment").agg(
        count("*").alias("clients"),
        *(avg(name).alias(name) for name in _FEATURE_COLUMNS)
    )
    store.publish("segment_profiles", profiles)
    return assignments


def _standardize_features(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add a ``features`` vector scaled to mean 0 and variance 1. Constant features become 0."""
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in columns)).first()
    scaled = [
        (col - mean) / stddev if stddev > 1e-12 else lit(0.0)
        for col, (mean, stddev) in zip(columns, stats)
    ]
    return df.withColumn("features", array_to_vector(array(*scaled)))
