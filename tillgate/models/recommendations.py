"""Popularity-based product recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, struct, substring

from tillgate.functions.dates import start_of_day
from tillgate.operators.keys import skew_aware_join, repeat_rows, union_all
from tillgate.operators.sequences import with_running_aggregate
from tillgate.schemas import SALE_KEY
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders

# Weight of the chain-wide popularity prior, as an equivalent number of a club's clients.
_CHAIN_PRIOR_WEIGHT = 30

_PURCHASE_KEY = ["client_id", "product_id"]


def product_recommendations(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    learn_before: date = date(2025, 6, 1),
    offers: int = 10,
) -> DataFrame:
    """Publish the top-scoring products that each client has not yet purchased.

    A product's score is its purchase rate among clients with the same home club, smoothed toward
    the chain-wide rate so that small clubs get stable estimates.

    Clients are not scored against the whole catalog. Each club has one ranking, and recommendations
    for a client with n purchased products are guaranteed to be in its top n + ``offers``. The
    chain-wide ranking is the fallback when a club's ranking is shorter than that.
    """
    store = Store(spark, data_dir, store_dir)
    is_before_cutoff = col("dt") < start_of_day(learn_before)
    bills = (
        store.read("bills")
        .filter(is_before_cutoff)
        .select(*SALE_KEY, "client_id")
        .dropna()
    )
    items = store.read("bill_lines").select(*SALE_KEY, "product_id").dropna()
    purchases = materialize(
        skew_aware_join(items, bills.distinct(), SALE_KEY, "inner")
        .select(*_PURCHASE_KEY)
        .distinct()
    )

    depths = purchases.groupBy("client_id").agg((count("*") + offers).alias("depth"))
    clients = materialize(depths.join(_get_home_clubs(bills), "client_id"))
    rankings = materialize(_rank_products(purchases, clients))
    score_window = Window.partitionBy("client_id").orderBy(desc("score"), "product_id")
    recommendations = (
        skew_aware_join(
            _generate_candidates(clients, rankings), purchases, _PURCHASE_KEY, "anti"
        )
        .withColumn("place", row_number().over(score_window))
        .filter(col("place") <= offers)
    )
    return store.publish(
        "recommendations",
        recommendations.select("client_id", "place", "product_id", "score"),
    )


def _get_home_clubs(bills: DataFrame) -> DataFrame:
    """Return each client's ``home``, the club where they have the most bills."""
    bill_counts = bills.groupBy("client_id", "club_id").count()
    return bill_counts.groupBy("client_id").agg(
        F.max(struct("count", "club_id"))["club_id"].alias("home")
    )


def _rank_products(purchases: DataFrame, clients: DataFrame) -> DataFrame:
    """Rank products by ``weight`` per ``home`` club. The chain-wide ranking has a null ``home``."""
    buyer_counts = materialize(
        skew_aware_join(purchases, clients, ["client_id"], "inner")
        .groupBy("home", "product_id")
        .count()
    )
    prior = F.sum("count") * _CHAIN_PRIOR_WEIGHT / max(clients.count(), 1)
    chain_weights = buyer_counts.groupBy("product_id").agg(prior.alias("weight"))
    weight = col("count") + col("weight")
    club_weights = buyer_counts.join(chain_weights, "product_id").withColumn(
        "weight", weight
    )
    weights = union_all([club_weights, chain_weights]).withColumn(
        "lightness", -col("weight")
    )

    # Many products tie on weight, so split the ties into chunks by product id prefix.
    chunk = struct("lightness", substring("product_id", 1, 1))
    ranked = with_running_aggregate(
        weights, ["home"], ["lightness", "product_id"], chunk, F.sum, lit(1)
    )
    return ranked.select("home", "product_id", "weight", col("running").alias("rank"))


def _generate_candidates(clients: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each client's top ``depth`` products from the rankings, deduplicated and scored."""
    club_stats = materialize(
        union_all([clients, rankings])
        .groupBy("home")
        .agg(count("client_id").alias("members"), count("rank").alias("listed"))
    )
    needs_fallback = col("listed") < col("depth")
    members = skew_aware_join(clients, club_stats, ["home"]).withColumn(
        "runs_out", needs_fallback
    )
    rank_slots = repeat_rows(members, "depth", may_be_huge=True)
    rank_slots = rank_slots.withColumn("rank", col("copy_no") + 1)
    chain_ranking = rankings.filter(col("home").isNull()).drop("home")
    fallbacks = skew_aware_join(
        rank_slots.filter("runs_out"), chain_ranking, ["rank"], "inner"
    )
    candidates = [
        skew_aware_join(rank_slots, rankings, ["home", "rank"], "inner"),
        skew_aware_join(fallbacks, rankings, ["home", "product_id"], "anti"),
    ]
    score = col("weight") / (col("members") + _CHAIN_PRIOR_WEIGHT)
    return union_all(candidates).withColumn("score", score)
