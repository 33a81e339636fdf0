"""Classification of products into divisions by title."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    when,
)

from tillgate.functions.dates import start_of_day
from tillgate.functions.text import coalesce_text
from tillgate.operators.keys import skew_aware_join, union_all
from tillgate.operators.products import current_products
from tillgate.sources.scratch import materialize
from tillgate.sources.store import Store
from tillgate.sources.tables import Folder, Folders

# Tokens are runs of letters. A title with no letters is treated as a single token.
_TOKEN_PATTERN = r"\p{L}+|\A\P{L}*\z"

# Additive smoothing: the pseudocount added to every token in every division.
_SMOOTHING = 0.1

# Appended to every title, so its count gives the class prior. It mixes letters and non-letters,
# so it cannot collide with a real token.
_TITLE_SENTINEL_TOKEN = "<title>"


def division_suggestions(
    spark: SparkSession,
    data_dir: Folders,
    *,
    store_dir: Folder | None = None,
    learn_before: date = date(2025, 6, 1),
) -> DataFrame:
    """Suggest a division from the title for products that lack one or were seen recently.

    Sales of a product without a division cannot be attributed to a tenant. A naive Bayes model is
    trained on the titles of labeled products last seen before ``learn_before``. It is saved to
    the ``models/divisions`` table as token counts per division.
    """
    store = Store(spark, data_dir, store_dir)
    is_training = col("division").isNotNull() & (
        col("last_seen") < start_of_day(learn_before)
    )
    products = materialize(current_products(store.read("products")))
    training_df = products.filter(is_training)
    scoring_df = products.filter(~is_training.eqNullSafe(True))

    token_counts = (
        training_df.select("division", _explode_title_tokens())
        .groupBy("word", "division")
        .count()
    )
    predictions = _predict_division(
        scoring_df, store.publish("models/divisions", token_counts)
    )
    return scoring_df.select("product_id", "title", "division").join(
        predictions, "product_id", "left"
    )


def _explode_title_tokens() -> Column:
    tokens = regexp_extract_all(
        lower(coalesce_text("title", "")), lit(_TOKEN_PATTERN), 0
    )
    return explode(array_append(tokens, _TITLE_SENTINEL_TOKEN)).alias("word")


def _predict_division(products: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Predict each product's ``suggested_division``, ignoring out-of-vocabulary tokens.

    A division's log probability is its log prior, minus a cost per title token as if it were
    unseen in that division, plus a gain for each token that does occur there.
    """
    is_prior = col("word") == _TITLE_SENTINEL_TOKEN
    count = col("count")
    vocabulary = token_counts.filter(~is_prior).select("word").distinct()
    unseen_cost = log(F.sum(when(~is_prior, count)) / _SMOOTHING + vocabulary.count())
    costs = token_counts.groupBy("division").agg(unseen_cost.alias("cost"))

    tokens = products.select("product_id", _explode_title_tokens())
    known_tokens = skew_aware_join(tokens, vocabulary, ["word"], "semi").withColumn(
        "length", lit(1)
    )
    lengths = (
        union_all([known_tokens, tokens.filter(is_prior)])
        .groupBy("product_id")
        .agg(F.count("length").alias("length"))
    )
    # Decimal sums are order-independent, so identical titles get identical predictions.
    gain = when(is_prior, log(count)).otherwise(log1p(count / _SMOOTHING))
    gains = (
        skew_aware_join(tokens, token_counts, ["word"], "inner")
        .groupBy("product_id", "division")
        .agg(F.sum(gain.cast("decimal(18,9)")).alias("gain"))
    )
    sort_key = struct(col("gain") - col("length") * col("cost"), "division")
    return (
        skew_aware_join(gains, costs, ["division"], "inner")
        .join(lengths, "product_id")
        .groupBy("product_id")
        .agg(max_by("division", sort_key).alias("suggested_division"))
    )
