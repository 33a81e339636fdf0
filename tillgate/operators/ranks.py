"""Exact quantile scores without a single-partition sort."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    signum,
    when,
)

from tillgate.operators.sequences import with_running_aggregate
from tillgate.schemas import MONEY_TOTAL


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], grades: int
) -> DataFrame:
    """Add a quantile score from 1 to ``grades`` for each metric (at most two decimal places).

    The score is ``1 + floor(grades * p)``, where ``p`` is the fraction of rows with a strictly
    lower value, so ties get the same score. Distinct values are counted and ranked, and only each
    score's minimum value is collected to the driver as a threshold. ``df`` is scanned three times.
    """
    values = df.select(
        *(metric.cast(MONEY_TOTAL).alias(name) for name, metric in metrics.items())
    )
    value_counts = (
        values.unpivot([], list(metrics), "merit", "value")
        .groupBy("merit", "value")
        .count()
    )

    # Log-scale chunks each span about 0.1% of their magnitude, which suits any range of values.
    chunk = floor(signum("value") * log1p(F.abs("value")) * 1000)
    ranked = with_running_aggregate(
        value_counts, ["merit"], ["value"], chunk, F.sum, col("count")
    )
    lower_count = col("running") - col("count")
    score = 1 + call_function("div", lower_count * grades, lit(max(df.count(), 1)))
    thresholds = (
        ranked.groupBy("merit", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        metric_thresholds = sorted(
            (row for row in thresholds if row.merit == name), key=lambda row: -row.score
        )
        return coalesce(
            *(when(metrics[name] >= row.least, row.score) for row in metric_thresholds),
            lit(1)
        )

    return df.withColumns({name: build_score_column(name) for name in metrics})
