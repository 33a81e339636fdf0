"""Evaluate models against simple baselines on held-out data and check for data leakage."""

import math
from collections import Counter, defaultdict
from itertools import islice, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.rows import day, product, visit, write_tables
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    collect_sorted_rows,
    sample,
    fetch_sql_rows,
)
from tillgate.models.churn import client_churn_scores
from tillgate.models.divisions import division_suggestions
from tillgate.models.recommendations import product_recommendations
from tillgate.models.segments import client_segments
from tillgate.models.stay_length import stay_length_model
from tillgate.sources.tables import Tables

pytestmark = pytest.mark.side_by_side

PURCHASES_SQL = """
    SELECT DISTINCT client_id, product_id, b.dt < '2025-06-01'
    FROM bills b JOIN bill_lines USING (club_id, sale_id)
    WHERE client_id IS NOT NULL AND product_id IS NOT NULL AND b.dt IS NOT NULL"""


@pytest.mark.parametrize(
    ("job", "first_unseen", "learned"),
    [
        (client_churn_scores, "2025-05-01", ["id_client", "churn_probability"]),
    ],
)
def test_visits_after_cutoff_do_not_affect_predictions(
    spark, tmp_path, job, first_unseen, learned
):
    visits_df = Tables(spark, sample("sf0.01")).read("total_visits")
    visits_df.where(col("dt_entry") < first_unseen).write.parquet(
        f"{tmp_path}/total_visits.parquet"
    )
    assert_same_rows(
        collect_sorted_rows(job(spark, tmp_path), *learned),
        collect_sorted_rows(job(spark, sample("sf0.01")), *learned),
    )


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, tmp_path):
    scores_pdf = client_churn_scores(
        spark, sample("sf0.01"), store_dir=tmp_path
    ).toPandas()
    churned_scores, retained_scores = (
        scores_pdf.churn_probability[scores_pdf.churned == label].to_numpy()
        for label in (True, False)
    )
    assert (churned_scores[:, None] > retained_scores).mean() >= 0.75
    assert abs(scores_pdf.churn_probability.mean() - scores_pdf.churned.mean()) <= 0.1
    assert list_parquet_files(tmp_path / "models" / "churn")


def test_churn_model_trains_on_identical_examples(spark, tmp_path):
    visits = [visit("2025-02-20 10:00", client=client_id) for client_id in "abc"]
    scores = collect_sorted_rows(
        client_churn_scores(spark, write_tables(tmp_path, total_visits=visits)),
        "churn_probability",
    )
    assert len(scores) == 3 and all(0.5 < score <= 1 for (score,) in scores)


def test_segments_are_compact(spark, tmp_path):
    clients_pdf = client_segments(
        spark, sample("sf0.01"), store_dir=tmp_path
    ).toPandas()
    features = (
        clients_pdf.assign(visits=np.log(clients_pdf.visits)).iloc[:, 1:5].to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[clients_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clients_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[clients_pdf.index, clients_pdf.segment].sum()
        <= (features**2).sum() / 2
    )
    profiles_df = spark.read.parquet(f"{tmp_path}/segment_profiles.parquet")
    assert dict(collect_sorted_rows(profiles_df, "segment", "clients")) == Counter(
        clients_pdf.segment
    )


def validate_and_collect_offers(spark, data_dir):
    """Validate the recommendations and return them with training and holdout purchases, by client."""
    train_purchases, holdout_purchases, recommendations, scores = (
        defaultdict(list) for _ in range(4)
    )
    for client_id, item, is_train in fetch_sql_rows(data_dir, PURCHASES_SQL):
        (train_purchases if is_train else holdout_purchases)[client_id].append(item)
    for client_id, rank, item, score in collect_sorted_rows(
        product_recommendations(spark, data_dir)
    ):
        recommendations[client_id].append(item)
        scores[client_id].append(score)
        assert rank == len(recommendations[client_id])

    catalog = set().union(*train_purchases.values())
    assert set(recommendations) <= set(train_purchases)
    for client_id, items in train_purchases.items():
        assert set(recommendations[client_id]) <= catalog - set(items)
        assert (
            len(set(recommendations[client_id]))
            == len(recommendations[client_id])
            == min(10, len(catalog) - len(items))
        )
        assert scores[client_id] == sorted(scores[client_id], reverse=True)
    return recommendations, train_purchases, holdout_purchases


def test_recommendation_hits_and_coverage_against_popularity_baseline(spark):
    recommendations, train_purchases, holdout_purchases = validate_and_collect_offers(
        spark, sample("sf0.01")
    )
    buyer_counts = Counter(item for items in train_purchases.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = {
        client_id: [item for item in best_sellers if item not in items][:10]
        for client_id, items in train_purchases.items()
    }

    def count_hits(items_by_client):
        return sum(
            len(set(items) & set(holdout_purchases[client_id]))
            for client_id, items in items_by_client.items()
        )

    assert count_hits(recommendations) >= 0.9 * count_hits(baseline) > 0
    assert len(set().union(*recommendations.values())) > len(
        set().union(*baseline.values())
    )


@pytest.mark.parametrize("tables", ["messy", "blank"])
def test_recommends_all_unpurchased_products_when_few_remain(spark, folders, tables):
    validate_and_collect_offers(spark, folders[tables])


def test_stay_length_model_beats_median_baseline(spark):
    data_dir = sample("sf0.01")
    valid_duration_filter = "duration BETWEEN 1 AND 1000"
    [(median,)] = fetch_sql_rows(
        data_dir,
        f"SELECT median(duration) FROM total_visits WHERE {valid_duration_filter} AND dt_entry < '2025-06-01'",
    )
    predictions_pdf = (
        stay_length_model(spark, data_dir).where(valid_duration_filter).toPandas()
    )
    assert predictions_pdf.predicted_minutes.between(1, 1000).all()
    assert (
        predictions_pdf.predicted_minutes - predictions_pdf.duration
    ).abs().mean() <= 0.7 * (predictions_pdf.duration - median).abs().mean()


def test_stay_length_model_has_no_target_leakage(spark, tmp_path):
    visits = [
        visit("2025-05-01 10:00", 100),
        visit("2025-05-02 10:00", 5000),
        visit("2025-06-01 10:00", 7),
        visit("2025-06-02 10:00", 900, None, nomenklature_name="unheard of"),
    ]
    predictions_df = stay_length_model(
        spark, write_tables(tmp_path, total_visits=visits)
    )
    assert collect_sorted_rows(predictions_df, "predicted_minutes") == [(100,), (100,)]


def test_division_suggestions_meet_accuracy_threshold(spark):
    labeled_pdf = (
        division_suggestions(spark, sample("sf0.1"))
        .dropna(subset="division")
        .toPandas()
    )
    assert (labeled_pdf.division == labeled_pdf.suggested_division).mean() >= 0.7


def test_division_suggestions_ignore_case_and_handle_missing_titles(spark, tmp_path):
    products = [
        product("p1", "Bar", title="Чай"),
        product("p2", "", title=None),
        product("q1", None, title="ЧАЙ"),
        product("q2", "Bar", None, title=""),
    ]
    suggestions_df = division_suggestions(
        spark, write_tables(tmp_path, products=products)
    )
    assert collect_sorted_rows(suggestions_df, "product_id", "suggested_division") == [
        ("q1", "Bar"),
        ("q2", ""),
    ]


def test_rare_word_is_retained_in_large_vocabulary(spark, tmp_path):
    words = [
        "".join(letters)
        for letters in islice(permutations("abcdefghijklmno", 5), 270_000)
    ]
    products = [
        product(f"p{n}", "Shop", title=" ".join(words[n::90] * 2)) for n in range(90)
    ]
    products += [
        product("rare", "Bar", title="zest"),
        product("new", None, title="Zest " * 9),
    ]
    suggestions_df = division_suggestions(
        spark, write_tables(tmp_path, products=products)
    )
    assert collect_sorted_rows(suggestions_df, "suggested_division") == [("Bar",)]
