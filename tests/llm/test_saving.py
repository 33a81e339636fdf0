"""Saving and loading a model preserves its predictions exactly."""

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows
from tillgate.llm.languages import LanguageCentroids, fit_languages
from tillgate.llm.logistic import Logistic
from tillgate.llm.quality import QualityModel
from tillgate.llm.saving import load_model, save_model
from tillgate.llm.toxicity import ToxicityModel
from tillgate.llm.views import VIEW_WIDTHS

pytestmark = pytest.mark.side_by_side

# Synthetic model weights.
RNG = np.random.default_rng(1)
SUBMODELS = [
    Logistic(RNG.normal(0, 0.1, width), 0.1) for width in (*VIEW_WIDTHS.values(), 2)
]
MODELS = [
    QualityModel(*SUBMODELS, {"content": 3, "page": 0}),
    ToxicityModel(np.array([7, 2**64 - 1], np.uint64), np.array([0.5, 9.0]), -1 / 3),
]


@pytest.mark.parametrize("model", MODELS)
def test_round_trip_preserves_scores(spark, tmp_path, model):
    save_model(spark, model, tmp_path / "model")
    loaded = load_model(spark, type(model), tmp_path / "model")
    df = documents(spark, EDGE_CASE_TEXTS)
    assert repr(loaded) == repr(model)
    assert collect_sorted_rows(loaded.score(df), "score") == collect_sorted_rows(
        model.score(df), "score"
    )


def test_round_trip_preserves_language_predictions(spark, tmp_path):
    df = documents(spark, [(1, "ka lo mi", "aa"), (2, "да ни ро", "ж")])
    model = fit_languages(df)
    save_model(spark, model, tmp_path / "model")
    loaded = load_model(spark, LanguageCentroids, tmp_path / "model")
    assert collect_sorted_rows(loaded.predict(df)) == collect_sorted_rows(
        model.predict(df)
    )


def test_rejects_overwrite_and_model_type_mismatch(spark, tmp_path):
    save_model(spark, MODELS[0], tmp_path / "model")
    with pytest.raises(FileExistsError):
        save_model(spark, MODELS[1], tmp_path / "model")
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_model(spark, ToxicityModel, tmp_path / "model")
