"""Document quality classification using co-training (Blum and Mitchell, 1998).

One classifier uses content features and the other page features: source, language, length, layout.
In each round both score every unlabelled document, and a sample of each one's confident predictions
becomes pseudo-labels for the other. Margins are calibrated on held-out labelled documents, so an
uninformative view never reaches the confidence threshold and produces no pseudo-labels. A final
logistic regression combines the two calibrated views into one score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    octet_length,
    struct,
)

from tillgate.llm.logistic import Logistic, sigmoid
from tillgate.llm.sampling import sample_ids, sample_labels
from tillgate.llm.texts import (
    Columns,
    to_list_array,
    flatten_list_array,
    with_computed_columns,
)
from tillgate.llm.views import VIEW_WIDTHS, extract_view_features, view_inputs
from tillgate.sources.scratch import Workspace

_VIEWS = ("content", "page")
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, their combined model, and each view's pseudo-label count."""

    content: Logistic
    page: Logistic
    combined: Logistic
    pseudo_labels: dict[str, int]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add per-view and combined probabilities of good quality, and a flag for rows to keep.

        The columns are ``content_score``, ``page_score``, ``score`` and ``keep``. Null or empty
        texts are scored normally but never kept. Null metadata is treated as a separate category.
        """

        def score_batch(*inputs: pa.Array) -> Columns:
            content, page = extract_view_features(*inputs)
            margins = np.column_stack(
                [self.content.margins(content), self.page.margins(page)]
            )
            return {
                "content_score": sigmoid(margins[:, 0]),
                "page_score": sigmoid(margins[:, 1]),
                "score": sigmoid(self.combined.margins(margins)),
            }

        output_schema = "content_score double, page_score double, score double"
        scored_df = with_computed_columns(
            documents, score_batch, output_schema, *view_inputs(documents)
        )
        has_text = coalesce(octet_length("text"), lit(0)) > 0
        return scored_df.withColumn("keep", has_text & (col("score") >= threshold))


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    rounds: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 20_000,
    max_per_round: int = 4_000,
) -> QualityModel:
    """Co-train a quality model. ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad).

    At most ``max_labelled`` labelled documents are used; the rest are scored in each round. Of the
    documents that a view predicts with at least ``confidence``, up to ``max_per_round`` are
    pseudo-labelled, capped at the number of labelled examples. Training rows are deduplicated by
    id. Null labels and rows without an id or text are ignored. Without labels every score is 0.5.
    """
    with Workspace(documents.sparkSession) as workspace:
        features = workspace.table(_extract_features(documents))
        labelled_df = workspace.table(sample_labels(features, labels, max_labelled))
        examples = _collect_examples(features, labelled_df)
        views = {name: _ViewClassifier(name, examples) for name in _VIEWS}

        unlabelled_df = features.join(broadcast(labelled_df), "doc_id", "anti")
        for round_index in range(rounds):
            predict = partial(
                _predict_pseudo_labels,
                {name: views[name].model for name in _VIEWS},
                confidence,
            )
            confident_df = unlabelled_df.mapInArrow(
                predict, "doc_id long, for_content int, for_page int"
            )
            deduped_df = confident_df.groupBy("doc_id").agg(
                *(F.min(c).alias(c) for c in confident_df.columns[1:])
            )
            sample_size = min(max_per_round, examples.num_rows)
            sampled_df = workspace.table(
                sample_ids(
                    workspace.table(deduped_df), sample_size, seed=round_index + 1
                )
            )
            pseudo_labelled = _collect_examples(features, sampled_df)
            for view in views.values():
                view.learn(pseudo_labelled)
            unlabelled_df = unlabelled_df.join(broadcast(sampled_df), "doc_id", "anti")

    margins = np.column_stack([view.unseen_margins for view in views.values()])
    combined = Logistic.fit(margins, examples["label"].to_numpy())
    pseudo_label_counts = {name: view.lessons for name, view in views.items()}
    return QualityModel(
        views["content"].model, views["page"].model, combined, pseudo_label_counts
    )


def _extract_features(documents: DataFrame) -> DataFrame:
    def vectorize_batch(*inputs: pa.Array) -> Columns:
        return {
            name: to_list_array(view.ravel(), np.full(len(view), view.shape[1]))
            for name, view in zip(_VIEWS, extract_view_features(*inputs))
        }

    output_schema = "content array<float>, page array<float>"
    valid_df = documents.filter(isnotnull("doc_id") & (col("text") != ""))
    features = with_computed_columns(
        valid_df, vectorize_batch, output_schema, *view_inputs(documents)
    )
    return features.select(col("doc_id").cast("long"), *_VIEWS)


def _collect_examples(features: DataFrame, sampled_df: DataFrame) -> pa.Table:
    """Collect one feature row per id in a bounded sample to the driver, sorted by id."""
    grouped = features.join(broadcast(sampled_df), "doc_id").groupBy(
        *sampled_df.columns
    )
    deduped_df = grouped.agg(F.min(struct(*_VIEWS)).alias("views")).select(
        *sampled_df.columns, "views.*"
    )
    return deduped_df.toArrow().sort_by("doc_id")


def _feature_matrix(rows: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    return flatten_list_array(rows[view])[0].reshape(rows.num_rows, VIEW_WIDTHS[view])


class _ViewClassifier:
    """The classifier and training data for one view.

    ``unseen_margins`` holds the calibrated out-of-fold margins.
    """

    def __init__(self, name: str, examples: pa.Table):
        self._name = name
        self._labelled = examples.num_rows
        self._features = _feature_matrix(examples, name)
        self._labels = examples["label"].to_numpy()
        self._fit()

    @property
    def lessons(self) -> int:
        return len(self._labels) - self._labelled

    def learn(self, pseudo_labelled: pa.Table) -> None:
        """Add the documents pseudo-labelled by the other view to the training data and refit."""
        new_examples = pseudo_labelled.filter(
            pseudo_labelled[f"for_{self._name}"].is_valid()
        )
        if new_examples.num_rows:
            self._features = np.vstack(
                [self._features, _feature_matrix(new_examples, self._name)]
            )
            self._labels = np.append(
                self._labels, new_examples[f"for_{self._name}"].to_numpy()
            )
            self._fit()

    def _fit(self) -> None:
        row_indices = np.arange(len(self._labels))
        margins = np.zeros((self._labelled, 1))
        for fold in range(_CALIBRATION_FOLDS):
            held_out = (row_indices < self._labelled) & (
                row_indices % _CALIBRATION_FOLDS == fold
            )
            model = Logistic.fit(self._features[~held_out], self._labels[~held_out])
            margins[row_indices[held_out], 0] = model.margins(self._features[held_out])
        calibrator = Logistic.fit(margins, self._labels[: self._labelled])
        self.model = Logistic.fit(self._features, self._labels).then(calibrator)
        self.unseen_margins = calibrator.margins(margins)


def _predict_pseudo_labels(
    models: dict[str, Logistic], confidence: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield confidently predicted documents, with each view's label in the other view's column."""
    for batch in batches:
        columns = {"doc_id": batch["doc_id"]}
        any_confident = np.zeros(batch.num_rows, bool)
        for student, teacher in zip(_VIEWS, reversed(_VIEWS)):
            probs = sigmoid(models[teacher].margins(_feature_matrix(batch, teacher)))
            is_confident = np.maximum(probs, 1 - probs) >= confidence
            columns[f"for_{student}"] = pa.array(
                (probs > 0.5).astype(np.int32), mask=~is_confident
            )
            any_confident |= is_confident
        yield pa.record_batch(columns).filter(any_confident)
