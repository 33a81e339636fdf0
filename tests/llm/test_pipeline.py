"""Test that each pipeline stage handles its injected bad records and leaves other rows unchanged."""

from random import Random

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample
from tillgate.sources.scratch import materialize

pytestmark = pytest.mark.side_by_side


def run_stages(spark, docs, sf_dir) -> dict[str, list]:
    """Run each stage with extra, conflicting input columns and return the output rows by stage."""
    results = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        input_df = with_conflicting_columns(
            docs, "score", "keep", "removed", "contaminated", "position"
        )
        docs = materialize(stage(spark, input_df, str(sf_dir)))
        assert docs.dtypes[:5] == documents(spark, []).dtypes
        assert name == "mixing" or docs.columns == corpus_pipeline.COLUMNS
        results[name] = docs.collect()
    return results


def test_removes_bad_records_and_preserves_clean_documents(spark, tmp_path):
    rng = Random(1)
    clean = {n: generate_text(rng, rng.randint(100, 200)) for n in range(60)}
    spam = {n: generate_text(rng, 150).replace(" ", "### ") for n in range(100, 120)}
    benchmark_item = generate_text(rng, 20)
    unique_text = generate_text(rng, 100)
    injected = {
        200: clean[0],
        201: replace_random_words(rng, clean[1], 2),
        202: f"{unique_text} {clean[2][:400]}",
        203: f"{generate_text(rng, 100)} {replace_random_words(rng, benchmark_item, 1)}",
    }
    rows = [
        (n, text, "aa", "ab"[n % 6 > 0])
        for n, text in (clean | spam | injected).items()
    ]
    docs = documents(spark, [*rows, rows[3], (300, None), (301, ""), (None, clean[4])])
    label_rows = [(n, int(n < 100)) for n in [*range(40), *range(100, 112)]]
    for name, df in {
        "labels": spark.createDataFrame(label_rows, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, benchmark_item)], "item_id long, text string"
        ),
    }.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    results = run_stages(
        spark, docs.withColumn("n_chars", length("text").cast("long")), tmp_path
    )
    ids = {
        name: sorted(row.doc_id or 0 for row in output)
        for name, output in results.items()
    }
    assert ids["quality"] == sorted([*clean, *injected, 3, 0])
    assert ids["near_duplicates"] == ids["repeated_passages"] == [*clean, 202, 203]
    assert {row.doc_id: row.text for row in results["decontamination"]} == clean | {
        202: f"{unique_text} "
    }
    assert all(row.n_chars == len(row.text) for row in results["decontamination"])
    assert sorted(row.position for row in results["mixing"]) == list(range(88))
    assert sum(row.source == "a" for row in results["mixing"]) == 24
    assert set(ids["mixing"]) == set(ids["decontamination"])


@pytest.mark.parametrize(
    "stage", [stage for _, stage in corpus_pipeline.PIPELINE_STAGES[1:]]
)
def test_stages_after_quality_filter_preserve_edge_case_rows(spark, stage):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, generate_text(Random(2), 100_000))]
    )
    result_df = stage(spark, docs, str(sample("sf0.001")))
    assert set(collect_sorted_rows(result_df, "doc_id")) == set(
        collect_sorted_rows(docs, "doc_id")
    )


def test_empty_input_returns_empty_output(spark):
    assert not any(run_stages(spark, documents(spark, []), sample("sf0.001")).values())


def test_sample_corpus_output_has_contiguous_positions(spark):
    mixed_df = corpus_pipeline.run(spark, str(sample("sf0.001")))
    positions, ids = zip(*collect_sorted_rows(mixed_df, "position", "doc_id"))
    assert 120 < len(set(ids)) < 180 and positions == tuple(range(len(positions)))
