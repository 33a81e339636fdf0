"""Test the quality, toxicity and language classifiers on held-out documents."""

from random import Random

import pytest
from pyspark.sql.functions import avg, expr

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample
from tillgate.llm.languages import fit_languages
from tillgate.llm.quality import fit_quality
from tillgate.llm.queries import (
    document_languages,
    document_quality,
    document_toxicity,
    read_table,
)
from tillgate.llm.toxicity import fit_toxicity

pytestmark = pytest.mark.side_by_side

# Synthetic insults and languages.
INSULTS = ["grumbak", "zorfling", "blexard"]
SYLLABLES = {
    "aa": "ka lo mi nu pé ri",
    "bb": "sch tz ung ei ber äu",
    "cc": "да ни ро ст ве ко",
}


def share(df, condition: str) -> float:
    return df.agg(avg(expr(condition).cast("double"))).first()[0]


def held_out(spark, query, table_name: str):
    sf_dir = sample("sf0.1")
    scored_df = spark.createDataFrame(query(spark, sf_dir).toArrow())
    assert (
        scored_df.count() == 10_000 and share(scored_df, "score BETWEEN 0 AND 1") == 1
    )
    return scored_df.filter("held_out").join(
        read_table(spark, sf_dir, table_name), "doc_id"
    )


def test_quality_accuracy_on_sample_corpus(spark):
    held_out_df = held_out(spark, document_quality, "labels")
    assert share(held_out_df.filter("quality = 1"), "keep") > 0.99
    assert share(held_out_df.filter("quality = 0"), "keep") < 0.03


def test_co_training_learns_unlabelled_patterns_in_both_views(spark):
    rng = Random(1)

    def generate_spam(suffix: str) -> str:
        return " ".join(word[1:] + suffix for word in generate_text(rng, 60).split())

    # Only the first two categories are labelled. The other two each share one view with the second.
    categories = [("blog", None), ("farm", "#"), ("farm", "$"), ("mill", "#")]
    rows = [
        (n, generate_spam(suffix) if suffix else generate_text(rng, 60), "aa", source)
        for n, (source, suffix) in enumerate(categories[:2] * 150 + categories * 100)
    ]
    docs = documents(spark, rows)
    labels_df = labels(spark, [(n, 1 - n % 2) for n in range(300)])
    test_df = documents(
        spark,
        [
            (0, generate_spam("$"), "aa", "blog"),
            (1, generate_text(rng, 60), "aa", "mill"),
        ],
    )
    baseline_model, co_trained_model = (
        fit_quality(docs, labels_df, rounds) for rounds in (0, 2)
    )
    before, after = (
        collect_sorted_rows(
            model.score(test_df), "doc_id", "content_score", "page_score"
        )
        for model in (baseline_model, co_trained_model)
    )
    assert min(co_trained_model.pseudo_labels.values()) > 50
    assert after[0][1] < 0.05 < before[0][1] and after[1][2] < 0.05 < before[1][2]


def test_quality_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(Random(2), 200_000),
        (3, "again", "aa", "s", -4),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "score", "keep", "label", "content"
    )
    labels_df = labels(
        spark, [(3, 1), (3, 1), (4, 0), (5, None), (None, 1), (6, 0), (6, 1), (99, 0)]
    )
    rows = fit_quality(docs, labels_df, rounds=1).score(docs).collect()
    assert len(rows) == len(texts) and rows[0].content == "mine"
    assert all(0 < row.score < 1 for row in rows)
    assert all(row.keep == bool(row.text and row.score >= 0.5) for row in rows)


@pytest.mark.parametrize("texts", [[], ["some text"]])
def test_quality_without_labels(spark, texts):
    docs = documents(spark, texts).select("doc_id", "text")
    scored_df = fit_quality(docs, labels(spark, []), rounds=1).score(docs)
    assert collect_sorted_rows(scored_df, "score", "keep") == [(0.5, True)] * len(texts)


def test_toxicity_accuracy_on_sample_corpus(spark):
    held_out_df = held_out(spark, document_toxicity, "labels")
    assert share(held_out_df.filter("toxic = 1"), "predicted") > 0.9
    assert share(held_out_df.filter("toxic = 0"), "predicted") < 0.015


def test_locates_toxic_sentences_from_document_labels(spark):
    rng = Random(3)

    def make_text(num_insults: int) -> str:
        sentences = [f"{generate_text(rng, 6)}." for _ in range(8)]
        sentences += [
            f"{generate_text(rng, 3)} {rng.choice(INSULTS)}!"
            for _ in range(num_insults)
        ]
        return " ".join(rng.sample(sentences, len(sentences)))

    docs = documents(spark, [make_text(n % 4 == 0) for n in range(400)])
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    toxic_text = "İ pé lo.\nKa ZORFLING mi? Nu ri. Tu blexard"
    long_text = "\n".join([make_text(0)] * 2000)
    texts = [
        toxic_text,
        long_text,
        f"{long_text} grumbak",
        *EDGE_CASE_TEXTS,
        (0, toxic_text),
        (None, "ka"),
    ]
    scored_rows = model.score(
        with_conflicting_columns(documents(spark, texts), "score", "label")
    ).collect()
    by_text = {row.text: row for row in scored_rows}

    assert len(scored_rows) == len(texts) and scored_rows[0].label == "mine"
    toxic_sentences = [
        toxic_text.encode()[span.start : span.stop]
        for span in by_text[toxic_text].offending
    ]
    assert toxic_sentences == [b"Ka ZORFLING mi?", b"Tu blexard"]
    p_first_clean, p_second_clean = (
        1 - span.score for span in by_text[toxic_text].offending
    )
    assert by_text[toxic_text].score == pytest.approx(
        1 - p_first_clean * p_second_clean, abs=1e-4
    )
    assert (
        by_text[long_text].score < 0.2 and by_text[f"{long_text} grumbak"].score > 0.9
    )
    assert by_text[None].score == by_text[""].score == 0


def fit_with_long_toxic_texts(spark, suffixes: list[str]):
    """Fit a toxicity model on short texts plus one toxic text of 5,000 distinct words per suffix."""
    rng = Random(4)
    # The long text and its vocabulary are synthetic.
    words = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(5000)]
    long_text = ". ".join(" ".join(words[i : i + 10]) for i in range(0, len(words), 10))
    short_toxic_texts = [
        f"{generate_text(rng, 20)}. {generate_text(rng, 3)} {insult}!"
        for insult in INSULTS * 20
    ]
    toxic_texts = short_toxic_texts + [f"{long_text}. {suffix}" for suffix in suffixes]
    texts = toxic_texts + [
        f"{generate_text(rng, 20)}. {generate_text(rng, 4)}!" for _ in range(600)
    ]
    labels_df = labels(
        spark, [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    )
    return fit_toxicity(documents(spark, texts), labels_df)


def test_detects_insults_despite_long_toxic_near_duplicates(spark):
    model = fit_with_long_toxic_texts(spark, [str(n) for n in range(200)])
    scored_df = model.score(documents(spark, [*INSULTS, generate_text(Random(5), 20)]))
    assert [
        score > 0.7 for _, score in collect_sorted_rows(scored_df, "doc_id", "score")
    ] == [True] * 3 + [False]


def test_toxicity_deduplicates_training_texts(spark):
    baseline_model = fit_with_long_toxic_texts(spark, [""])
    duplicates_model = fit_with_long_toxic_texts(spark, [""] * 300)
    assert duplicates_model.cues.tolist() == baseline_model.cues.tolist()
    assert duplicates_model.weights.tolist() == baseline_model.weights.tolist()
    assert share(duplicates_model.score(documents(spark, INSULTS)), "score > 0.7") == 1


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_toxicity_without_usable_examples(spark, texts):
    docs = with_conflicting_columns(documents(spark, texts), "label")
    model = fit_toxicity(
        docs, labels(spark, [(0, 1), (1, 1), (3, 0), (4, None), (None, 1)])
    )
    assert [row.score < 0.01 for row in model.score(docs).collect()] == [True] * len(
        texts
    )


def test_language_accuracy_on_sample_corpus(spark):
    held_out_df = held_out(spark, document_languages, "documents")
    assert (
        share(held_out_df, "lang_pred = lang") > 0.99
        and share(held_out_df, "rejected") < 0.04
    )


def test_handles_multiple_scripts_unknown_language_and_edge_cases(spark):
    rng = Random(4)
    styles = [("aa", "aa"), ("bb", "bb"), ("aa", "cc")] * 40
    rows = [
        (n, generate_text(rng, 80, SYLLABLES[style]), lang)
        for n, (lang, style) in enumerate(styles)
    ]
    rows += [
        rows[0],
        (None, "ka lo", "aa"),
        (500, "ka", None),
        (501, None, "zz"),
        (502, "1", "zz"),
    ]
    model = fit_languages(with_conflicting_columns(documents(spark, rows), "features"))

    expected = {
        generate_text(rng, 6, SYLLABLES["bb"]).upper(): ("bb", False),
        generate_text(rng, 400_000, SYLLABLES["bb"]): ("bb", False),
        generate_text(rng, 30, SYLLABLES["aa"]): ("aa", False),
        generate_text(rng, 30, SYLLABLES["cc"]): ("aa", False),
        **dict.fromkeys([None, "", "12 … 😀"], ("und", True)),
    }
    greek_text = generate_text(rng, 30, "αλ φα βη τα")
    docs = with_conflicting_columns(
        documents(spark, [*expected, greek_text]), "score", "rejected"
    )
    predictions = {
        row.text: (row.lang_pred, row.rejected) for row in model.predict(docs).collect()
    }
    assert predictions.pop(greek_text) in [("aa", True), ("bb", True)]
    assert predictions == expected and set(model.languages) == {"aa", "bb"}


def test_language_is_undetermined_without_training_data(spark):
    model = fit_languages(documents(spark, []))
    assert collect_sorted_rows(
        model.predict(documents(spark, ["ka"])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert model.predict(documents(spark, [])).isEmpty()
