"""Token counts equal the lengths of the tokenizer's own encodings."""

import os
from functools import partial
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample
from tillgate.llm.queries import document_token_counts, read_table
from tillgate.llm.token_counts import with_token_counts

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def model() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


def lengths(model_path: Path, texts: list[str | None]) -> list[int]:
    if model_path.suffix == ".json":
        encode = partial(
            Tokenizer.from_file(str(model_path)).encode, add_special_tokens=False
        )
    else:
        encode = SentencePieceProcessor(model_file=str(model_path)).encode
    return [len(encode(text or "")) for text in texts]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
@pytest.mark.parametrize("options", [{}, {"table_bits": 3, "sampled_documents": 5}])
def test_counts_are_exact_regardless_of_lookup_table_contents(
    spark, model, name, options
):
    rng, model = Random(1), model.with_name(name)
    fragments = [
        " ",
        " ",
        "   ",
        "▁",
        "\n",
        "\r",
        "\t",
        "<s>",
        "</s>",
        "the",
        "é",
        "😀",
        "1",
        ".",
        "\0",
    ]
    fragments += [
        " ",
        " ",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\u0301",
        "'s",
        "Σ",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        " " * 700,
        "x" * 3000,
        "x" * 3000,
        generate_text(rng, 200_000),
    ]
    df = with_conflicting_columns(
        documents(spark, [*texts, (1, "again"), (None, "")]), "n_tokens", "hash"
    )
    rows = with_token_counts(df, model, **options).collect()
    assert len(rows) == len(texts) + 2 and rows[0].hash == "mine"
    assert [row.n_tokens for row in rows] == lengths(model, [row.text for row in rows])


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, model, texts):
    counts_df = with_token_counts(documents(spark, texts), model)
    assert collect_sorted_rows(counts_df, "n_tokens") == [(0,)] * len(texts)


def test_ignores_tokenizer_truncation_and_padding(spark, model, tmp_path):
    original_path = model.with_name("byte_bpe_50k.json")
    texts = ["a", "kalominupéri " * 5]
    tokenizer = Tokenizer.from_file(str(original_path))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=2)
    tokenizer.save(str(tmp_path / "cut.json"))
    counts_df = with_token_counts(documents(spark, texts), tmp_path / "cut.json")
    assert [row.n_tokens for row in counts_df.collect()] == lengths(
        original_path, texts
    )


@pytest.mark.parametrize(
    "added", [None, AddedToken("of the"), AddedToken("<x>", rstrip=True)]
)
def test_rejects_tokenizers_that_cross_word_boundaries(spark, model, tmp_path, added):
    tokenizer = Tokenizer.from_file(str(model.with_name("byte_bpe_50k.json")))
    if added is None:
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    else:
        tokenizer.add_tokens([added])
    tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="span words"):
        with_token_counts(documents(spark, []), tmp_path / "spanning.json")


def test_counts_sample_corpus_tokens_without_shuffle(spark, model):
    data_dir = sample("sf0.01")
    doc_ids, texts = zip(
        *collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    counts_df = document_token_counts(spark, data_dir)
    assert collect_sorted_rows(counts_df) == [
        (doc_id, len(text.encode()), n_tokens, n_tokens > 4096)
        for doc_id, text, n_tokens in zip(doc_ids, texts, lengths(model, texts))
    ]
    assert "Exchange" not in counts_df._jdf.queryExecution().executedPlan().toString()
