"""Queries that apply the operators to the full tables in a data directory.

The directory contains the Parquet tables ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``)
and ``embeddings`` (``vec_id``, ``embedding``). Queries that train a model hold out one fold of the
documents and mark it as ``held_out``, so that the results can be evaluated on unseen rows.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    size,
)

from tillgate.llm.contamination import mark_contaminated
from tillgate.llm.language_model import score_language_model
from tillgate.llm.languages import fit_languages
from tillgate.llm.mixing import mix_sources, tempered_weights
from tillgate.llm.quality import fit_quality
from tillgate.llm.repeats import remove_repeats
from tillgate.llm.sampling import assign_fold
from tillgate.llm.search import top_k_search
from tillgate.llm.similarity import jaccard_groups
from tillgate.llm.token_counts import with_token_counts
from tillgate.llm.toxicity import fit_toxicity
from tillgate.sources.tables import Folder

# DuckDB equivalent of ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id,
        list_inner_product(asked.vector, found.vector)::BIGINT AS score
    FROM vectors AS asked JOIN vectors AS found ON asked.vec_id <> found.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: Folder, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: Folder, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def repeated_passages(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return per-document substring deduplication statistics and a hash of the remaining text.

    Spans of at least 50 bytes that duplicate an earlier document are removed.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = remove_repeats(documents, min_bytes=50, whole_characters=False)
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        (octet_length("text") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def source_mix(
    spark: SparkSession, data_dir: Folder, temperature: float = 2.0
) -> DataFrame:
    """Return a training order for all documents, upsampling small sources to their weights."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, tempered_weights(documents, temperature))


def document_quality(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's probability of good quality and whether to keep it."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(
        documents, read_labels(spark, data_dir, "quality").filter(~_is_held_out())
    )
    return model.score(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "content_score",
        "page_score",
        "score",
        "keep",
    )


def language_model_scores(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    held_out = _is_held_out(folds=10, remainder=0)
    documents = read_table(spark, data_dir, "documents")
    input_df = documents.select("doc_id", held_out.alias("held_out"), "text")
    return score_language_model(input_df, learn_from=~col("held_out")).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Flag documents that overlap benchmark items, with the match count and first matching item."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mark_contaminated(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: Folder,
    model_path: Folder | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``limit`` tokens.

    The model defaults to ``piece_bpe_32k.model`` in the directory set by ``TOKENIZER_DIR``.
    """
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    input_df = documents.withColumn("n_bytes", coalesce(octet_length("text"), lit(0)))
    return with_token_counts(input_df, model_path).select(
        "doc_id",
        col("n_bytes").cast("long"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def document_toxicity(
    spark: SparkSession, data_dir: Folder, threshold: float = 0.7
) -> DataFrame:
    """Return each document's toxicity probability, predicted label and toxic sentence count."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        documents, read_labels(spark, data_dir, "toxic").filter(~_is_held_out())
    )
    return model.score(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        size("offending").alias("n_offending_sentences"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.75 over five-word shingles."""
    return jaccard_groups(read_table(spark, data_dir, "documents")).drop("is_first")


def nearest_vectors(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return the top 10 neighbours by inner product for each vector with an id divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10, scale=1024
    )


def document_languages(spark: SparkSession, data_dir: Folder) -> DataFrame:
    """Return each document's predicted language, cosine similarity and low-confidence flag."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents, learn_from=~_is_held_out())
    return model.predict(documents.select("doc_id", "text")).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def _is_held_out(folds: int = 3, remainder: int = 1) -> Column:
    return assign_fold(folds).eqNullSafe(remainder)
