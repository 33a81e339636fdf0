"""From a raw corpus to a training order: filter, deduplicate, decontaminate and mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. Every stage except
the last returns exactly the columns of ``documents``. All stages accept empty input. Nulls and
duplicate rows are handled as documented by the underlying ``tillgate.llm`` operators.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from tillgate.llm.contamination import mark_contaminated
from tillgate.llm.mixing import mix_sources, tempered_weights
from tillgate.llm.quality import fit_quality
from tillgate.llm.queries import read_labels, read_table
from tillgate.llm.repeats import remove_repeats
from tillgate.llm.similarity import drop_near_duplicates
from tillgate.session import build_session
from tillgate.sources.scratch import Workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no text or are rejected by the quality classifier."""
    model = fit_quality(docs, read_labels(spark, sf_dir, "quality"))
    return model.score(docs.select(COLUMNS)).filter("keep").select(COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ``doc_id`` in each group."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents that become empty."""
    deduplicated_df = remove_repeats(docs.select(COLUMNS))
    filtered_df = deduplicated_df.filter((col("text") != "") | (size("removed") == 0))
    return filtered_df.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item."""
    flagged_df = mark_contaminated(
        docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~col("contaminated")).select(COLUMNS)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign a training ``position``, weighting each source by the square root of its size.

    Every document is included: smaller sources are upsampled until the largest completes one epoch.
    """
    return mix_sources(docs.select(COLUMNS), tempered_weights(docs))


PIPELINE_STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents`` in ``sf_dir``, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    output_workspace = Workspace(spark)
    with Workspace(spark) as temp_workspace:
        for stage_number, (_, stage) in enumerate(PIPELINE_STAGES, 1):
            workspace = (
                temp_workspace
                if stage_number < len(PIPELINE_STAGES)
                else output_workspace
            )
            docs = workspace.table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the mix, as Parquet in training order"
    )
    args = parser.parse_args()
    run(build_session(), args.data_dir).orderBy("position").write.parquet(args.output)


if __name__ == "__main__":
    main()
