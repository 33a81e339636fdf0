"""Split large CSV files into records in parallel, even when quoted fields contain line breaks.

Spark reads a multiline CSV file in a single task, because a task cannot tell whether its block
starts inside a quoted field. Quote parity resolves this: a block starts inside quotes if an odd
number of quotes precede it. In the common case where every line is a complete record, the lines
are used as is, without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from tillgate.sources import files
from tillgate.sources.scratch import materialize

_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z"

# A record that spans more lines than this is assumed to be caused by an unbalanced quote.
_MAX_LINES_PER_RECORD = 10_000

# Sort in chunks of 2 ** 13 lines so that no task has to sort an entire block.
_CHUNK_BITS = 13


def split_records(
    spark: SparkSession, path: str, column_names: list[str]
) -> DataFrame | None:
    """Return the ``text`` of each record in a file or directory, without headers or line endings.

    Each file's line ending is inferred from its header. Return None if any file's first line does
    not match ``column_names``, or if malformed quoting makes quote parity unreliable.
    """
    lines_df = _read_lines(spark, path)
    text = col("text")
    header = ",".join(column_names)
    matches_header = replace(text, lit('"')).isin(header, f"{header}\r")
    first_block_line_id = when(col("block") == 0, col("line"))
    file_stats = (
        lines_df.groupBy("file")
        .agg(
            min_by(matches_header, first_block_line_id).alias("is_headed"),
            min_by(text.endswith("\r"), first_block_line_id).alias("has_cr"),
            ((count_if(matches_header) == 1) & ~bool_or(_is_badly_quoted(text))).alias(
                "is_plain"
            ),
        )
        .collect()
    )
    if not all(row.is_headed for row in file_stats):
        return None
    if all(row.is_plain for row in file_stats):
        records_df = lines_df.filter(~matches_header)
    elif (
        records_df := _join_lines(lines_df, files.tasks_to_hold(spark, path))
    ) is None:
        return None
    has_cr = col("file").isin([row.file for row in file_stats if row.has_cr])
    without_cr = regexp_replace(text, r"\r\z", "")
    return records_df.select(when(has_cr, without_cr).otherwise(text).alias("text"))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
        col("value").alias("text"),
        (quote_count % 2).alias("odd"),
    )


def _join_lines(lines_df: DataFrame, num_partitions: int) -> DataFrame | None:
    """Reassemble lines into records, excluding headers. Return None if quoting is malformed."""
    chunk_key = ["file", "block", "stretch"]
    quote_parity = col("odd")
    text = col("text")
    lines_df = lines_df.withColumn("stretch", shiftright("line", _CHUNK_BITS))
    file_window = Window.partitionBy("file").orderBy("block", "stretch")
    chunks_df = (
        lines_df.groupBy(*chunk_key)
        .agg(F.sum(quote_parity).alias("odd"))
        .select(
            *chunk_key,
            (F.sum(quote_parity).over(file_window) - quote_parity).alias("earlier"),
            (row_number().over(file_window) == 1).alias("is_first"),
        )
    )

    # Lines with an odd number of quotes alternately open and close a multiline record.
    chunk_window = Window.partitionBy(*chunk_key).orderBy("line")
    boundary_count = col("earlier") + F.sum(quote_parity).over(chunk_window)
    repartitioned_df = lines_df.repartition(num_partitions, *chunk_key)
    numbered_df = repartitioned_df.join(chunks_df, chunk_key).withColumns(
        {
            "record": when(
                (boundary_count % 2 == 1) | (quote_parity == 1),
                shiftright(boundary_count + 1, 1),
            ),
            "is_header": col("is_first") & (row_number().over(chunk_window) == 1),
        }
    )
    # Materialize this flag so that Parquet statistics can rule out malformed lines without a scan.
    is_malformed = isnull("record") & _is_badly_quoted(text)
    flagged_df = materialize(numbered_df.withColumn("is_stray", is_malformed))
    multiline_groups = flagged_df.filter(isnotnull("record")).groupBy("file", "record")
    if (
        not multiline_groups.count()
        .filter(col("count") > _MAX_LINES_PER_RECORD)
        .isEmpty()
    ):
        return None

    sorted_lines = sort_array(collect_list(struct("block", "line", "text")))["text"]
    multiline_df = multiline_groups.agg(
        array_join(sorted_lines, "\n").alias("text"),
        bool_or("is_header").alias("is_header"),
    ).select("file", "text", "is_header", _is_badly_quoted(text).alias("is_stray"))
    records_df = (
        flagged_df.filter(isnull("record"))
        .select(*multiline_df.columns)
        .unionByName(multiline_df)
    )
    return (
        records_df.filter(~col("is_header"))
        if records_df.filter("is_stray").isEmpty()
        else None
    )


def _is_badly_quoted(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(_VALID_RECORD_PATTERN)
