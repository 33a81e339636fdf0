"""Lossless reading and writing of CSV files with a header row.

Quotes, commas, line breaks and leading/trailing whitespace are preserved. A null is written as an
empty field and an empty string as ``""``. Columns are matched by header name, never by position.
A file that exceeds both ``spark.sql.files.maxPartitionBytes`` and one core's share of its table is
split into records and read in parallel.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    lit,
    raise_error,
    regexp_replace,
    struct,
    to_csv,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillgate.schemas import TEXT, Table
from tillgate.sources import files
from tillgate.sources.csv_records import split_records

log = logging.getLogger(__name__)

_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is overridden. The sentinel contains a Unicode
# noncharacter, so it never occurs in the data.
_READ_OPTIONS = {
    **_DIALECT_OPTIONS,
    "multiLine": True,
    "nullValue": "\uffffnull",
    "enforceSchema": False,
}

_CORRUPT_RECORD_COLUMN = "_broken_record"


def write_csv(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write the DataFrame as a directory of CSV files."""
    string_df = Table(dict.fromkeys(df.columns, TEXT)).conform(df)
    string_df.write.mode(mode).options(**_DIALECT_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, table: Table, header: list[str] | None = None
) -> DataFrame:
    """Read a CSV file or directory, failing on any record that does not match the schema."""

    def cast_or_fail(name: str, data_type: str) -> Column:
        if data_type == TEXT:
            return col(name)
        cast_error = raise_error(
            concat(lit(f"{path}: {name} is no {data_type}: "), col(name))
        )
        return (
            when(_is_cast_failure(name, data_type), cast_error)
            .otherwise(_try_cast_column(name, data_type))
            .alias(name)
        )

    raw_df = _read_cells(
        spark, path, table, header or _read_header(spark, path), mode="FAILFAST"
    )
    return raw_df.select(
        *(cast_or_fail(name, data_type) for name, data_type in table.fields.items())
    )


def read_csv_permissive(
    spark: SparkSession, path: str, table: Table, mixed_line_ends: bool = False
) -> DataFrame:
    """Read a CSV file or directory, capturing malformed records in an ``unreadable`` column.

    Spark infers a file's line ending from its header. If records appended later use CRLF instead,
    set ``mixed_line_ends`` to strip the trailing CR from their last field.
    """
    header = _read_header(spark, path)
    raw_df = _read_cells(
        spark,
        path,
        table,
        [*header, _CORRUPT_RECORD_COLUMN],
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    if mixed_line_ends:
        last_column = col(f"`{header[-1]}`")
        raw_df = raw_df.withColumn(
            header[-1],
            when(last_column != "\r", regexp_replace(last_column, r"\r\z", "")),
        )
    cast_failures = [
        _is_cast_failure(name, data_type)
        for name, data_type in table.fields.items()
        if data_type != TEXT
    ]
    record_text = to_csv(
        struct(*(f"`{name}`" for name in header)), {**_DIALECT_OPTIONS, "header": False}
    )
    malformed_record = coalesce(
        _CORRUPT_RECORD_COLUMN,
        when(array_contains(array(*cast_failures), True), record_text),
    )
    return raw_df.select(
        *(
            _try_cast_column(name, data_type).alias(name)
            for name, data_type in table.fields.items()
        ),
        malformed_record.alias("unreadable"),
    )


def write_sheets(df: DataFrame, path: str, sheet_column: str) -> None:
    """Overwrite one CSV file per value of ``sheet_column``, leaving other partitions unchanged.

    ``df`` must have a ``row_no`` column and a ``cells`` array, which lets sheets differ in width.
    """

    def escape_cell(cell: Column) -> Column:
        cell = regexp_replace(cell, r"[\r\n\x1f]+", " ")
        escaped = concat(lit('"'), regexp_replace(cell, '"', '""'), lit('"'))
        return when(cell.rlike('[",]'), escaped).otherwise(cell)

    lines_df = (
        df.repartition(sheet_column)
        .sortWithinPartitions(sheet_column, "row_no")
        .select(sheet_column, array_join(transform("cells", escape_cell), ","))
    )
    # The lines are already CSV-encoded, so disable quoting and use a separator they never contain.
    passthrough_options = {
        **_DIALECT_OPTIONS,
        "header": False,
        "quote": "",
        "escape": "",
        "sep": "\x1f",
    }
    writer = lines_df.write.mode("overwrite").partitionBy(sheet_column)
    writer.options(partitionOverwriteMode="dynamic", **passthrough_options).csv(path)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    return spark.read.options(**_READ_OPTIONS).csv(path).columns


def _read_cells(
    spark: SparkSession, path: str, table: Table, header: list[str], **options: str
) -> DataFrame:
    """Read all columns as strings. Spark rejects any file whose header differs from ``header``."""
    missing_columns = [name for name in table.columns if name not in header]
    if missing_required := [
        name for name in missing_columns if name not in table.optional
    ]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_required)}")
    schema = StructType([StructField(name, StringType()) for name in header])
    raw_df = _read_large_files(spark, path, schema, options)
    if raw_df is None:
        raw_df = spark.read.schema(schema).options(**_READ_OPTIONS, **options).csv(path)
    return raw_df.withColumns({name: lit(None).cast(TEXT) for name in missing_columns})


def _read_large_files(
    spark: SparkSession, path: str, schema: StructType, options: dict[str, str]
) -> DataFrame | None:
    """Parse large files in parallel, with the same result as Spark's CSV reader.

    Return None if the caller should fall back to that reader.
    """
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    bytes_per_core = files.get_file_count_and_size(spark, path)[1] / max(
        spark.sparkContext.defaultParallelism, 2
    )
    if files.get_max_file_size(spark, path) <= max(max_partition_bytes, bytes_per_core):
        return None
    column_names = [name for name in schema.names if name != _CORRUPT_RECORD_COLUMN]
    if (records_df := split_records(spark, path, column_names)) is None:
        log.warning(
            "%s has stray quotes or an odd header, so one task reads each file", path
        )
        return None

    text = col("text")
    parse_options = {
        name: str(value) for name, value in {**_READ_OPTIONS, **options}.items()
    }
    parsed_record = from_csv(text, schema.toDDL(), parse_options | {"header": "false"})
    return records_df.filter(text != "").select(inline(array(parsed_record)))


def _try_cast_column(name: str, data_type: str) -> Column:
    return col(name).try_cast(data_type)


def _is_cast_failure(name: str, data_type: str) -> Column:
    return (col(name) != "") & _try_cast_column(name, data_type).isNull()
