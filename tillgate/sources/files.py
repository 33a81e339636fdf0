"""Helpers for small files on any file system Spark is configured for: local, HDFS, object store."""

from pyspark.sql import SparkSession

# Each corresponds to about 200,000 sale lines.
_TEXT_BYTES_PER_TASK = 32 * 2**20
_PARQUET_BYTES_PER_TASK = 2 * 2**20


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_unpartitioned_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file, or a directory with data files outside any partition."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    entries = fs.listStatus(hadoop_path)
    return any(
        entry.isFile() and entry.getPath().getName()[0] not in "_." for entry in entries
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the file's text, or an empty string if the file does not exist."""
    return read_bytes(spark, path).decode() if exists(spark, path) else ""


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def list_non_empty_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of non-empty files in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries if entry.getLen()]


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or below a path and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path)
    return [entry.getPath().getName() for entry in entries if entry.isDirectory()]


def get_max_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``, or of a directory's largest file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return max((entry.getLen() for entry in fs.listStatus(hadoop_path)), default=0)


def tasks_to_hold(spark: SparkSession, path: str) -> int:
    """Estimate how many partitions the data at ``path`` needs for each one to fit in memory.

    Spark sizes tasks by compressed bytes, but rows take at least ten times that in a hash table.
    """
    bytes_per_task = (
        _PARQUET_BYTES_PER_TASK if path.endswith(".parquet") else _TEXT_BYTES_PER_TASK
    )
    return max(
        get_file_count_and_size(spark, path)[1] // bytes_per_task + 1,
        spark.sparkContext.defaultParallelism,
        2,
    )
