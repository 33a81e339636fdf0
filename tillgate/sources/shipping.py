"""Distribute this package to the executors for the few steps that run Python on them."""

from functools import cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

import tillgate
from tillgate.sources import files
from tillgate.sources.scratch import new_scratch_path


@cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package and add it with ``addPyFile``, so executors do not need it installed."""
    package_dir = Path(tillgate.__file__).parent
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    files.write_bytes(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
