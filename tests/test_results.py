"""Every job with a reference SQL query returns exactly the same result as that query."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_matches_sql
from tillgate.catalog import discover_jobs
from tillgate.schemas import SALES_TABLES
from tillgate.sources.csv_files import write_csv
from tillgate.sources.scratch import new_scratch_path
from tillgate.sources.tables import Tables
from tillgate.statements import load_sql, statement_files

pytestmark = pytest.mark.side_by_side

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]


def run(spark: SparkSession, job_name: str, data_dir: Path) -> DataFrame:
    if job_name == "sales_store_migration":
        tables = Tables(spark, data_dir)
        data_dir = new_scratch_path(spark, "csv")
        for table_name in SALES_TABLES:
            write_csv(
                tables.read(table_name).drop("extra"), f"{data_dir}/{table_name}.csv"
            )
    return JOBS[job_name](spark, data_dir)


@pytest.mark.parametrize("tables", ["sf0.01", "messy", "blank"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, folders, name, tables):
    data_dir = folders[tables]
    row_count = assert_matches_sql(run(spark, name, data_dir), data_dir, load_sql(name))
    assert row_count > 0 or tables == "blank"
