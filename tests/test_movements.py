"""Reports over many sale lines scale their partitioning with the table size."""

from random import Random

from pyspark.sql.functions import spark_partition_id

from tests.rows import club, line, product, refund_line, write_tables
from tests.support import assert_matches_sql, collect_sorted_rows
from tillgate.plans.reports.revenue import read_movements
from tillgate.plans.takings.summaries import revenue_rollup
from tillgate.sources.tables import Tables
from tillgate.statements import load_sql

TIMES = ["2025-05-31 23:59:00", "2025-06-01 00:01:00"]


def test_multi_megabyte_table_is_deduplicated_across_multiple_partitions(
    spark, tmp_path
):
    session, rng = spark.newSession(), Random(1)
    # Make AQE coalesce shuffle partitions as aggressively as it would for a large table.
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    lines = [line(rng.randbytes(1000).hex(), TIMES[0], "p", 1) for _ in range(8000)]
    data_dir = write_tables(tmp_path, bill_lines=lines + lines[:100])

    movements_df = read_movements(Tables(session, data_dir))
    rows_per_partition = [
        count
        for _, count in collect_sorted_rows(
            movements_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(rows_per_partition) == len(lines)
    assert max(rows_per_partition) < len(lines) / 3


def test_rollup_counts_bills_without_count_distinct(spark, tmp_path, capsys):
    rng = Random(2)
    lines = [
        line(
            f"s{rng.randrange(60)}",
            rng.choice(TIMES),
            rng.choice(["p", "q", None]),
            rng.choice([10, 25, None]),
            rng.randrange(2),
            club_id=rng.choice("AX"),
            discount=rng.choice([1, None]),
        )
        for _ in range(600)
    ]
    data_dir = write_tables(
        tmp_path,
        clubs=[club("A")],
        products=[
            product("p", "Baths"),
            product("q", "Towels"),
            product("r", "Aromas"),
        ],
        bill_lines=lines,
        refunds=[
            refund_line(f"r{product_id}", TIMES[1], product_id, 5)
            for product_id in "pr"
        ],
    )
    rollup_df = revenue_rollup(spark, data_dir)
    assert assert_matches_sql(rollup_df, data_dir, load_sql("revenue_rollup")) == 23
    rollup_df.explain()
    assert "count(distinct" not in capsys.readouterr().out
