"""Tests for CSV round trips, parallel reads and malformed record handling."""

import csv
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.rows import at
from tests.support import sort_rows, collect_sorted_rows
from tillgate.plans.sales.migration import sales_store_migration
from tillgate.schemas import SALES_TABLES, TABLES, Table
from tillgate.sources.csv_files import read_csv, read_csv_permissive, write_csv
from tillgate.sources.csv_records import split_records
from tillgate.sources.tables import Tables

PAYERS = Table({"phone": "string", "amount": "decimal(18,2)"})


def test_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "007",
        'a "b", c',
        '""',
        "\\",
        "a\r\nb",
        "\r",
        "\n\n",
        "null",
        "#",
        "\xa0ё",
    ]
    rows = [
        (text, at("2025-03-09 02:30:00.000001"), Decimal("9999999999999999.99"), text)
        for text in texts
    ]
    df = spark.createDataFrame(
        [*rows, (None,) * 4],
        "first string, time timestamp_ntz, amount decimal(18,2), last string",
    )
    write_csv(df, path := str(tmp_path / "out"))
    assert collect_sorted_rows(
        read_csv(spark, path, Table(dict(df.dtypes)))
    ) == collect_sorted_rows(df)


@pytest.fixture
def small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_is_read_in_multiple_partitions(small_blocks, tmp_path, line_end):
    rng = Random(1)
    texts = [
        "".join(rng.choices('ab ё,"\r\n\n', k=rng.randint(1, 30))) for _ in range(400)
    ]
    texts[200] = 'a "line"\n' * 300
    with open(tmp_path / "t.csv", "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC)
        writer.writerows([("amount", "phone"), *enumerate([*texts, ""])])
        file.write(f"{line_end}401,{line_end}402, plain ")
    df = read_csv(small_blocks, str(tmp_path / "t.csv"), PAYERS)
    assert collect_sorted_rows(df, "amount", "phone") == list(
        enumerate([*texts, "", None, " plain "])
    )
    assert df.select(spark_partition_id()).distinct().count() > 1


def test_large_file_with_unescaped_quote_or_malformed_record_keeps_all_rows(
    small_blocks, tmp_path
):
    # Synthetic files, deliberately malformed.
    (tmp_path / "stray.csv").write_text("phone,amount\n" + 'a"b,1\nc,2\n' * 200)
    (tmp_path / "short.csv").write_text("phone,amount\n" + "a,1\n" * 400 + "b\n")
    unescaped_quote_df = read_csv(small_blocks, str(tmp_path / "stray.csv"), PAYERS)
    assert (
        collect_sorted_rows(unescaped_quote_df) == [('a"b', 1)] * 200 + [("c", 2)] * 200
    )
    missing_field_df = read_csv_permissive(
        small_blocks, str(tmp_path / "short.csv"), PAYERS
    )
    assert collect_sorted_rows(missing_field_df, "unreadable") == [(None,)] * 400 + [
        ("b",)
    ]


def test_large_files_of_single_line_records_need_no_shuffle(
    small_blocks, tmp_path, capsys
):
    payers = [(f'"{n}", ё', n) for n in range(300)]
    for name, line_end, file_payers in [
        ("a", "\r\n", payers[:250]),
        ("b", "\n", payers[250:]),
    ]:
        with open(
            tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            writer = csv.writer(
                file, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC
            )
            writer.writerows(
                [("amount", "phone"), *(payer[::-1] for payer in file_payers)]
            )
            file.write(f'{line_end}300,{line_end}301,""')
    df = read_csv(small_blocks, str(tmp_path), PAYERS)
    assert collect_sorted_rows(df) == sort_rows(
        [*payers, *[(None, 300), ("", 301)] * 2]
    )
    assert df.select(spark_partition_id()).distinct().count() > 2

    df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("FileScan") == plan.count("FileScan text") == 1
        and "Exchange" not in plan
    )


def test_only_first_line_of_large_file_is_treated_as_header(small_blocks, tmp_path):
    # Synthetic files, deliberately malformed.
    (tmp_path / "a.csv").write_text(("phone,amount\n" + "a,1\n" * 200) * 2)
    repeated_header_df = read_csv_permissive(small_blocks, str(tmp_path), PAYERS)
    assert collect_sorted_rows(repeated_header_df, "unreadable") == [(None,)] * 400 + [
        ("phone,amount",)
    ]

    (tmp_path / "a.csv").write_text("phone,amount\n" + "a,1\n" * 400)
    (tmp_path / "b.csv").write_text("b,2\nphone,amount\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(small_blocks, str(tmp_path), PAYERS, PAYERS.columns).collect()


@pytest.mark.parametrize("stray", ['a"b"c,1', '"a\nb"c,1'])
def test_detects_unescaped_quote_among_multiline_records(spark, tmp_path, stray):
    # Synthetic file, deliberately malformed.
    (tmp_path / "t.csv").write_text(f'phone,amount\n"a\nb",1\n{stray}\n')
    assert split_records(spark, str(tmp_path), PAYERS.columns) is None


def test_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        b"\xef\xbb\xbfamount,other,phone\r\n1.5,x,0012\r\n"
    )
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), PAYERS)) == [
        ("0012", Decimal("1.5"))
    ]


def test_mixed_line_endings_do_not_corrupt_last_field(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(b'amount,phone\n1,a\n2,b \r\n3,"c\r\n,"\r\n4,\r\n')
    df = read_csv_permissive(spark, str(tmp_path), PAYERS, mixed_line_ends=True)
    assert collect_sorted_rows(df, "amount", "phone") == [
        (1, "a"),
        (2, "b "),
        (3, "c\r\n,"),
        (4, None),
    ]


# Each case uses synthetic, deliberately invalid input.
@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (["phone\n1\n"], "lacks the columns amount"),
        (["phone,amount\n1,many\n"], "amount is no decimal"),
        (["phone,amount\n1,2\n", "amount,phone\n1,2\n"], "FAILED_READ_FILE"),
    ],
)
def test_schema_mismatch_fails_job(spark, tmp_path, files, complaint):
    for index, text in enumerate(files):
        (tmp_path / f"{index}.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path), PAYERS).collect()


def test_large_multiline_file_is_not_shuffled_to_single_partition(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # Most records span three lines, so some cross block and chunk boundaries.
    payers = [(f'{n}\n"and"\nmore' if n % 5 else f"{n}", n) for n in range(40_000)]
    with (tmp_path / "payers.csv").open("w", newline="") as file:
        csv.writer(file).writerows([PAYERS.columns, *payers])

    df = read_csv_permissive(session, f"{tmp_path}/payers.csv", PAYERS)
    assert collect_sorted_rows(df) == sorted((*payer, None) for payer in payers)
    partition_counts = collect_sorted_rows(
        df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_counts)[0] < len(payers)
    single_line_counts_df = (
        df.filter(col("amount") % 5 == 0).groupBy(spark_partition_id()).count()
    )
    assert max(collect_sorted_rows(single_line_counts_df, "count"))[0] < 8000 * 0.8


def test_migration_quarantines_malformed_records_and_is_idempotent(spark, tmp_path):
    for name in SALES_TABLES:
        (tmp_path / f"{name}.csv").write_text(",".join(TABLES[name].columns) + "\n")
    # Synthetic payments, two deliberately malformed. The column order differs from the schema.
    records = [
        "payment_amount,dt_payment,sale_id,club_id,payment_id,type_payment",
        "1.50,2025-06-01T00:10:00+07:00,s1,A,p1,card",
        "1.50,2025-06-01T00:10:00+07:00,s1,A,p1,card",
        "lots,2025-06-01 10:00:00,s2,A,p2,card",
        "2.00,2025-06-01 10:00:00,s3",
        '3.00,,s4,A,p4,""',
    ]
    (tmp_path / "payments.csv").write_text("\n".join(records))

    for _ in range(2):
        summary_df = sales_store_migration(spark, tmp_path, store_dir=tmp_path)
        assert collect_sorted_rows(summary_df) == [
            ("payments", "2025-06", 2, 1, Decimal("1.5")),
            ("payments", "none", 1, 1, 3),
        ]
    assert collect_sorted_rows(
        Tables(spark, tmp_path).read("payments"), "sale_id", "type_payment"
    ) == [("s1", "card"), ("s4", "")]
    assert {path.name for path in (tmp_path / "payments.parquet").glob("month=*")} == {
        "month=2025-06",
        "month=none",
    }
    quarantine_df = spark.read.parquet(f"{tmp_path}/unreadable_records.parquet")
    assert [
        text.strip() for (text,) in collect_sorted_rows(quarantine_df, "unreadable")
    ] == [records[4], records[3]]
