"""Test the CLI and scratch directory handling."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.rows import day
from tillgate.catalog import discover_jobs
from tillgate.cli import build_parser, main
from tillgate.sources import files
from tillgate.sources.scratch import Workspace, new_scratch_path
from tillgate.streaming.runner import TriggerConfig


def test_every_job_has_docstring():
    assert all(job.__doc__ for job in discover_jobs().values())


def test_cli_options_match_job_parameters():
    parse = build_parser().parse_args
    options = parse(
        ["visits_extract", "a", "b", "--club", "A", "--since", "2025-06-01"]
    )
    assert (options.data_dir, options.club, options.since) == (
        ["a", "b"],
        "A",
        day("2025-06-01"),
    )
    assert options.run_date == date.today()
    assert parse(["top_products_monthly", "a", "--places", "3"]).places == 3
    assert parse(
        ["stream_feed_health", "a", "--pace", '{"interval": "1 minute"}']
    ).pace == TriggerConfig(interval="1 minute")


def test_writes_result_to_output_path(spark, messy, tmp_path, monkeypatch):
    monkeypatch.setattr("tillgate.cli.build_session", lambda: spark)
    main(
        [
            "resume_points",
            str(messy),
            "--run-date",
            "2025-09-13",
            "--output",
            f"{tmp_path}/out.csv",
        ]
    )
    csv_text = "".join(file.read_text() for file in tmp_path.glob("out.csv/*.csv"))
    assert "new,visits,,2025-09-11,2\n" in csv_text


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "step").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_local_mode_uses_temp_dir_without_changing_config():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    first, second = (
        new_scratch_path(session, "step").rpartition("/") for _ in range(2)
    )
    assert first[0] == second[0] and "/tillgate-" in first[0] and first[2] != second[2]


def test_workspace_cleans_up_only_its_own_tables(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with Workspace(spark) as workspace:
        scratch_df = workspace.table_of_parts([spark.range(2), spark.range(2, 3)])
        other_workspace_df = Workspace(spark).table(scratch_df.groupBy().count())
        scratch_files = scratch_df.inputFiles()
    assert not any(files.exists(spark, path) for path in scratch_files)
    assert other_workspace_df.first()[0] == 3 and spark.conf.get(cleanup_key) == "false"
