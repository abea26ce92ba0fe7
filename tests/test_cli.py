"""Tests for the command-line interface."""

import pandas as pd

from quarterwatt import cli, jobs


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and getattr(jobs, name).__doc__ for name in jobs.__all__
    )


def test_cli_runs_job_and_saves_output(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)
    cli.main(
        ["latest_n", small_dir, "--rows", "2", "--save-to", str(tmp_path / "rows")]
    )
    assert set(pd.read_parquet(tmp_path / "rows").recency) == {1, 2}
