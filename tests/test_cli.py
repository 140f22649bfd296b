"""Tests for the command-line interface."""

import inspect
from pathlib import Path

import pytest

from breachlake.cli import JOBS, main
from tests import support


def test_jobs_have_docstrings_and_acceptance_runs_require_only_spark_and_data_dir():
    assert support.JOBS.keys() == JOBS.keys()
    for name, job in JOBS.items():
        parameters = inspect.signature(support.JOBS[name]).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]
        assert job.__doc__


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*JOBS, "load_and_report"} <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    period_args = ["--first-month", "2026-01-01", "--last-month", "2026-03-01"]
    assert (
        main(
            [
                "critical_breaches_backfill",
                small_dir,
                *period_args,
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 3


def test_prints_result_by_default(spark, small_dir, capsys):
    assert main(["breach_card", small_dir, "--breach-code", "BR-00001"]) == 0
    assert "BR-00001" in capsys.readouterr().out


def test_user_history_report_requires_user_code(capsys):
    with pytest.raises(SystemExit):
        main(["user_history_report", "datos"])
    assert "required: --user-code" in capsys.readouterr().err


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []
