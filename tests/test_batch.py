"""Tests for the batch pipeline, its reports and the CLI."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from meterflow import cli
from meterflow.forecasting import supervised
from meterflow.plans import cleaning_sql
from meterflow.sources.schemas import DATASETS
from tests.support import add_file, list_data_files, run_sql, stop, to_pandas


@pytest.fixture(scope="module")
def cleaned_dir(odd_dir, tmp_path_factory) -> str:
    """Return an input directory whose hourly tables are the edge-case feeds cleaned by the reference SQL."""
    input_dir = tmp_path_factory.mktemp("cleaned")
    add_file(input_dir, "fault_scenarios", run_sql(odd_dir, "FROM fault_scenarios"))
    for dataset in DATASETS:
        add_file(
            input_dir,
            dataset.hourly_table,
            run_sql(odd_dir, cleaning_sql.cleaned(dataset.name)),
        )
    return str(input_dir)


def test_stage_fails_when_inputs_are_missing(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="run the stage that writes it"):
        cli.main(
            [
                "batch",
                "--data",
                odd_dir,
                "--out",
                str(tmp_path),
                "--stages",
                "anomalies",
            ]
        )


def test_cli_runs_single_job_with_settings(spark, odd_dir, tmp_path):
    settings = [
        "--set",
        "period=2025-02-01..2025-02-01",
        "--set",
        "day_types=Weekend,Weekday",
    ]
    cli.main(
        [
            "run",
            "consumption_selection_kpis",
            "--data",
            odd_dir,
            "--csv",
            str(tmp_path),
            *settings,
        ]
    )
    result = pd.concat(pd.read_csv(path) for path in list_data_files(tmp_path))
    assert set(result.day_type) == {"Weekend"} and result.hours.max() == 24


def test_cli_lists_jobs_and_reports_unknown_setting(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.JOBS)
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "power_curve_sample", "--data", "anywhere", "--set", "colour=red"]
        )
    assert "it has: size, seed" in capsys.readouterr().err
