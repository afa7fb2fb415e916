"""Tests for the command-line interface."""

import pytest

from martwright.cli import main
from martwright.plans.job import discover_jobs


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_describe_shows_options_and_columns(capsys):
    main(["describe", "date_dimension"])
    description = capsys.readouterr().out
    assert (
        "Options: fiscal_start=4" in description
        and "Columns: date_key int" in description
    )


def test_run_passes_options_and_writes_output(spark, small_sources, tmp_path):
    output_path = str(tmp_path / "calendar")
    main(
        [
            "run",
            "date_dimension",
            small_sources,
            "--option",
            "fiscal_start=1",
            "--output",
            output_path,
        ]
    )
    calendar_df = spark.read.parquet(output_path)
    assert (
        calendar_df.where("fiscal_year = calendar_year").count()
        == calendar_df.count()
        > 0
    )


@pytest.mark.parametrize(
    "arguments",
    [["describe", "nothing"], ["run", "date_dimension", ".", "--option", "colour=1"]],
)
def test_fails_fast_on_unknown_job_or_option(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
