"""Tests for the command-line interface."""

import pytest

from tests.support.results import collect_sorted_tuples
from tillworks import cli
from tillworks.jobs import all_jobs
from tillworks.sources.formats import read_csv_text


def test_help_lists_all_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in all_jobs())
    assert "Rank the months" in help_text


def test_parses_options_as_job_parameter_types_and_saves_result(
    spark, tiny_data, output_dir
):
    options = [
        "--as-of",
        "2030-01-31",
        "--days-back",
        "30",
        "--save-to",
        output_dir,
        "--save-as",
        "csv",
    ]
    cli.main(["store_histories", tiny_data, *options])
    assert collect_sorted_tuples(
        read_csv_text(spark, output_dir).select("history_from").distinct()
    ) == [("2030-01-01",)]


def test_accepts_json_documents_and_prints_result(spark, empty_data, capsys):
    cli.main(
        [
            "add_products",
            empty_data,
            "--new-docs",
            '{"product_name": "Uno"}',
            '{"product_name": "Dos"}',
        ]
    )
    stdout = capsys.readouterr().out
    assert "Uno" in stdout and "Dos" in stdout
