"""Tests for the command-line interface. Any endpoints below are fake and never contacted."""

import pytest

from fieldbrief import cli
from fieldbrief.models.stand_ins import PAGE_MODEL
from tests.builders import plot


def parse_job_arguments(command_line: str) -> dict:
    return cli.get_job_kwargs(
        cli.build_parser().parse_args([*command_line.split(), "--source", "data"])
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameters_become_typed_options():
    assert parse_job_arguments("peer_outliers --z-limit 2.5") == {"z_limit": 2.5}
    assert parse_job_arguments("best_product_margin --metrics stand yield") == {
        "metrics": ["stand", "yield"]
    }
    assert parse_job_arguments("generate_with_fallback") == {"output": None}
    refresh_kwargs = parse_job_arguments(
        "refresh_page_summaries --output out --retry-failed"
    )
    assert refresh_kwargs == {
        "output": "out",
        "model": PAGE_MODEL,
        "retry_failed": True,
    }


def test_save_option_writes_result_as_parquet(spark, source_of, output, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    plots_path = source_of(plots=[plot(1, state="IA")]) + "/plots.parquet"
    input_args = ["--source", source_of(), "--table", "plots", plots_path]
    cli.main(
        ["export_cohort_benchmark", *input_args, "--state", "IA", "--save", output]
    )
    assert spark.read.parquet(output).first().plot_rows == 1
