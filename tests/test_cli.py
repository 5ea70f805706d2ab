"""Test the command-line interface."""

import pytest

from riskframe import cli


def test_prints_or_saves_result(spark, awkward, tmp_path, capsys):
    cli.main(["query_tables", awkward, "--sql", "SELECT count(*) AS n FROM transfers"])
    assert "|500|" in capsys.readouterr().out
    cli.main(["top_velocity", awkward, "--k", "3", "--save", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 3


def test_accepts_cutoff_and_files_per_batch_options(spark, awkward, tmp_path):
    cli.main(
        [
            "user_profile_snapshot",
            awkward,
            "--output-dir",
            str(tmp_path),
            "--cutoff",
            "2026-03-02",
        ]
    )
    cli.main(
        [
            "stream_load_logins",
            awkward,
            "--output-dir",
            str(tmp_path),
            "--files-per-batch",
            "1",
        ]
    )
    assert (tmp_path / "user_profiles.parquet/cutoff=2026-03-02").exists()
    assert (tmp_path / "streamed_logins.parquet").exists()


def test_invalid_data_exits_with_error_message(spark, empty, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["fit_word_model", empty])
    assert exc_info.value.code == 1
    assert "both classes" in capsys.readouterr().err


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_all_jobs())
