"""Tests for the command-line interface."""

import pytest

from tillcast.cli import DEFAULT_SPARK_CONF, main
from tillcast.jobs import discover_jobs
from tillcast.sources.outputs import latest
from tillcast.sources.tables import read_table


@pytest.fixture(autouse=True)
def restore_settings(spark):
    yield
    for name in DEFAULT_SPARK_CONF:
        spark.conf.unset(name)


def test_job_writes_its_own_output(spark, tiny_data, tmp_path, capsys):
    main(
        [
            "split_years",
            tiny_data,
            "--output-dir",
            str(tmp_path),
            "--test-years",
            "[2023, 2024]",
            "--show",
            "1",
        ]
    )
    assert latest(spark, str(tmp_path)).facts["sides"]["test"]["years"] == [2023, 2024]
    assert "site_no" in capsys.readouterr().out


def test_result_is_written_under_job_name_by_default(spark, tiny_data, tmp_path):
    main(
        [
            "lag_features",
            tiny_data,
            "--output-dir",
            str(tmp_path),
            "--lags",
            "[5]",
            "--show",
            "0",
        ]
    )
    assert (
        read_table(spark, latest(spark, str(tmp_path)).folder, "lag_features").columns[
            -1
        ]
        == "lag_5"
    )


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["series_spans", str(tmp_path)])
    assert (
        exc_info.value.code == 1
        and "Cannot find the table till_lines" in capsys.readouterr().err
    )


def test_help_prints_usage_for_every_job(capsys):
    for arguments in ([], *([name] for name in discover_jobs())):
        with pytest.raises(SystemExit) as exc_info:
            main([*arguments, "--help"])
        assert exc_info.value.code == 0 and "usage: tillcast" in capsys.readouterr().out
