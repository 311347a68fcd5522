"""Tests for the CLI, run in-process with the shared test Spark session."""

import shutil

import pytest

from rollbook.cli import main
from rollbook.plans.catalog import REPORTS
from tests.support import rows, sql_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_list_prints_all_reports(capsys):
    assert run("list") == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        REPORTS
    )


def test_report_accepts_parameters_and_writes_output(spark, odd_folder, tmp_path):
    name = "admission_rate_by_year"
    params = '{"years": [2023]}'
    assert (
        run("report", name, odd_folder, "--parameters", params, "--output", tmp_path)
        == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/{name}.parquet").select("ano")) == [
        (2023,)
    ]


def test_sql_queries_cleaned_tables(odd_folder, capsys):
    assert run("sql", odd_folder, "SELECT count(*) || ' classes' FROM aulas") == 0
    assert (
        f"|{len(sql_rows('clean_classes', odd_folder))} classes"
        in capsys.readouterr().out
    )


def test_merge_prints_action_summary(odd_folder, tmp_path, capsys):
    for delivery_id, action in enumerate(["inserted", "kept"]):
        assert (
            run("merge", "aulas", odd_folder, tmp_path, "--delivery", delivery_id) == 0
        )
        assert action in capsys.readouterr().out


def test_stream_and_monitor_process_available_data_and_exit(
    odd_folder, tmp_path, capsys
):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    shutil.copy(odd_folder / "resultados_sim.parquet", input_dir)
    assert (
        run("stream", "validate", "resultados_sim", input_dir, tmp_path / "checked")
        == 0
    )
    assert "failed_columns" in capsys.readouterr().out
    assert (
        run("monitor", "daily-scores", odd_folder, input_dir, tmp_path / "daily") == 0
    )
    assert "2023-01-01" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["land", "curate", "refresh", "evaluate"])
def test_missing_input_prints_error_and_exits_nonzero(tmp_path, capsys, command):
    assert run(command, tmp_path / "nothing", tmp_path / "out") == 1
    assert "matriculas" in capsys.readouterr().err
