"""Tests for the CLI, run on the shared test SparkSession."""

import pytest

from halfstar.cli import discover_jobs, main
from halfstar.sources import versions
from tests.made_up import make_edge_case_tables, write_rows


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_run_shows_and_publishes_the_result(spark, odd_dir, tmp_path, capsys):
    main(["run", "rating_quality_audit", "--data", odd_dir, "--output", str(tmp_path)])
    assert "repeated_pair" in capsys.readouterr().out
    result = versions.get_current_version(
        spark, f"{tmp_path}/results/rating_quality_audit"
    )
    assert result.read("rating_quality_audit").rows == 10
    assert versions.latest(spark, f"{tmp_path}/failing_ratings")


@pytest.mark.usefixtures("spark")
def test_stream_processes_available_files_and_stops(odd_dir, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_rows(
        inbox / "first.parquet", "rating_feed", make_edge_case_tables()["rating_feed"]
    )
    path_args = [f"--inbox={inbox}", f"--data={odd_dir}", f"--output={tmp_path}"]
    main(["stream", "daily_ratings", *path_args])
    assert "2024-07-01" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    ["run no_such_job --data x", "--conf no_value run read_movies --data x"],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
