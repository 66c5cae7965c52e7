"""End-to-end tests for the CLI commands."""

import pytest

from tests.builders import make_bar, make_response_body, responses, values
from tickloom.cli import main
from tickloom.jobs.rebuild import read_archive
from tickloom.queries import catalog


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that turns each keyword argument into an option pointing to a ``tmp_path`` subdirectory."""

    def run_command(command: str, **path_options: str) -> None:
        main(
            [
                *command.split(),
                *(
                    f"--{option}={tmp_path / subdir}"
                    for option, subdir in path_options.items()
                ),
            ],
            spark,
        )

    return run_command


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(catalog())


def test_candles_command_builds_history_from_raw_responses(
    spark, run, tmp_path, capsys
):
    responses(
        spark,
        ("A", make_response_body({"09:30": make_bar(12.5), "09:31": make_bar(13)})),
    ).write.parquet(f"{tmp_path}/landed")
    run("candles", responses="landed", table="history")
    run("read candles", table="history")
    assert "12.5000" in capsys.readouterr().out
