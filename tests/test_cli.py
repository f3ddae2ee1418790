"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from pairloom import cli
from pairloom.catalog import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_job_without_data_argument_prints_help(capsys):
    cli.main(["filter_max_length"])
    assert "Parameters: max_chars." in capsys.readouterr().out


def test_parameters_are_passed_to_job(tiny_dir, tmp_path, out_dir):
    path_args = [
        "--data",
        tiny_dir,
        "--out",
        out_dir,
        "--save",
        str(tmp_path / "result"),
    ]
    job_args = [
        "--set",
        "length=8",
        "--make",
        "vocabulary=pairloom.models.vocabulary:default_vocabulary",
    ]
    cli.main(["build_training_set", *path_args, *job_args])
    for output_path in (tmp_path / "result", f"{out_dir}/training_set"):
        assert {len(ids) for ids in pq.read_table(output_path)["input_ids"]} == {8}


@pytest.mark.parametrize(
    "arguments",
    [
        ["nothing"],
        ["corpus_bleu", "--data", "x", "--set", "top=1"],
        ["list", "--set", "a"],
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "usage:" in capsys.readouterr().err
