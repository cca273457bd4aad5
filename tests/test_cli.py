from types import SimpleNamespace

import pytest

from riskloom import cli
from riskloom.sources.outputs import Outputs


@pytest.fixture(autouse=True)
def existing_session(spark, monkeypatch):
    monkeypatch.setattr(
        cli, "session_builder", lambda: SimpleNamespace(getOrCreate=lambda: spark)
    )


def test_writes_result_to_table_named_after_job(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "largest_debtors",
            "--input",
            awkward_dir,
            "--output",
            str(tmp_path),
            "--count",
            "3",
        ]
    )
    assert Outputs(spark, tmp_path).table("largest_debtors_result").read().count() == 3


def test_prints_result_when_no_output_folder_is_given(awkward_dir, capsys):
    cli.main(["stream_pos_features", "--input", awkward_dir, "--files-per-batch", "1"])
    assert "pos_count" in capsys.readouterr().out


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "feature_matrix" in capsys.readouterr().out
