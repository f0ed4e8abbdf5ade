"""Tests for configuration files and the CLI."""

import signal
import subprocess
import sys
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelgate import cli
from reelgate.settings import load_configuration
from tests.support.tables import land_records, make_key_history

ROOT = Path(__file__).parent.parent


def write_config_file(config_dir: Path, text: str) -> str:
    (config_dir / "settings.toml").write_text(text)
    return str(config_dir / "settings.toml")


def test_default_threshold_commit_interval_and_wait_limit():
    settings = load_configuration(None).settings
    assert (settings.threshold, settings.commit_interval, settings.wait_limit) == (
        50,
        timedelta(seconds=1),
        None,
    )


@pytest.mark.parametrize("source", ["folders", "kafka"])
def test_example_configs_load(source):
    assert (
        load_configuration(ROOT / "examples" / f"{source}.toml").settings.source
        == source
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("treshold = 3", "unknown settings: treshold"),
        ("source = 'folders'", "needs an output folder"),
        ("source = 'socket'", "source must be"),
        ("wait_limit = 72", "wait_limit must be a span"),
        ("[inputs]\nmovies = 'x'", "unknown input tables: movies"),
        ("[arguments]\ncut = 1", "unexpected keyword argument 'cut'"),
    ],
)
def test_rejects_invalid_settings_before_spark_starts(
    tmp_path, capsys, text, complaint
):
    with pytest.raises(SystemExit):
        cli.main(["rated_movies_batch", "--config", write_config_file(tmp_path, text)])
    assert complaint in capsys.readouterr().err


def test_report_reads_arguments_from_config_and_saves_output(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    data_dir = land_records(tmp_path, make_key_history("k", ["Ma", "R8"]))
    config_path = write_config_file(tmp_path, "[arguments]\nlowest = 7\nhighest = 8")
    cli.main(
        [
            "threshold_sweep",
            "--data-dir",
            data_dir,
            "--config",
            config_path,
            "--output",
            data_dir,
            "--save",
        ]
    )
    saved = pq.read_table(tmp_path / "threshold_sweep").to_pydict()
    assert dict(zip(saved["threshold"], saved["published"], strict=True)) == {
        7: 1,
        8: 0,
    }
