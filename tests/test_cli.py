"""The command-line launcher, run to completion over the file transport."""

import os

import pytest

from postwave import cli
from tests.conftest import data_root


def tables():
    return os.path.join(data_root(), "sf0.001")


def test_language_windows_runs_to_the_console(spark, tmp_path, capsys):
    cli.run(["language-windows", "--folder", tables(), "--glob", "post_messages.parquet",
             "--checkpoint", str(tmp_path / "ckpt"), "--drain"])
