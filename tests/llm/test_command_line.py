"""Test the command-line interface for the corpus jobs."""

import pytest

from joulebook.llm.__main__ import JOBS, main
from tests.support import read_table_rows


def test_job_runs_and_publishes_result(tiny_dir, workspace, capsys):
    main(["format_chats", tiny_dir, "--out", workspace.root])
    assert "formatted" in capsys.readouterr().out
    expected_conv_ids = {
        row["conv_id"] for row in read_table_rows(tiny_dir, "conversations")
    }
    assert {
        row.conv_id for row in workspace.read("results/format_chats").collect()
    } == expected_conv_ids


def test_help_lists_all_ten_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert len(set(JOBS) & set(capsys.readouterr().out.split())) == 10
