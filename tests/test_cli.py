"""End-to-end CLI tests for a fresh installation, from input folders to delivered files."""

import json

import pytest

from reeltrace.cli import JOBS, main
from reeltrace.schemas import FETCH_RESPONSES
from tests.model import md5
from tests.snapshots import clip, response, write_table


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job, "--help"])
    assert "--state" in capsys.readouterr().out
