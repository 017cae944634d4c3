from pathlib import Path

import pytest

from spendloom.cli import build_parser, find_jobs
from spendloom.functions.dates import DayRange
from spendloom.ingest.vendors import FACEBOOK, PINSIGHT
from tests.rows import day


def test_parses_options_into_job_arguments():
    command = "backfill_range --data d --days 2024-02-06..2024-02-07 --vendors pinsight facebook"
    command += " --reload"
    options = build_parser().parse_args(command.split())
    assert (options.days, options.vendors) == (
        DayRange(day(-1), day(0)),
        [PINSIGHT, FACEBOOK],
    )
    assert options.reload and "output" not in options


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert (
        all(name in help_text for name in find_jobs())
        and "read_funnel" not in help_text
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []
