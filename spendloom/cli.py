"""Command-line interface: `spendloom JOB --data DIR [options]`.

A job is any public function in `JOB_PACKAGES` that takes `(spark, data_dir)`. Its remaining
parameters become options, and its docstring becomes its help text.
"""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from itertools import chain

from pyspark.sql import DataFrame

import spendloom
from spendloom.functions.dates import DayRange
from spendloom.ingest.vendors import VENDORS, Vendor
from spendloom.session import build_session
from spendloom.sources.vendor_api import LiveClient

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "analytics",
    "audits",
    "funnel",
    "ingest",
    "models",
    "plans",
    "reports",
    "sources",
    "streaming",
)


def day_range(text: str) -> DayRange:
    """Parse `FIRST..LAST` or a single date into a `DayRange`."""
    first, _, last = text.partition("..")
    return DayRange(date.fromisoformat(first), date.fromisoformat(last or first))


def network(name: str) -> Vendor:
    """Look up a vendor by network name."""
    if name not in VENDORS:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(VENDORS)}")
    return VENDORS[name]


# Date and time options. These are required because the library's fixed defaults are not suitable
# for production runs.
_DATED_OPTIONS = {
    "report_day": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "the day reported on",
    },
    "run_stamp": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "its day is loaded",
    },
    "days": {
        "type": day_range,
        "metavar": "FIRST..LAST",
        "help": "both days are included",
    },
    "training_end": {
        "type": date.fromisoformat,
        "metavar": "DAY",
        "help": "learn up to this day",
    },
    "cutoffs": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "metavar": "TIME",
        "help": "read the rows loaded up to this time",
    },
}

_OPTIONS = {
    **_DATED_OPTIONS,
    "output": {
        "metavar": "PATH",
        "help": "where the job keeps its tables, or else a new folder",
    },
    "warehouse": {
        "metavar": "PATH",
        "help": "read a load's --output instead of raw responses",
    },
    "vendors": {
        "type": network,
        "nargs": "+",
        "metavar": "NETWORK",
        "help": "networks to load",
    },
    "client": {
        "type": LiveClient.from_file,
        "metavar": "TOML",
        "help": "the vendors' endpoints",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes', say",
    },
    "edition": {"help": "the app edition"},
    "ratio_edition": {
        "metavar": "EDITION",
        "help": "divide revenue by this edition's users",
    },
    "network_pattern": {
        "metavar": "TEXT",
        "help": "do not export networks with this text",
    },
    "blocked_campaigns": {
        "nargs": "*",
        "metavar": "NAME",
        "help": "do not export these campaigns",
    },
    "table": {"help": "the database table"},
    "threshold": {
        "type": float,
        "metavar": "DOLLARS",
        "help": "the smallest move to alert on",
    },
    "min_spending_days": {
        "type": int,
        "metavar": "DAYS",
        "help": "the shortest run to list",
    },
    "refresh_before": {
        "type": datetime.fromisoformat,
        "metavar": "TIME",
        "help": "pull again what was fetched before this time in UTC",
    },
    "weeks": {"type": int, "help": "how many weeks to replay"},
    "align_cohort": {
        "action": "store_true",
        "help": "follow cohorts beyond the report's days",
    },
    "reload": {
        "action": "store_true",
        "help": "also load the days that are already finished",
    },
    "stage": {"action": "store_true", "help": "also write the days as bulk-load files"},
    "publish": {"action": "store_true", "help": "also copy the days to the database"},
    "fail_on_rejected": {"action": "store_true", "help": "fail on any rejected input"},
    "fail_on_missing": {
        "action": "store_true",
        "help": "fail on any missing account-day",
    },
}


def find_jobs() -> dict[str, Job]:
    """Discover all jobs in `JOB_PACKAGES` and return them keyed by name."""
    packages = [import_module(f"spendloom.{name}") for name in JOB_PACKAGES]
    modules = [
        pkgutil.iter_modules(pkg.__path__, f"{pkg.__name__}.") for pkg in packages
    ]
    jobs = {}
    for module in chain(*modules):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(function).parameters)[:2]
            is_reader = function.__module__ == "spendloom.sources.tables"
            if (
                leading_params == ["spark", "data_dir"]
                and not is_reader
                and not name.startswith("_")
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("spendloom", description=spendloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(job=job, save=None)
        command.add_argument(
            "--data", required=True, metavar="DIR", help="holds the input tables"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _OPTIONS:
                required = (
                    parameter.name in _DATED_OPTIONS and parameter.default is not None
                )
                flag = "--" + parameter.name.replace("_", "-")
                command.add_argument(
                    flag, required=required, **_OPTIONS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result as Parquet or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    job, data_dir, save_path = [options.pop(name) for name in ("job", "data", "save")]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(spendloom.__name__).setLevel(logging.INFO)
    result = job(build_session(), data_dir, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=False)
