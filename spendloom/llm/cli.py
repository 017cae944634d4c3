"""Command-line interface: `python -m spendloom.llm QUERY --data DIR [--save PATH]`."""

import argparse
import inspect
from collections.abc import Sequence

from spendloom.llm import queries
from spendloom.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

_OPTIONS = {
    "tokenizer": "a byte-level BPE vocabulary, or else the default one in $TOKENIZER_DIR",
    "output": "an empty folder for the archives, or else a new one",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, then save its result as Parquet or show its first rows."""
    parser = argparse.ArgumentParser("spendloom.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(query=query)
        command.add_argument(
            "--data", required=True, metavar="DIR", help="holds the input tables"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        for option in _OPTIONS.keys() & inspect.signature(query).parameters:
            command.add_argument(f"--{option}", metavar="PATH", help=_OPTIONS[option])

    options = vars(parser.parse_args(argv))
    query, data_dir, save_path = [
        options.pop(name) for name in ("query", "data", "save")
    ]
    result = query(build_session(), data_dir, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
