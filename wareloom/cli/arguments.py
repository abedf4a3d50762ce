"""Argument and subcommand definitions for the CLI."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from datetime import date, datetime

from wareloom.cli import commands
from wareloom.functions.text import NULL_TOKEN
from wareloom.plans.catalog.jobs import JOBS, JobOptions
from wareloom.plans.products.exports import BALANCED_OUTPUTS
from wareloom.registry import STREAM_JOBS, discover_queries


def setting(text: str) -> tuple[str, str]:
    """Parse a ``NAME=VALUE`` Spark setting into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


_QUERIES = dict(sorted(discover_queries().items()))
_PATHS_KWARGS = {"nargs": "+", "default": [], "metavar": "PATH"}
_FOLDER_KWARGS = {"required": True, "metavar": "FOLDER"}
_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "DATE"}

_ARGUMENTS = {
    "job": {"choices": JOBS},
    "jobs": {"nargs": "*", "metavar": "JOB", "help": "the jobs to run (default: all)"},
    "target": {"choices": ("types", "prices")},
    "stream": {"choices": STREAM_JOBS},
    "query": {"choices": _QUERIES, "metavar": "QUERY", "help": "one of those below"},
    "--products": {**_PATHS_KWARGS, "help": "product files, folders or patterns"},
    "--types": {**_PATHS_KWARGS, "help": "type files"},
    "--snapshots": {
        **_PATHS_KWARGS,
        "help": "snapshot files with a date in their name, or given as YYYY-MM-DD=PATH",
    },
    "--input": {
        **_PATHS_KWARGS,
        "required": True,
        "help": "files, folders or patterns",
    },
    "--expected": {
        **_PATHS_KWARGS,
        "required": True,
        "help": "the Parquet table to compare the input with",
    },
    "--source": {**_FOLDER_KWARGS, "help": "the folder of Parquet input tables"},
    "--landing": {
        **_FOLDER_KWARGS,
        "help": "the folder in which dated snapshot files arrive",
    },
    "--output": {
        **_FOLDER_KWARGS,
        "help": "the folder under which results are written",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on faulty input instead of only setting it aside",
    },
    "--single-file": {"action": "store_true", "help": "write each output as one file"},
    "--run-date": {**_DATE_KWARGS, "help": "the load date (default: today)"},
    "--prefix": {
        "default": JobOptions.prefix,
        "help": "the start of the names to search for (default: %(default)s)",
    },
    "--price-limit": {
        "type": int,
        "default": JobOptions.price_limit,
        "help": "the greatest low price (%(default)s)",
    },
    "--kind": {
        "choices": commands.LINE_FORMATS,
        "default": "product",
        "help": "the format of the lines",
    },
    "--header": {"help": "the header text, if it is not the usual one"},
    "--fields": {
        "metavar": "DDL",
        "help": "fields such as 'id bigint, name string', in place of the format's",
    },
    "--suffix": {
        "default": ".csv",
        "help": "the end of the file names (default: %(default)s)",
    },
    "--null-token": {
        "default": NULL_TOKEN,
        "help": "the text for a missing value (default: %(default)s)",
    },
    "--parts": {
        "type": int,
        "default": BALANCED_OUTPUTS,
        "help": "the number of outputs (default: %(default)s)",
    },
    "--reload": {**_DATE_KWARGS, "nargs": "+", "help": "dates to load again"},
    "--date": {
        **_DATE_KWARGS,
        "required": True,
        "help": "the last snapshot date to merge",
    },
    "--cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "ignore rows delivered from then on",
    },
    "--schema-file": {
        "required": True,
        "metavar": "PATH",
        "help": "the target schema, as Avro or Spark JSON",
    },
    "--replace": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("PATTERN", "TEXT"),
        "help": "a repair by regular expression, in place of the usual repairs",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running with a batch every, say, '1 minute'",
    },
    "--conf": {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting",
    },
}

_JOB_INPUT_FLAGS = ("--products", "--types", "--snapshots")
_JOB_OPTION_FLAGS = (
    "--strict",
    "--single-file",
    "--run-date",
    "--prefix",
    "--price-limit",
)
_LINE_FORMAT_FLAGS = ("--kind", "--header", "--fields")

_COMMANDS = {
    "job": (commands.job, "job", *_JOB_INPUT_FLAGS, *_JOB_OPTION_FLAGS),
    "run": (commands.run, "jobs", *_JOB_INPUT_FLAGS, *_JOB_OPTION_FLAGS),
    "nightly": (
        commands.nightly,
        "--snapshots",
        "--types",
        "--strict",
        "--price-limit",
    ),
    "join-lines": (commands.join_lines, "--products", "--types", "--strict"),
    "load": (commands.load, "--input", *_LINE_FORMAT_FLAGS, "--strict"),
    "load-files": (commands.load_files, "--input"),
    "bad-lines": (commands.bad_lines, "--input", *_LINE_FORMAT_FLAGS),
    "replay": (commands.replay, "--snapshots", "--replace"),
    "archive": (commands.archive, "--input", "--reload"),
    "upsert": (commands.upsert, "--source"),
    "as-of": (commands.as_of, "--source", "--date", "--cutoff"),
    "diff": (commands.diff, "--input", "--expected"),
    "export": (
        commands.export,
        "--input",
        "--header",
        "--suffix",
        "--null-token",
        "--single-file",
    ),
    "split-by-type": (commands.split_by_type, "--source"),
    "split-evenly": (commands.split_evenly, "--source", "--parts"),
    "conform": (commands.conform, "--input", "--schema-file"),
    "feed": (commands.feed, "--input", "--schema-file"),
    "prices": (commands.prices, "--source"),
    "votes": (commands.votes, "--source"),
    "suggest": (commands.suggest, "target", "--source"),
    "watch": (commands.watch, "--landing", "--types", "--every"),
    "stream": (commands.stream, "stream", "--source", "--every"),
    "query": (commands.query, "query", "--source"),
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Parsed arguments expose the selected subcommand's function as ``handler``."""
    parser = ArgumentParser(
        prog="wareloom", description="Product catalogue ETL on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        for argument in (*arguments, "--output", "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(handler=handler)
    subparsers.choices["query"].epilog = "\n".join(
        f"{name:26}{query.__doc__}" for name, query in _QUERIES.items()
    )
    return parser
