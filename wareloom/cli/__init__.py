"""Command-line interface. Every command takes its paths as arguments and prints a short report."""

import logging
import sys
from collections.abc import Sequence

from wareloom.cli.arguments import build_parser
from wareloom.session import build_session
from wareloom.sources.delimited import BadInputError
from wareloom.workspace import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if strict mode rejected the input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wareloom").setLevel(logging.INFO)
    spark = build_session(f"wareloom {args.command}", settings=dict(args.conf))
    try:
        with scratch_scope(spark):
            args.handler(spark, args).show(truncate=False)
    except BadInputError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
