"""Command-line interface. Exits with 0 on success, 1 if a table failed and 2 on invalid input."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from monthmill.cli import lender, models, tables
from monthmill.errors import SPARK_ERRORS, summarize
from monthmill.plans.report import BuildFailed


class _ErrorLogTracker(logging.Handler):
    """Track whether an error was logged, since builds report failed periods instead of raising."""

    def __init__(self) -> None:
        super().__init__(logging.ERROR)
        self.seen = False

    def emit(self, record: logging.LogRecord) -> None:
        self.seen = True


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="monthmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (models, tables, lender):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("monthmill")
    error_tracker = _ErrorLogTracker()
    logger.setLevel(logging.INFO)
    logger.addHandler(error_tracker)
    try:
        args.command(args)
    except (BuildFailed, ValueError, OSError) as error:
        print(f"monthmill: {error}", file=sys.stderr)
        return 1 if isinstance(error, BuildFailed) else 2
    except SPARK_ERRORS as error:
        print(f"monthmill: {summarize(error)}", file=sys.stderr)
        return 1
    finally:
        logger.removeHandler(error_tracker)
    return 1 if error_tracker.seen else 0
