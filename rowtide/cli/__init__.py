"""Command-line interface with one subcommand per job; all addresses and paths are options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from rowtide.cli import batches, streams
from rowtide.cli.options import OPTIONS, Command, Inputs
from rowtide.runtime.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "rules" in args and not (args.rules or args.rule_changes):
        parser.error("name the rules with --rules, --rule-changes or both")
    if "rules" in args and args.rule_changes and not args.config_table:
        parser.error("--rule-changes needs --config-table")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(logging.INFO)
    args.run(Inputs(build_session(f"rowtide {args.command}"), args), args)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each ``Command`` in the streaming and batch modules."""
    parser = argparse.ArgumentParser(
        "rowtide", description="Route database changes on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in {**vars(streams), **vars(batches)}.items():
        if not isinstance(command, Command):
            continue
        help_text = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=command.run)
        for option in (*command.required, *command.optional):
            subparser.add_argument(
                f"--{option}", required=option in command.required, **OPTIONS[option]
            )
    return parser
