"""The command line: `python -m wardlake --help`."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from wardlake import commands
from wardlake.catalog import QUERIES
from wardlake.plans.run_log import RunStopped
from wardlake.plans.runs import STAGES
from wardlake.session import start_session
from wardlake.sources.csv_files import ESCAPE

log = logging.getLogger(__name__)

_SHARED_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the stored tables"},
    "--exports": {"required": True, "help": "folder of landed CSV files"},
    "--format": {
        "default": "parquet",
        "help": "Spark format of tables outside the lake",
    },
    "--history": {"required": True, "help": "a type-2 patient table outside the lake"},
    "--run-id": {"help": "give a stopped run's id to finish it"},
    "--stop-after": {"choices": STAGES, "help": "stop once this stage is stored"},
    "--escape": {
        "default": ESCAPE,
        "help": "what precedes a quote inside a quoted field",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on unreadable numbers and dates",
    },
    "--enforce-dates": {
        "action": "store_true",
        "help": "drop discharges before admission",
    },
    "--rows": {"type": int, "default": 20, "help": "rows to show"},
    "--output": {
        "help": "new folder to write the whole result to, instead of showing it"
    },
}
_LOAD_OPTIONS = (
    "--exports",
    "--escape",
    "--strict",
    "--enforce-dates",
    "--run-id",
    "--stop-after",
)
_OUTPUT_OPTIONS = ("--rows", "--output", "--format")


def build_parser() -> argparse.ArgumentParser:
    """A subcommand for each function in `commands`, described by that function's docstring."""
    parser = argparse.ArgumentParser(prog="wardlake")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        subparser = subparsers.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    unpack = add(commands.unpack, "--exports", "--format")
    unpack.add_argument(
        "--archive", required=True, help="a table of file_id, line_no and line"
    )
    add(commands.audit, "--exports", *_OUTPUT_OPTIONS)
    full_load = add(commands.full_load, "--lake", *_LOAD_OPTIONS, "--format")
    full_load.add_argument(
        "--changes", help="a change feed to merge afterwards, matched by name"
    )
    add(commands.incremental_load, "--lake", *_LOAD_OPTIONS)
    add(commands.accumulate, "--lake", "--exports", "--escape")
    add(commands.quarantine, "--lake")

    merge = add(commands.merge, "--lake", "--format")
    merge.add_argument("--changes", required=True, help="the change feed")
    merge.add_argument("--mode", choices=commands.MERGE_STRATEGIES, default="safe")
    dry_run = add(commands.dry_run, "--lake", *_OUTPUT_OPTIONS)
    dry_run.add_argument("--changes", required=True, help="the change feed")
    add(commands.check, "--lake", *_OUTPUT_OPTIONS)
    add(commands.repair, "--lake")
    add(commands.publish, "--lake")
    add(commands.star, "--lake")
    add(commands.link, "--lake", *_OUTPUT_OPTIONS)

    adopt = add(commands.adopt, "--lake", "--history", "--format")
    adopt.add_argument(
        "--registry", help="its names and keys; by default read from the table"
    )
    add(commands.compare, "--lake", "--history", *_OUTPUT_OPTIONS)

    stream = add(commands.stream, "--lake")
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--feed", required=True, help="folder in which the feed's files arrive"
    )
    stream.add_argument(
        "--every", help='keep running, with a batch every "1 minute" or the like'
    )
    stream.add_argument("--files-per-batch", type=int)
    replay = add(commands.replay, "--lake", "--format")
    replay.add_argument("job", choices=commands.STREAM_JOBS)
    replay.add_argument(
        "--archive", required=True, help="a table of the feed's past deliveries"
    )
    replay.add_argument(
        "--batches", type=int, default=10, help="periods to cut the archive into"
    )

    retrain = add(commands.retrain, "--lake")
    retrain.add_argument("--today", type=date.fromisoformat, default=date.today())
    score = add(commands.score, "--lake")
    score.add_argument(
        "--since", type=date.fromisoformat, required=True, help="first day to score"
    )

    add(commands.tables, "--lake")
    add(commands.patient, "--lake", *_OUTPUT_OPTIONS).add_argument(
        "key", help="such as P00001"
    )
    add(commands.sql, "--lake", *_OUTPUT_OPTIONS).add_argument("statement")

    query = add(commands.query, *_OUTPUT_OPTIONS)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those in `queries`"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    add(commands.queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Reports go to the log, results to standard output."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    try:
        args.command(start_session(dict(args.conf)), args)
    except RunStopped as stop:
        log.info("%s", stop)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
