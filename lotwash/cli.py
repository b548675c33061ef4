"""Command-line interface: ``python -m lotwash JOB DATA_DIR``."""

import argparse
import inspect
from collections.abc import Mapping, Sequence

from lotwash.catalog import JOBS, JobRegistry
from lotwash.session import build_session

_ABOUT = "Profile, clean and price listings."


class _KeyValueAction(argparse.Action):
    """Parse ``NAME=VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


_PAIRS = {"nargs": "+", "action": _KeyValueAction, "metavar": "NAME=VALUE"}

# Maps the type annotation of an optional job parameter to its ``add_argument`` options.
_OPTION_KINDS = {
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, str]: _PAIRS,
    Mapping[str, str] | None: _PAIRS,
}


def build_parser(
    jobs: JobRegistry = JOBS, about: str = _ABOUT
) -> argparse.ArgumentParser:
    """Build one subcommand per job, using its docstring as help and its parameters as options."""
    parser = argparse.ArgumentParser("lotwash", description=about)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "data_dir", help="the folder that holds the input tables or files"
        )
        for option, parameter in list(inspect.signature(job).parameters.items())[2:]:
            if parameter.annotation in _OPTION_KINDS:
                flag = "--" + option.replace("_", "-")
                kwargs = _OPTION_KINDS[parameter.annotation]
                command.add_argument(flag, default=parameter.default, **kwargs)
        command.add_argument(
            "--master", help="a Spark master, unless spark-submit names one"
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result as a Parquet table"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS, about: str = _ABOUT
) -> None:
    """Run one job, and save its result or print the first rows."""
    args = vars(build_parser(jobs, about).parse_args(argv))
    name, master, path, n_rows = (
        args.pop(key) for key in ("job", "master", "save", "show")
    )
    result = jobs[name](build_session(master), **args)
    if path:
        result.write.parquet(path)
    else:
        result.show(n_rows, truncate=40)
