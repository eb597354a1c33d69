"""Command-line interface: `python -m barflow <job> --data-dir <folder> [options]`.

Each job is exposed as a subcommand, with its parameters as options.
"""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

from barflow import plans, streaming
from barflow.models.forest import ForestSettings
from barflow.models.studies import Studies
from barflow.session import build_session
from barflow.sources.folders import write_table

Job = Callable[..., DataFrame | Studies]

FOREST_OPTIONS = ("n_trees", "max_depth", "seed")


def jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions whose first parameters are `spark, data_dir`."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, print its first rows, and write the full result to `--out-dir` if given."""
    options = vars(_parser().parse_args(argv))
    job = options["job"]
    parameters = list(inspect.signature(job).parameters)[1:]
    if "settings" in parameters:
        options["settings"] = ForestSettings(
            **{name: options[name] for name in FOREST_OPTIONS}
        )
    spark = build_session(f"barflow {job.__name__}")
    try:
        result = job(spark, **{name: options[name] for name in parameters})
    except ValueError as error:
        raise SystemExit(f"{job.__name__}: {error}") from error
    if isinstance(result, Studies):
        print(f"The forests and tables are in {result.folder}")
        result = result.summary
    if options["out_dir"]:
        result = write_table(result, options["out_dir"], "result")
    result.show(options["show"], truncate=False)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation in (DataFrame, Studies)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barflow", description="Market analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--data-dir", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--out-dir", help="the folder for the job's tables and its result"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name == "settings":
                for field in FOREST_OPTIONS:
                    _add_cli_option(
                        command, field, int, getattr(parameter.default, field)
                    )
            elif parameter.name != "out_dir":
                _add_cli_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _add_cli_option(
    command: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    option = f"--{name.replace('_', '-')}"
    if default is inspect.Parameter.empty:
        command.add_argument(option, type=arg_type, required=True)
    else:
        command.add_argument(
            option, type=arg_type, default=default, help="default: %(default)s"
        )
