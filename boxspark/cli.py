"""Command-line interface: ``python -m boxspark JOB DATA_DIR [options]``.

Every public function in the ``plans`` modules whose first parameters are ``(spark, data_dir)`` is
a job. Its remaining parameters become CLI options, and its docstring becomes the help text.
"""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame

from boxspark.plans import (
    audits,
    backfill,
    dataset,
    evaluation,
    ingest,
    league,
    levels,
    metrics,
    orders,
    profiles,
    refresh,
    scouting,
    season_files,
    serving,
    streams,
)
from boxspark.session import build_session

_MODULES = (
    backfill,
    orders,
    ingest,
    audits,
    league,
    metrics,
    refresh,
    scouting,
    season_files,
    dataset,
    levels,
    evaluation,
    profiles,
    serving,
    streams,
)


def jobs(
    modules: Sequence[types.ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[types.ModuleType] = _MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boxspark", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", help="a new folder to write the result to, as Parquet"
        )
        for option, annotation, default in _get_job_options(job):
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag, default=default, **_get_argparse_kwargs(annotation)
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = _MODULES
) -> None:
    options = vars(build_parser(modules).parse_args(argv))
    job = jobs(modules)[options.pop("job")]
    num_rows = options.pop("show")
    spark = build_session()
    output_path = options.pop("save")
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(num_rows)


def _get_job_options(job: Callable) -> Iterator[tuple[str, object, object]]:
    """Yield the name, type and default of each job option, including ``**Unpack`` fields."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.kind is parameter.VAR_KEYWORD:
            (typed_dict,) = typing.get_args(parameter.annotation)
            yield from (
                (*field, None) for field in typing.get_type_hints(typed_dict).items()
            )
        else:
            yield parameter.name, parameter.annotation, parameter.default


def _get_argparse_kwargs(annotation: object) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is list:
        return {"type": typing.get_args(annotation)[0], "nargs": "+"}
    return {"type": annotation}
