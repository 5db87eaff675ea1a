"""Command-line interface: ``python -m forecourt <job or plan> --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.loading import load_leads, load_sales
from forecourt.jobs.propensity import run_propensity
from forecourt.jobs.recommendation import run_recommendation
from forecourt.models.kmeans import NUM_SEGMENTS
from forecourt.plans import (
    audits,
    evaluation,
    examples,
    live,
    preparation,
    recommendation,
    scoring,
    segmentation,
)
from forecourt.session import build_session
from forecourt.sources.stored import store
from forecourt.streaming.leads import load_dropped_files

PREVIEW_ROWS = 20

_FILE_JOBS = (
    run_propensity,
    run_recommendation,
    load_leads,
    load_sales,
    load_dropped_files,
)
_PLAN_MODULES = (
    preparation,
    audits,
    examples,
    scoring,
    evaluation,
    segmentation,
    recommendation,
    live,
)


def get_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "folder" in inspect.signature(function).parameters
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forecourt",
        description="Lead scoring, segmentation and car recommendations.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*_FILE_JOBS, *get_plans().values()):
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            function.__name__, help=summary, description=description
        )
        command.set_defaults(function=function)
        input_format = "CSV files" if function in _FILE_JOBS else "Parquet tables"
        command.add_argument(
            "--input", required=True, dest="folder", help=f"folder of {input_format}"
        )
        command.add_argument(
            "--output", required=True, help="folder to keep the results in"
        )
        parameters = inspect.signature(function).parameters
        if "segments" in parameters:
            command.add_argument(
                "--segments",
                type=int,
                default=NUM_SEGMENTS,
                help="segments of each kind",
            )
        if "refit" in parameters:
            command.add_argument(
                "--refit", action="store_true", help="ignore saved models"
            )
        if "line_breaks" in parameters:
            command.add_argument(
                "--no-line-breaks",
                action="store_false",
                dest="line_breaks",
                help="no cell holds a line break, so the files need not be searched for one",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and preview its result. Batch plan results are written to ``<output>/result``."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    output = options["output"]
    if "output" not in inspect.signature(function).parameters:
        del options["output"]
    result = function(SparkSession.getActiveSession() or build_session(), **options)
    if function not in _FILE_JOBS and function.__module__ != live.__name__:
        result = store(result, f"{output}/result")
    result.show(PREVIEW_ROWS)
