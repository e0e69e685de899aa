"""Command-line interface: ``python -m clickloom <job> --source <folder> [options]``.

Each job is a subcommand, and its keyword parameters are that subcommand's options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs import JOBS
from clickloom.plans.warehouse.nightly import nightly_analysis, nightly_load
from clickloom.settings import build_session
from clickloom.sources.results import open_store
from clickloom.sources.versioned import VersionedTable
from clickloom.streaming.ad_reports import ad_day_report

log = logging.getLogger("clickloom")

# Help text by parameter name. Jobs name their parameters consistently, so each is documented once.
OPTIONS = {
    "source": "folders of input tables joined by commas, or catalog:<database>",
    "taskid": "id under which a task's results are stored",
    "parameters": "the task's parameters as a JSON object; by default the setting task.parameters",
    "results": "result store, a folder or a jdbc: address; by default the setting results",
    "table": "name of the result table",
    "output": "folder in which the job keeps its tables; without one they are gone when the job ends",
    "path": "folder of the table, such as <output>/blacklist",
    "interval": "time between micro-batches, such as '1 minute'; without one the job stops when it has caught up",
    "broker": "kafka://host:port or a folder; by default the setting broker",
    "cutoff": "first day that the model does not learn from",
    "database": "catalog database to load into",
    "dates": "the dates to compute anew; by default all",
    "day": "the day to read, as yyyy-MM-dd",
    "delay": "how long after its end an hour or a visit stays open for late input",
    "fields": "names of the fields to overwrite",
    "first_day": "first day of the week to forecast",
    "flow": "page ids in order",
    "fraction": "share of the sessions to sample",
    "grace_seconds": "longest wait that still counts as in time",
    "half_life_days": "age at which a day of history counts half",
    "highest_age": "upper end of the age range, inclusive",
    "idle_seconds": "longest pause within a visit",
    "late_seconds": "longest delay that does not count as late",
    "length": "number of pages in a path",
    "limit": "number of leaders in each ranking",
    "load": "name of this load, which a rerun replaces; by default the source",
    "load_starts": "the dates on which a new load begins",
    "lowest_age": "lower end of the age range, inclusive",
    "max_size": "most categories in a set",
    "messages": "kafka://host:port or a folder that holds the click log; by default the setting broker or the source",
    "min_actions": "fewest actions within the span that mark a robot",
    "min_jaccard": "lowest similarity of a reported pair",
    "min_orders": "fewest orders that hold a frequent set",
    "min_products": "fewest products that a session has to click to be compared",
    "min_ratio": "how many times the sessions of a term its correction needs",
    "min_sessions": "fewest sessions that have to search a keyword on the day",
    "min_share": "lowest share of all searches that a keyword needs",
    "min_support": "lowest share of all orders that hold a frequent set",
    "mirror": "jdbc: address of a database that also gets the totals",
    "quorum": "users who have to reach a time before the stream counts as having reached it",
    "segments": "number of segments",
    "sex": "the exact value to select",
    "strict": "fail if any action is rejected",
    "threshold": "clicks on one ad in a day that make an offence; for alerts, standard deviations",
    "topic": "topic to send to; by default the setting topic",
    "value": "text to put into the fields",
    "warehouse": "folder of the warehouse's tables; by default that of the catalog database, if the job fills one",
    "within_seconds": "length of the span to look at",
}


def stored_results(
    spark: SparkSession, results: str, table: str, taskid: str | None = None
) -> DataFrame:
    """Read a result table, optionally filtered by task ID."""
    df = open_store(spark, results).read(table)
    return df if taskid is None else df.filter(df["taskid"] == taskid)


def stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a versioned table from a job's output folder, even while a stream is writing to it."""
    return VersionedTable.open(spark, path).read()


COMMANDS = JOBS | {
    command.__name__: command
    for command in (
        nightly_load,
        nightly_analysis,
        ad_day_report,
        stored_results,
        stored_table,
    )
}


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = COMMANDS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argument_kwargs(parameter)
            )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a setting, such as broker=kafka://host",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = COMMANDS,
) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    conf = {
        f"spark.clickloom.{key}": value
        for key, _, value in (pair.partition("=") for pair in options.pop("set"))
    }
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"clickloom {job_name}")
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        result_df = jobs[job_name](spark, **options)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=60)
    return 0


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Derive the ``add_argument`` keyword arguments from a job parameter's type annotation and default."""
    annotation = parameter.annotation
    help_text = OPTIONS[parameter.name]
    if parameter.default is parameter.empty:
        return {"required": True, "help": help_text}
    if annotation is bool:
        return {"action": "store_true", "help": help_text}
    if parameter.default:
        help_text += " (default: %(default)s)"
    kwargs = {"default": parameter.default, "help": help_text}
    if get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    return kwargs | {"type": (get_args(annotation) or [annotation])[0]}
