"""Command-line interface to list or run jobs, poll a target hour, or run the live signal."""

import argparse
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from voltape.arguments import parse_arguments, read_duration, parse_strategy, read_time
from voltape.catalog import all_jobs
from voltape.names import PERIOD
from voltape.plans.signal.poll import DEFAULT_LOOKBACK
from voltape.plans.signal.run import Run
from voltape.plans.signal.strategy import Strategy
from voltape.session import build_session
from voltape.sources.schemas import SCHEMAS
from voltape.sources.store import AppendTable
from voltape.sources.tables import MarketTables, read_tables
from voltape.streaming.feeds import Feed
from voltape.streaming.signals import SIGNAL_FEEDS, publish_outcomes, watch_all_feeds
from voltape.warehouse.dimensions import Dimensions
from voltape.workspace.files import write_parquet
from voltape.workspace.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30}{job.__doc__}")


def _run(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    job_kwargs = parse_arguments(job, dict(options.settings))
    _output_result(
        job(build_session(options.master), options.data, **job_kwargs), options
    )


def _run_watch(options: argparse.Namespace) -> None:
    run = Run(options.start, options.lookback, parse_strategy(dict(options.settings)))
    spark = build_session(options.master)
    facts = _open_signal_fact_table(spark, options)
    dimensions = Dimensions.read(spark, options.data)
    result_df = run.watch(
        spark, lambda: MarketTables.read(spark, options.data), facts, dimensions
    )
    _output_result(result_df, options)


def _run_live(options: argparse.Namespace) -> None:
    strategy = parse_strategy(dict(options.settings))
    spark = build_session(options.master)
    while True:
        with scratch_scope():
            _advance_live_signal(spark, options, strategy)
        if options.pause is None:
            return
        time.sleep(options.pause)


def _advance_live_signal(
    spark: SparkSession, options: argparse.Namespace, strategy: Strategy
) -> None:
    feeds = [Feed.of(spark, options.feeds, name) for name in SIGNAL_FEEDS]
    contracts, areas = read_tables(
        spark, options.data, "contract_info", "dim_power_price_area"
    )
    outcomes = watch_all_feeds(*feeds, options.work, contracts, areas, strategy)
    facts = _open_signal_fact_table(spark, options)
    dimensions = Dimensions.read(spark, options.data)
    publish_outcomes(outcomes, options.work, facts, dimensions, strategy)


def _open_signal_fact_table(
    spark: SparkSession, options: argparse.Namespace
) -> AppendTable:
    return AppendTable(spark, options.facts, SCHEMAS["fact_signal"], PERIOD)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.explain:
        df.explain("formatted")
    elif options.output:
        write_parquet(df, options.output)
    else:
        df.show(truncate=False)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voltape", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="name and describe every job").set_defaults(
        command=_list_jobs
    )
    run = commands.add_parser("run", help="run a job on a folder of input tables")
    watch = commands.add_parser(
        "watch", help="poll one target hour and store its signals"
    )
    live = commands.add_parser(
        "live", help="hold the polls that are due and publish their signals"
    )
    for command, handler in (run, _run), (watch, _run_watch), (live, _run_live):
        command.set_defaults(command=handler)
        command.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--set",
            dest="settings",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a job's argument or a field of the strategy, such as as_of=now or poll_pause=1m",
        )
    for command in run, watch:
        group = command.add_mutually_exclusive_group()
        group.add_argument(
            "--output", help="a new folder for the result; else a few rows show"
        )
        group.add_argument(
            "--explain", action="store_true", help="show the plan of the last step"
        )
    for command in watch, live:
        command.add_argument(
            "--facts", required=True, help="the signal facts to append to"
        )

    run.add_argument("job", choices=all_jobs(), metavar="job")
    watch.add_argument(
        "--start", type=read_time, default="now", help="a past time is replayed"
    )
    watch.add_argument(
        "--lookback", type=read_duration, default=DEFAULT_LOOKBACK, help="as 24h"
    )
    live.add_argument("--feeds", required=True, help="the folder of the four feeds")
    live.add_argument(
        "--work", required=True, help="the folder of the job's checkpoints and state"
    )
    live.add_argument(
        "--pause", type=float, help="keep running, with these seconds between steps"
    )
    return parser
