"""Command-line interface: ``python -m reelgate JOB [--data-dir DIR] [--config FILE] [--output DIR]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelgate import plans
from reelgate.session import build_session
from reelgate.settings import load_configuration
from reelgate.sinks.tables import overwrite_table
from reelgate.sources.tables import SchemaMismatchError
from reelgate.storage import Folder
from reelgate.streaming.runner import JobInterruptedError, stop_gracefully


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions in ``reelgate.plans`` whose signatures start with ``(spark, data_dir, settings)``."""
    modules = (
        importlib.import_module(f"reelgate.plans.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:3]
        == ["spark", "data_dir", "settings"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    jobs = find_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        configuration = load_configuration(
            args.config, **({"output": args.output} if args.output else {})
        )
        inspect.signature(jobs[args.job]).bind(
            None, None, None, **configuration.arguments
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    settings = configuration.settings
    if args.save and not settings.output:
        parser.error("--save needs an output folder")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelgate").setLevel(logging.INFO)
    spark = build_session(settings.job_name or args.job, configuration.spark)
    try:
        with _graceful_shutdown(spark):
            result_df = jobs[args.job](
                spark, args.data_dir, settings, **configuration.arguments
            )
    except (JobInterruptedError, SchemaMismatchError) as error:
        parser.exit(1, f"{error}\n")
    if args.save:
        result_df = overwrite_table(
            result_df, Folder(spark, settings.output) / args.job
        )
    if args.show:
        result_df.show(args.show)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in sorted(jobs.items())
    )
    parser = argparse.ArgumentParser(
        prog="reelgate",
        description="Pairs movies with their ratings one to one and publishes those that score high enough.",
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=sorted(jobs), metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--data-dir",
        default=".",
        help="the folder of the input tables that the settings do not name",
    )
    parser.add_argument("--config", help="a TOML file of settings")
    parser.add_argument(
        "--output", help="the folder below which the job writes its tables"
    )
    parser.add_argument(
        "--save",
        action="store_true",
        help="also write the returned rows there, under the job's name",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="print N of the returned rows (default: 20)",
    )
    return parser


@contextmanager
def _graceful_shutdown(spark: SparkSession) -> Iterator[None]:
    """Handle SIGTERM and SIGINT by stopping active streaming queries after their current micro-batch."""

    def shut_down(signum: int) -> None:
        queries = spark.streams.active
        for query in queries:
            stop_gracefully(query)
        if not queries:
            signal.pthread_kill(threading.main_thread().ident, signum)

    def restore_handlers() -> None:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)

    def on_signal(signum: int, _) -> None:
        restore_handlers()
        # The interrupted thread may be in the middle of a Spark call, so shut down from a separate thread.
        threading.Thread(target=shut_down, args=(signum,)).start()

    previous_handlers = {
        signum: signal.signal(signum, on_signal)
        for signum in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        yield
    finally:
        restore_handlers()
