"""Command-line interface. Cluster settings come from spark-submit or the Spark configuration."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rookery.jobs import counting, loading
from rookery.jobs.rank_and_recommend import rank_and_recommend
from rookery.model import ITERATIONS, LEADERBOARD_SIZE
from rookery.plans.checkpoints import scratch_scope
from rookery.sources.files import Files
from rookery.sources.outputs import outputs_in

Query = Callable[[SparkSession, str], DataFrame]

_OPTIONS = {
    "k": {
        "type": int,
        "default": LEADERBOARD_SIZE,
        "help": "length of the leaderboard",
    },
    "iterations": {
        "type": int,
        "default": ITERATIONS,
        "help": "steps that values may travel",
    },
    "quarantine-path": {"help": "write bad lines here instead of failing on them"},
}


def run_query(spark: SparkSession, query: Query, folder: str, output_path: str) -> None:
    """Run a predefined query and write its result and any side outputs to the output directory."""
    Files(spark).require_new(output_path)
    with scratch_scope(), outputs_in(output_path):
        query(spark, folder).write.parquet(f"{output_path}/result")


def find_query(name: str) -> Query:
    """Resolve a `<module>.<query>` name to its function in `rookery.queries`."""
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"rookery.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"no query named {name}") from error


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rookery", description="Follower-graph jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, paths: Sequence[str], options: Sequence[str] = ()
    ):
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for path in paths:
            subparser.add_argument(f"{path}_path", metavar=path)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    io_paths = ["input", "output"]
    add_command("count-graph", counting.count_graph, io_paths)
    add_command(
        "top-followed-parquet", counting.top_followed_to_parquet, io_paths, ["k"]
    )
    add_command(
        "top-followed-text",
        counting.top_followed_to_text,
        io_paths,
        ["k", "quarantine-path"],
    )
    add_command(
        "load-edges", loading.load_edges, ["input", "table"], ["quarantine-path"]
    )
    add_command(
        "rank-and-recommend",
        rank_and_recommend,
        ["graph", "topics", "ranks", "recommendations"],
        ["iterations", "quarantine-path"],
    )
    query_parser = add_command("query", run_query, [])
    query_parser.add_argument(
        "query", type=find_query, help="for example ranking.top_influencers"
    )
    query_parser.add_argument("folder")
    query_parser.add_argument("output_path", metavar="output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = args.pop("job")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rookery").setLevel(logging.INFO)
    job(SparkSession.builder.appName(f"rookery {job.__name__}").getOrCreate(), **args)
