"""Find and explain fraud in card payments: run the stages, a single query or a lookup."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillwatch import plans
from tillwatch.operators import similarity
from tillwatch.operators.forest import ForestSettings
from tillwatch.operators.graph_store import GraphStore
from tillwatch.plans.cleaning import records_from_lines
from tillwatch.plans.graph import open_index
from tillwatch.plans.stages import Stages, stage_totals
from tillwatch.session import build_session
from tillwatch.sources.csv_feed import read_transactions
from tillwatch.sources.csv_tables import with_row_seq, write_csv
from tillwatch.sources.lines import read_lines

_MAX_DISPLAY_ROWS = 50
_STAGES = {
    "all": "run etl, graph, explore and model in order",
    "etl": "clean the raw feed",
    "graph": "load the payment graph once and report on it",
    "explore": "work out the tables behind the charts",
    "model": "train and evaluate the forest",
}
_FOREST_OPTIONS = {
    "trees": "number of trees",
    "max_depth": "depth of a tree, 30 at most",
    "max_training_rows": "size of the stratified sample that stands for a larger training set",
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions in `tillwatch.plans`, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            is_public = function.__module__ == module.name and not name.startswith("_")
            returns_dataframe = signature.return_annotation is DataFrame
            if is_public and returns_dataframe and "data_dir" in signature.parameters:
                queries[name] = function
    return queries


def _read_raw_feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.input_format == "deliveries":
        return records_from_lines(read_lines(spark, options.input), options.output)
    if options.input_format == "parquet":
        return with_row_seq(spark.read.parquet(options.input))
    return read_transactions(spark, options.input)


def _run_stages(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    forest_settings = ForestSettings(
        **{name: getattr(options, name) for name in _FOREST_OPTIONS}
    )
    stages = Stages(
        spark,
        options.output,
        options.graph or f"{options.output}/graph",
        forest_settings,
    )
    if options.command == "all":
        results = stages.run_all(_read_raw_feed(spark, options), options.time_pattern)
    elif options.command == "etl":
        results = {
            "etl": stages.etl(_read_raw_feed(spark, options), options.time_pattern)
        }
    else:
        results = {options.command: getattr(stages, options.command)()}

    for stage in ("graph", "explore", "model"):
        for name, df in results.get(stage, {}).items():
            print(f"{stage}: {name}")
            df.show(_MAX_DISPLAY_ROWS, truncate=40)
    stage_totals(results).show(truncate=False)


def _show_similar(options: argparse.Namespace) -> None:
    store = GraphStore(build_session(options.master), options.graph)
    if not store.has_transactions():
        raise SystemExit(f"no graph is loaded in {options.graph}")
    neighbours_df = similarity.look_up_neighbours(
        open_index(store), options.transaction_id, options.k
    )
    neighbours_df.orderBy("place").show(options.k, truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_builtin_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    result_df = get_builtin_queries()[options.name](
        build_session(options.master), options.data_dir
    )
    if options.output:
        result_df = write_csv(result_df, options.output, options.name)
    result_df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    parser.set_defaults(
        **{name: getattr(ForestSettings, name) for name in _FOREST_OPTIONS}
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, description: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        return subparser.add_argument

    for stage, description in _STAGES.items():
        add_arg = add_command(stage, _run_stages, description)
        add_arg(
            "--output", required=True, help="folder of the clean table and all reports"
        )
        add_arg("--graph", help="folder of the stored graph (default: OUTPUT/graph)")
        if stage in ("all", "etl"):
            add_arg("--input", required=True, help="the raw feed, a file or a folder")
            add_arg(
                "--input-format",
                choices=["csv", "deliveries", "parquet"],
                default="csv",
            )
            add_arg(
                "--time-pattern",
                help="datetime pattern of the feed, if not yyyy-MM-dd HH:mm:ss",
            )
        if stage in ("all", "model"):
            for name, help_text in _FOREST_OPTIONS.items():
                default = getattr(ForestSettings, name)
                add_arg(
                    f"--{name.replace('_', '-')}",
                    type=int,
                    default=default,
                    help=help_text,
                )

    add_arg = add_command(
        "similar", _show_similar, "show the payments most like a given one"
    )
    add_arg("transaction_id", help="the id as it stands in the clean table")
    add_arg("--graph", required=True, help="folder of the stored graph")
    add_arg(
        "-k",
        type=int,
        default=similarity.DEFAULT_K,
        help="search size, the payment included",
    )

    add_command("queries", _list_queries, "list the ready-made queries")
    add_arg = add_command("query", _run_query, "run a ready-made query")
    add_arg("name", choices=get_builtin_queries(), metavar="NAME")
    add_arg("--data-dir", required=True, help="folder of the input tables")
    add_arg("--output", help="folder to write the whole result into, as CSV")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command-line arguments by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    options.run(options)
