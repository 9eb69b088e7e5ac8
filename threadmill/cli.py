"""Run the forum jobs, streams and reports from the command line."""

from __future__ import annotations

import inspect
import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from threadmill.operators.baskets import ROW_LABEL_COLUMN, build_vocabulary
from threadmill.operators.rules import Limits
from threadmill.operators.trees.diagram import build_dot_document
from threadmill.plans import analyses, deletion, loading, matrix, reputation, tag_rules
from threadmill.queries import activity, csv_files, estimates, products, tags, trees
from threadmill.queries import loading as loading_reports
from threadmill.runtime import scratch_scope
from threadmill.session import build_session
from threadmill.sources.csv_lines import MalformedExportError
from threadmill.sources.database import Database
from threadmill.sources.exports import stream_export
from threadmill.sources.input_folder import (
    list_available_exports,
    read_input,
    read_inputs,
)
from threadmill.streaming.deletion import start_deletes
from threadmill.streaming.loading import start_load, start_user_file_ingest
from threadmill.streaming.scoring import start_scoring
from threadmill.streaming.tag_pairs import STATE_PARTITIONS, start_pair_rules

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loading_reports,
        csv_files,
        activity,
        tags,
        trees,
        estimates,
        products,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
TREES = {spec.name: spec for spec in reputation.CORE_TREES + reputation.EXTENDED_TREES}


def run_all(db: Database, args: Namespace) -> DataFrame:
    """Mine the tag rules and run both reputation jobs."""
    return analyses.run_all(db, args.input)


def mine_tags(db: Database, args: Namespace) -> DataFrame:
    """Store the tag matrix and its association rules."""
    return analyses.mine_tags(
        db, args.input, Limits(args.min_support, args.min_confidence)
    )


def mine_matrix(db: Database, args: Namespace) -> DataFrame:
    """Store a tag matrix CSV that another tool wrote, and its association rules."""

    def tag_of(header: str) -> str:
        if match := re.search(args.tag_pattern, header, re.DOTALL):
            return match[1]
        raise MalformedExportError(f"{args.matrix}: the column {header!r} names no tag")

    limits = Limits(args.min_support, args.min_confidence)
    return tag_rules.mine_matrix_file(db, args.matrix, args.label, tag_of, limits)


def refresh_tags(db: Database, args: Namespace) -> DataFrame:
    """Add question files to the stored tag matrix, remove deleted posts, and compare the rules."""
    inputs = read_inputs(
        db.spark, args.input, ["csv_files", "tag_names", "delete_requests"]
    )
    limits = Limits(args.min_support, args.min_confidence)
    return tag_rules.refresh_rules(db, *inputs.values(), limits)


def classify(db: Database, args: Namespace) -> DataFrame:
    """Load four exports and fit the three-count trees, or add two and fit the five-count trees."""
    return (analyses.classify_extended if args.extended else analyses.classify)(
        db, args.input
    )


def load(db: Database, args: Namespace) -> DataFrame:
    """Append the forum exports that the input folder holds."""
    exports = read_inputs(
        db.spark, args.input, list_available_exports(db.spark, args.input)
    )
    job = (
        loading.load_deliveries_and_account
        if args.by_delivery
        else loading.load_and_account
    )
    return job(db, exports, keep_skipped=args.quarantine)


def ingest(db: Database, args: Namespace) -> DataFrame:
    """Load the raw files of the export csv_files, and list those that were refused."""
    loading.ingest_files(db, read_input(db.spark, args.input, "csv_files"))
    return db.read(loading.REJECTED_FILES)


def delete(db: Database, args: Namespace) -> DataFrame:
    """Carry out the export delete_requests, and count all rows removed so far."""
    requests = read_input(db.spark, args.input, "delete_requests")
    return deletion.apply_delete_requests(db, requests).groupBy("table_name").count()


def refresh_matrix(db: Database, args: Namespace) -> DataFrame:
    """Bring the stored activity matrix up to date."""
    return matrix.refresh_stored_matrix(db).groupBy("change_kind").count()


def compact(db: Database, args: Namespace) -> None:
    """Fold the tables' change logs, and list the folders that are no longer needed."""
    for folder in db.compact():
        print(folder)


def draw(db: Database, args: Namespace) -> None:
    """Write a stored tree for Graphviz, as text files to be joined in the order of their names."""
    nodes = db.product(args.tree)
    shown = nodes if args.depth is None else nodes.filter(f"depth <= {args.depth}")
    build_dot_document(shown).write.text(args.folder)


def stream(db: Database, args: Namespace) -> None:
    """Follow the Parquet files that arrive in the input folder."""

    def source(name: str) -> DataFrame:
        return stream_export(db.spark, args.input, name, args.files_per_batch)

    match args.job:
        case "load" | "matrix":
            streams = {
                name: source(name)
                for name in list_available_exports(db.spark, args.input)
            }
            query = start_load(db, streams, args.job == "matrix", args.every)
        case "user-files":
            query = start_user_file_ingest(db, source("csv_files"), args.every)
        case "deletes":
            query = start_deletes(db, source("delete_requests"), args.every)
        case "tag-pairs":
            db.spark.conf.set("spark.sql.shuffle.partitions", STATE_PARTITIONS)
            vocabulary = build_vocabulary(read_input(db.spark, args.input, "tag_names"))
            query = start_pair_rules(
                db, source("question_posts"), vocabulary, every=args.every
            )
        case "scores":
            features = TREES[args.tree].features
            query = start_scoring(
                db, source("probe_users"), args.tree, features, args.every
            )
    query.awaitTermination()


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    parser = ArgumentParser(prog="threadmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def job(action: Callable, takes_input: bool = True) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        command = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        if takes_input:
            command.add_argument("--input", required=True, help="folder of exports")
        command.add_argument("--location", required=True, help="database folder")
        command.add_argument(
            "--database", default="forum", help="name in Spark's catalog"
        )
        return command

    job(run_all)
    given_matrix = job(mine_matrix, takes_input=False)
    given_matrix.add_argument("matrix", help="CSV file or folder")
    given_matrix.add_argument(
        "--label", default=ROW_LABEL_COLUMN, help="the column that names the rows"
    )
    given_matrix.add_argument(
        "--tag-pattern", default="<(.*)>", help="finds the tag in a header"
    )
    for command in (job(mine_tags), given_matrix, job(refresh_tags)):
        command.add_argument("--min-support", type=float, default=Limits.support)
        command.add_argument("--min-confidence", type=float, default=Limits.confidence)
    job(classify).add_argument("--extended", action="store_true")
    command = job(load)
    command.add_argument(
        "--by-delivery", action="store_true", help="one delivery at a time"
    )
    command.add_argument(
        "--quarantine", action="store_true", help="store the skipped records"
    )
    job(ingest)
    job(delete)
    job(refresh_matrix, takes_input=False)
    job(compact, takes_input=False)
    command = job(draw, takes_input=False)
    command.add_argument("tree", choices=TREES)
    command.add_argument("folder", help="new folder for the text")
    command.add_argument("--depth", type=int, help="draw only the top levels")
    command = job(stream)
    jobs = ["load", "matrix", "user-files", "deletes", "tag-pairs", "scores"]
    command.add_argument("job", choices=jobs)
    command.add_argument(
        "--every", help="keep running, with a batch every '5 minutes' or so"
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument("--tree", choices=TREES, default="tree_gini_extended")

    command = commands.add_parser(
        "report", help="Run a ready-made report on Parquet exports."
    )
    command.add_argument(
        "name", choices=REPORTS, metavar="name", help="see `threadmill reports`"
    )
    command.add_argument("--input", required=True, help="folder of exports")
    command.add_argument("--output", help="new folder for all rows, as Parquet")
    command.add_argument(
        "--location", help="database folder to keep the report's products in"
    )
    command.add_argument("--database", default="forum", help="name in Spark's catalog")
    commands.add_parser("reports", help="List the ready-made reports.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command == "reports":
        for name, report in REPORTS.items():
            print(f"{name}\n    {report.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("threadmill").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            _run_command(spark, args)
    except (MalformedExportError, FileNotFoundError) as error:
        raise SystemExit(f"threadmill: {error}") from error


def _run_command(spark: SparkSession, args: Namespace) -> None:
    if args.command == "report":
        result = _run_report(spark, args)
    else:
        result = args.action(Database(spark, args.database, args.location), args)
    if getattr(args, "output", None):
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=60)


def _run_report(spark: SparkSession, args: Namespace) -> DataFrame:
    report = REPORTS[args.name]
    if not args.location:
        return report(spark, args.input)
    if "db" not in inspect.signature(report).parameters:
        raise SystemExit(
            f"threadmill: {args.name} has no products to keep; use --output"
        )
    return report(spark, args.input, db=Database(spark, args.database, args.location))
