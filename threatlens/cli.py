"""Run the jobs and plans of threatlens. Locations may be on any file system that Spark reads."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.jobs import ingestion, maintenance, reporting
from threatlens.jobs.batch_run import BatchRun
from threatlens.jobs.repair import repair_store
from threatlens.jobs.training import read_evaluation, train_and_save
from threatlens.ml.classifier import TfidfClassifier
from threatlens.ml.model import TfidfModel
from threatlens.ml.split import DEFAULT_TEST_SHARE
from threatlens.operators.annotate import analyze
from threatlens.operators.entities import EntityDictionary
from threatlens.operators.summaries import count_table_rows
from threatlens.plans.catalog import PLANS
from threatlens.session import build_session
from threatlens.sources.lookups import (
    create_starter_lookups,
    read_categories,
    read_dictionary,
)
from threatlens.sources.store import Store, new_run_id
from threatlens.sources.tables import read_table
from threatlens.sources.threat_graph import ThreatGraph
from threatlens.taxonomy import CATEGORIES

Arguments = argparse.Namespace


def init(spark: SparkSession, args: Arguments) -> DataFrame:
    """Give an input folder starter tables of names, techniques and categories."""
    create_starter_lookups(spark, args.input)
    names = ("entity_names", "techniques", "categories")
    return count_table_rows(
        **{name: read_table(spark, args.input, name) for name in names}
    )


def run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate, annotate, classify and store a batch of deliveries."""
    model = TfidfModel.load(args.model, spark) if args.model else None
    batch = BatchRun(
        spark, args.input, args.store, args.output, args.run_id, model, args.dashboard
    )
    print(f"Run {batch.run_id}", flush=True)
    batch.run()
    print(json.dumps({**batch.totals, "model": args.model or batch.model_location}))
    return reporting.get_table_counts(batch.store)


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the classifier on the stored reports and save it."""
    categories = read_categories(spark, args.lookups) if args.lookups else CATEGORIES
    reports = Store(spark, args.store).reports()
    train_and_save(reports, TfidfClassifier(categories), args.model, args.test_share)
    return read_evaluation(spark, args.model)


def analyze_text(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the entities, indicators and categories of one text."""
    return _analyze(
        spark.range(1).select(F.lit(args.text).alias(args.text_column)), args
    )


def analyze_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Find the entities, indicators and categories of the texts in a Parquet table."""
    return _analyze(spark.read.parquet(args.table), args)


def status(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a store's totals, newest runs and predicted categories."""
    return reporting.get_store_status(spark, args.store, show_failures=True)


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the four dashboard tables."""
    return count_table_rows(**reporting.write_dashboard(spark, args.store, args.output))


def export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the stored reports as JSON Lines."""
    return reporting.export_reports(spark, args.store, args.output)


def export_stix(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish what each stored report mentions as a STIX bundle."""
    return count_table_rows(
        bundles=reporting.export_stix_bundles(spark, args.store, args.output)
    )


def migrate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a store's history into a new one, setting aside rows whose report is missing."""
    for name, counts in maintenance.migrate_store(
        spark, args.store, args.target
    ).items():
        print(f"{name}: {counts[0]} written, {counts[1]} refused")
    return reporting.get_table_counts(Store(spark, args.target))


def repair(spark: SparkSession, args: Arguments) -> DataFrame:
    """Redo a store's missing and outdated mentions and predictions, and set orphans aside."""
    store = Store(spark, args.store)
    run_id = args.run_id or new_run_id()
    print(f"Run {run_id}", flush=True)
    repair_store(
        store, _load_dictionary(spark, args), TfidfModel.load(args.model, spark), run_id
    )
    return store.runs().filter(F.col("run_id") == run_id)


def import_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder of JSON report files, setting unreadable ones aside."""
    reports, bad_files = ingestion.import_report_files(spark, args.folder, args.output)
    if args.deliver:
        ingestion.append_to_report_feed(
            reports.orderBy("file_name", "item_no"), args.output
        )
    return count_table_rows(imported_reports=reports, bad_files=bad_files)


def ingest_stix(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge STIX bundles into the node and edge tables of a threat graph."""
    graph = ThreatGraph(spark, args.graph)
    graph.merge(read_table(spark, args.input, "stix_bundles"))
    return count_table_rows(
        nodes=graph.nodes(), edges=graph.edges(), bad_bundles=graph.quarantine.read()
    )


def plan(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run one of the ready-made plans over a data folder."""
    return PLANS[args.name](spark, args.data)


def _analyze(texts: DataFrame, args: Arguments) -> DataFrame:
    spark = texts.sparkSession
    model = TfidfModel.load(args.model, spark)
    return analyze(texts, _load_dictionary(spark, args), model, args.text_column)


def _load_dictionary(spark: SparkSession, args: Arguments) -> EntityDictionary:
    if args.lookups:
        return read_dictionary(spark, args.lookups)
    return EntityDictionary.well_known(spark)


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    parser = argparse.ArgumentParser(prog="threatlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        for location in locations:
            added.add_argument(location)
        added.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        added.add_argument(
            "--show", type=int, default=50, help="rows to print without --save"
        )
        return added

    options = command(run, "input", "store", "output")
    options.add_argument("--run-id", help="finish this stopped run")
    options.add_argument("--model", help="use this saved model and train none")
    options.add_argument("--no-dashboard", dest="dashboard", action="store_false")

    options = command(train, "store", "model")
    options.add_argument("--lookups", help="folder with the table of categories")
    options.add_argument("--test-share", type=float, default=DEFAULT_TEST_SHARE)

    for action, source in ((analyze_text, "text"), (analyze_table, "table")):
        options = command(action, source, "model")
        options.add_argument(
            "--lookups", help="folder with the tables of names and techniques"
        )
        options.add_argument("--text-column", default="text")

    options = command(repair, "store", "model")
    options.add_argument(
        "--lookups", help="folder with the tables of names and techniques"
    )
    options.add_argument("--run-id", help="finish this stopped repair")

    options = command(import_files, "folder", "output")
    options.add_argument(
        "--deliver", action="store_true", help="add the reports to the feed too"
    )

    command(init, "input")
    command(status, "store")
    command(dashboard, "store", "output")
    command(export, "store", "output")
    command(export_stix, "store", "output")
    command(migrate, "store", "target")
    command(ingest_stix, "input", "graph")

    options = command(plan)
    options.add_argument("name", choices=PLANS, metavar="name")
    options.add_argument("data")
    options.epilog = "\n".join(
        f"{name}: {inspect.getdoc(entry)}" for name, entry in PLANS.items()
    )
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Arguments) -> None:
    """Carry out a parsed command, and print or save its result."""
    result = args.action(spark, args)
    if args.save:
        result.write.parquet(args.save)
    elif args.action is analyze_text:
        result.show(truncate=False, vertical=True)
    else:
        result.show(args.show, truncate=80)


def main() -> None:
    args = parse_arguments()
    with build_session() as spark:
        execute(spark, args)
