"""Reporting jobs: store status, dashboard tables and exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.operators import summaries
from threatlens.operators.history import get_latest_mentions
from threatlens.operators.runs import get_most_recent_runs
from threatlens.operators.stix_export import build_report_bundles
from threatlens.session import run_concurrently
from threatlens.sources.report_json import get_export_table
from threatlens.sources.store import Store
from threatlens.sources.tables import Table, overwrite_table


def get_table_counts(store: Store) -> DataFrame:
    """Count reports, predictions, mentions and runs, returning rows of ``name`` and ``n``."""
    return summaries.count_table_rows(
        total_reports=store.reports(),
        total_classifications=store.predictions(),
        total_entities=store.mentions(),
        total_runs=store.runs(),
    )


def get_store_status(
    spark: SparkSession, store_location: str, show_failures: bool = False
) -> DataFrame:
    """Summarize a store in three sections: totals, the ten latest runs and predicted categories."""
    store = Store(spark, store_location)
    return summaries.union_with_label(
        "section",
        total=get_table_counts(store),
        run=get_most_recent_runs(store.runs(show_failures)).selectExpr(
            "run_id AS name", "n_reports AS n", "status", "n_classified", "n_entities"
        ),
        category=summaries.classification_summary(store.predictions()).selectExpr(
            "top_category AS name", "n", "avg_confidence"
        ),
    )


def write_dashboard(
    spark: SparkSession, store_location: str, output: str
) -> dict[str, DataFrame]:
    """Overwrite each panel's ``dashboard_<panel>`` table and return the panels as read back.

    An empty panel is not written unless a previous version has to be cleared.
    """
    store = Store(spark, store_location)
    panels = {
        "classifications": (store.predictions(), summaries.classification_summary),
        "severity": (store.reports(), summaries.severity_distribution),
        "timeline": (store.reports(), summaries.timeline),
        "entities": (store.mentions(), summaries.top_entities),
    }

    def write_panel(name: str) -> DataFrame:
        source, summarize = panels[name]
        panel = summarize(source)
        table = Table(spark, output, f"dashboard_{name}", panel.schema.toNullable())
        if table.is_written() or not source.isEmpty():
            table.replace(panel)
        return table.read()

    return dict(
        zip(
            panels,
            run_concurrently(spark, *[partial(write_panel, name) for name in panels]),
        )
    )


def export_reports(spark: SparkSession, store_location: str, output: str) -> DataFrame:
    """Overwrite the JSON export in ``output`` and return the report count per category."""
    export_table = get_export_table(spark, output)
    reports = Store(spark, store_location).reports()
    export_table.replace(reports)
    counts = reports.groupBy("category").agg(F.count("*").alias("n"))
    return overwrite_table(counts, output, "export_counts")


def export_stix_bundles(
    spark: SparkSession, store_location: str, output: str, publisher: str = "threatlens"
) -> DataFrame:
    """Overwrite ``stix_export`` in ``output`` with one JSON line per report bundle; read it back.

    Reports are exported regardless of their sharing marker.
    """
    store = Store(spark, store_location)
    bundles = build_report_bundles(
        get_latest_mentions(store.mentions()), store.reports(), publisher
    )
    options = {"lineSep": "\n", "ignoreNullFields": "true", "mode": "FAILFAST"}
    schema = bundles.schema.toNullable()
    export_table = Table(
        spark, output, "stix_export", schema, file_format="json", options=options
    )
    export_table.replace(bundles)
    return export_table.read()
