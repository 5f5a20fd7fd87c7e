"""Jobs that load, update and export the store. Each reads back and returns its results."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.jobs import ingestion, maintenance, repair, reporting
from threatlens.jobs.batch_run import BatchRun
from threatlens.jobs.model_runs import record_model_run
from threatlens.ml.logits import FINE_TUNED, ZERO_SHOT
from threatlens.ml.model import TfidfModel
from threatlens.operators import runs
from threatlens.operators.entities import explode_mentions
from threatlens.operators.preprocess import preprocess
from threatlens.operators.summaries import count_table_rows, union_with_label
from threatlens.operators.validation import accepted_reports, get_delivery_statuses
from threatlens.plans.common import (
    read_accepted_batch,
    join_array_columns,
    read_deliveries,
    flatten_reports,
    create_working_store,
)
from threatlens.schemas import REPORT_FIELDS
from threatlens.session import new_workspace_path
from threatlens.sources.lookups import read_categories, read_dictionary
from threatlens.sources.report_json import get_export_table, unpack_files
from threatlens.sources.store import Store, new_run_id
from threatlens.sources.tables import overwrite_table, read_table

_RUN_SUMMARY_SCHEMA = (
    "status string, n_reports bigint, n_classified bigint, avg_token_count double, "
    "total_iocs bigint, total_entities bigint, n_train bigint, n_test bigint, f1_micro double, "
    "f1_macro double, f1_weighted double, stored_reports bigint, stored_entities bigint, "
    "stored_classifications bigint, stored_runs bigint"
)


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline (validate, annotate, train, classify, store) and return a one-row summary."""
    store = create_working_store(spark, data_dir)
    run = BatchRun(spark, data_dir, store.location, new_workspace_path(spark, "output"))
    run.run()
    counts = reporting.get_table_counts(store).collect()
    stored_counts = {name.replace("total", "stored"): n for name, n in counts}
    summary = {
        "status": store.run_status(run.run_id),
        **run.totals,
        **run.metrics,
        **stored_counts,
    }
    columns = [field.split()[0] for field in _RUN_SUMMARY_SCHEMA.split(", ")]
    return spark.createDataFrame(
        pa.table({name: [summary[name]] for name in columns}), _RUN_SUMMARY_SCHEMA
    )


def resume_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run between writes, rerun it twice and return per-report completeness counts."""
    workspace = new_workspace_path(spark, "resume")
    run_id = new_run_id()
    model = TfidfModel.load(data_dir, spark)
    for stop_after in ("mentions", None, None):
        locations = data_dir, f"{workspace}/store", f"{workspace}/output"
        BatchRun(spark, *locations, run_id, model, dashboard=False).run(stop_after)

    store = Store(spark, f"{workspace}/store")
    mention_counts = (
        store.mentions().groupBy("report_id").agg(F.count("*").alias("n_mentions"))
    )
    prediction_stats = (
        store.predictions()
        .groupBy("report_id")
        .agg(
            F.count("*").alias("n_predictions"),
            F.max_by("top_category", "id").alias("top_category"),
        )
    )
    return (
        store.reports()
        .select("report_id", "token_count", "ioc_count")
        .join(mention_counts, "report_id", "left")
        .join(prediction_stats, "report_id", "left")
        .fillna(0, ["n_mentions", "n_predictions"])
        .withColumn("run_status", F.lit(store.run_status(run_id)))
    )


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected deliveries and return each delivery's validation status."""
    deliveries = read_deliveries(spark, data_dir)
    ingestion.route_deliveries(deliveries, new_workspace_path(spark, "validated"))
    return get_delivery_statuses(deliveries)


def upsert_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming reports into the store and return each report with its change type."""
    store = create_working_store(spark, data_dir)
    existing_reports = store.reports().selectExpr(
        "report_id", "delivery_id AS old_delivery_id", "true AS is_known"
    )
    store.upsert_accepted(
        preprocess(accepted_reports(read_deliveries(spark, data_dir)))
    )
    change_type = (
        F.when(F.isnull("is_known"), "inserted")
        .when(F.equal_null("delivery_id", "old_delivery_id"), "kept")
        .otherwise("replaced")
    )
    return (
        store.reports()
        .join(existing_reports, "report_id", "left")
        .select(
            "report_id",
            change_type.alias("change"),
            F.col("timestamp").alias("reported_at"),
            "category",
            "severity",
            "cleaned_text",
            "token_count",
            "ioc_count",
            F.when(F.col("is_known"), F.col("created_at")).alias("old_created_at"),
        )
    )


def append_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append mentions from incoming reports and count old and new rows per report and entity type."""
    store = create_working_store(spark, data_dir)
    run_id = new_run_id()
    annotated = read_dictionary(spark, data_dir).with_mentions(
        read_accepted_batch(spark, data_dir)
    )
    store.append_mentions(explode_mentions(annotated, ["report_id"]), run_id)
    is_new = F.col("run_id") == run_id
    return (
        store.mentions()
        .groupBy("report_id", "entity_type")
        .agg(
            F.count_if(~is_new).alias("n_earlier"), F.count_if(is_new).alias("n_added")
        )
    )


def append_classifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the saved model's predictions for incoming reports and return the new rows."""
    store = create_working_store(spark, data_dir)
    run_id = new_run_id()
    model = TfidfModel.load(data_dir, spark)
    predictions = model.transform(read_accepted_batch(spark, data_dir))
    store.append_predictions(predictions, run_id, model.classifier_type)
    stored_predictions = store.predictions()
    new_predictions = stored_predictions.filter(F.col("run_id") == run_id).select(
        "report_id",
        "classifier_type",
        "predicted_labels",
        "top_category",
        "prediction_confidence",
    )
    prediction_counts = stored_predictions.groupBy("report_id").agg(
        F.count("*").alias("n_stored")
    )
    return join_array_columns(new_predictions, "predicted_labels").join(
        prediction_counts, "report_id"
    )


def record_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record two external models' output as runs and join each prediction to its model metadata."""
    store = Store.create(spark, new_workspace_path(spark, "store"))
    store.upsert_accepted(read_accepted_batch(spark, data_dir))
    logits = read_table(spark, data_dir, "model_logits")
    categories = read_categories(spark, data_dir)
    for mode, model_name in {
        ZERO_SHOT: "outside-entailment",
        FINE_TUNED: "outside-encoder",
    }.items():
        record_model_run(store, logits, categories, model_name, mode)
    metrics_schema = (
        "model struct<model_name string, mode string, categories array<string>>"
    )
    model_runs = store.runs().withColumn(
        "model", F.from_json("metrics", metrics_schema)["model"]
    )
    return (
        store.predictions()
        .join(model_runs, "run_id")
        .selectExpr(
            "report_id",
            "model.mode AS model_mode",
            "model.model_name",
            "array_join(predicted_labels, ',') AS predicted_labels",
            "top_category",
            "prediction_confidence",
            "size(model.categories) AS n_categories",
            "array_join(model.categories, ', ') AS model_categories",
            "status AS run_status",
            "n_classified",
        )
    )


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate historical data to a new store, rejecting orphan rows, and reconcile row counts."""

    def read_audit_columns(location: str) -> dict[str, DataFrame]:
        store = Store(spark, location)
        return {
            "threat_reports": store.reports().selectExpr(
                "bigint(NULL) id", "created_at moment"
            ),
            "extracted_entities": store.mentions().selectExpr(
                "id", "extracted_at moment"
            ),
            "classifications": store.predictions().selectExpr(
                "id", "classified_at moment"
            ),
            "runs": store.runs().selectExpr("bigint(NULL) id", "started_at moment"),
        }

    target_dir = new_workspace_path(spark, "store")
    migration_counts = maintenance.migrate_store(spark, data_dir, target_dir)
    target_stats = {
        name: df.selectExpr(
            f"{migration_counts[name][0]}L AS n_written",
            f"{migration_counts[name][1]}L AS n_refused",
            "count(*) AS n_stored",
            "max(id) AS max_id",
            "max(moment) AS latest_at",
        )
        for name, df in read_audit_columns(target_dir).items()
    }
    source_counts = count_table_rows(**read_audit_columns(data_dir)).toDF(
        "table_name", "n_offered"
    )
    return source_counts.join(
        union_with_label("table_name", **target_stats), "table_name"
    )


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute missing and stale results, quarantine orphan rows and return a per-report summary."""
    store = create_working_store(spark, data_dir)
    model = TfidfModel.load(data_dir, spark)
    run_id = repair.repair_store(store, read_dictionary(spark, data_dir), model)
    is_new = F.col("run_id") == run_id
    combined = union_with_label(
        "part",
        report=store.reports().select("report_id"),
        finding=repair.repair_findings(store)
        .read()
        .select("report_id", "mention_state"),
        mention=store.mentions().select("report_id", is_new.alias("is_new_mention")),
        prediction=store.predictions().select("report_id", "run_id", "top_category"),
    )
    record_type = F.col("part")
    default_state = F.when(F.bool_or(record_type == "report"), "ok")
    return combined.groupBy("report_id").agg(
        F.coalesce(F.max("mention_state"), default_state).alias("mention_state"),
        F.count_if(record_type == "mention").alias("n_mentions"),
        F.count_if("is_new_mention").alias("n_new_mentions"),
        F.count_if(record_type == "prediction").alias("n_predictions"),
        F.max(F.when(is_new, F.col("top_category"))).alias("new_top_category"),
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate start and completion events into a table of runs, numbered newest first."""
    history = runs.run_history(Store(spark, data_dir).runs())
    return overwrite_table(history, new_workspace_path(spark, "history"), "runs")


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write tables with only each report's latest results and return the retained rows."""
    output_dir = new_workspace_path(spark, "compacted")
    compacted = maintenance.compact_history(Store(spark, data_dir), output_dir)
    output_columns = ["id", "run_id", "report_id"]
    return union_with_label(
        "table_name",
        extracted_entities=compacted.mentions().select(*output_columns),
        classifications=compacted.predictions().select(*output_columns),
    )


def backfill_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill actor and malware mentions using the current dictionary and return the new rows."""
    store = create_working_store(spark, data_dir)
    new_mentions = maintenance.backfill_names(store, read_dictionary(spark, data_dir))
    return new_mentions.select(
        "report_id", "entity_subtype", "start_pos", "end_pos", "entity_value"
    )


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all stored reports as JSON files and read them back."""
    output_dir = new_workspace_path(spark, "export")
    reporting.export_reports(spark, data_dir, output_dir)
    return flatten_reports(get_export_table(spark, output_dir).read())


def import_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and import archived export files, returning the parsed reports and invalid files."""
    workspace = new_workspace_path(spark, "import")
    unpack_files(read_table(spark, data_dir, "report_files"), f"{workspace}/files")
    reports, bad_files = ingestion.import_report_files(
        spark, f"{workspace}/files", workspace
    )
    combined = union_with_label(
        "status", ok=reports, bad_file=bad_files.selectExpr("file_name", "0 AS item_no")
    )
    decoded_file_name = F.url_decode("file_name").alias("file_name")
    return flatten_reports(
        combined.select(decoded_file_name, "item_no", "status", *REPORT_FIELDS)
    )
