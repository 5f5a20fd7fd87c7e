"""Explicit schemas for the input, lookup and store tables. Timestamps are timezone-naive UTC."""

REPORT_FIELDS = (
    "report_id",
    "timestamp",
    "title",
    "text",
    "category",
    "labels",
    "severity",
    "confidence",
    "source",
    "tlp",
)

_REPORT_CONTENT_SCHEMA = (
    "title string, text string, category string, labels array<string>, severity string, "
    "confidence double, source string, tlp string"
)

REPORT_SCHEMA = f"report_id string, timestamp timestamp_ntz, {_REPORT_CONTENT_SCHEMA}"
DELIVERY_SCHEMA = (
    "delivery_id bigint, received_at timestamp_ntz, "
    f"report_id string, timestamp string, {_REPORT_CONTENT_SCHEMA}"
)
ACCEPTED_DELIVERY_SCHEMA = (
    f"delivery_id bigint, received_at timestamp_ntz, {REPORT_SCHEMA}"
)
REJECTED_DELIVERY_SCHEMA = f"{DELIVERY_SCHEMA}, reason string"
MENTION_SCHEMA = "entity_type string, entity_subtype string, entity_value string, start_pos int, end_pos int"
PREDICTION_SCHEMA = (
    "predicted_labels array<string>, probabilities map<string,double>, top_category string, "
    "prediction_confidence double"
)
ANNOTATIONS_SCHEMA = (
    "cleaned_text string, iocs map<string,array<string>>, token_count int, ioc_count int, "
    f"mentions array<struct<{MENTION_SCHEMA}>>"
)

TABLE_SCHEMAS = {
    "report_feed": DELIVERY_SCHEMA,
    "report_files": "file_name string, content string",
    "stix_bundles": "fetch_id bigint, fetched_at timestamp_ntz, body string",
    "pages": "page_id bigint, url string, html string",
    "model_logits": (
        "delivery_id bigint, model_mode string, logits array<double>, contra_logits array<double>"
    ),
    "entity_names": "name string, kind string",
    "techniques": "technique_id string, name string",
    "categories": "category string, label_index bigint, description string",
    "model_terms": "term string, idf double, weights array<double>",
    "threat_reports": (
        f"{REPORT_SCHEMA}, cleaned_text string, token_count int, ioc_count int, "
        "created_at timestamp_ntz, delivery_id bigint"
    ),
    "extracted_entities": (
        f"id bigint, run_id string, report_id string, {MENTION_SCHEMA}, confidence double, "
        "extracted_at timestamp_ntz, backfill_id string"
    ),
    "classifications": (
        "id bigint, run_id string, report_id string, classifier_type string, "
        "predicted_labels array<string>, probabilities string, top_category string, "
        "prediction_confidence double, classified_at timestamp_ntz"
    ),
    "run_events": (
        "run_id string, event_type string, event_at timestamp_ntz, classifier_type string, "
        "n_reports bigint, n_classified bigint, n_entities bigint, metrics string"
    ),
}
