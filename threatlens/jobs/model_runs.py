"""Store predictions from external language models as runs that record which model was used."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.ml.logits import THRESHOLDS, logit_predictions, model_settings
from threatlens.sources.store import Store, new_run_id
from threatlens.taxonomy import TRANSFORMER_CLASSIFIER


def record_model_run(
    store: Store,
    model_logits: DataFrame,
    categories: Sequence[str],
    model_name: str,
    mode: str,
    run_id: str | None = None,
) -> str:
    """Append predictions derived from the valid logits for ``mode`` and return the run id.

    Only deliveries that match a stored report are included. Reusing a ``run_id`` resumes that run.
    """
    if mode not in THRESHOLDS:
        raise ValueError(f"The mode must be one of {list(THRESHOLDS)}, not {mode!r}.")
    run_id = run_id or new_run_id()
    store.start_run(run_id, TRANSFORMER_CLASSIFIER)
    all_predictions = logit_predictions(
        model_logits.filter(F.col("model_mode") == mode), categories
    )
    report_keys = store.reports().select("delivery_id", "report_id")
    predictions = all_predictions.filter("status = 'ok'").join(
        report_keys, "delivery_id"
    )
    n_stored = store.append_predictions(predictions, run_id, TRANSFORMER_CLASSIFIER)
    settings = model_settings(model_name, mode, categories, THRESHOLDS[mode])
    store.complete_run(run_id, n_stored, n_stored, 0, {"model": settings})
    return run_id
