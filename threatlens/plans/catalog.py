"""Registry of all plans by name, for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threatlens.plans import (
    classification,
    evaluation,
    extraction,
    features,
    integrity,
    intelligence,
    language_models,
    stix,
    storage,
    streams,
    summaries,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    storage,
    integrity,
    extraction,
    features,
    classification,
    language_models,
    evaluation,
    summaries,
    stix,
    intelligence,
    streams,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in PLAN_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
