"""Strict JVM-side parsing of small JSON documents whose fields may have any type."""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions.arrays import let

_END_SENTINEL = uuid.uuid4().hex


def parse_json_document(text: Column | str) -> Column:
    """Parse text as a variant, or return null unless it is exactly one JSON value Spark accepts.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    text is wrapped in an array with a sentinel, which is only the second element if nothing
    follows the value.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )

    def unwrap(parsed: Column) -> Column:
        is_complete = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return F.when(is_complete, F.try_variant_get(parsed, "$[0]", "variant"))

    return let(wrapped, unwrap)


def field(document: Column | str, name: str, data_type: str = "string") -> Column:
    """Extract a top-level field, or null if it is missing or cannot be cast to ``data_type``.

    A ``double`` field must be a JSON number; strings and booleans are not coerced.
    """
    if data_type == "double":
        return F.to_json(field(document, name, "variant")).try_cast("double")
    return F.try_variant_get(document, f"$.{name}", data_type)
