"""Extract mentions of actors, malware, techniques and indicators as one array per text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions.arrays import typed_literal, let, string_array_literal
from threatlens.functions.iocs import deduplicate_iocs, find_ioc_matches
from threatlens.functions.patterns import IOC_TYPES, SearchPattern
from threatlens.functions.spans import find_spans
from threatlens.taxonomy import (
    ENTITY_GROUPS,
    SUBTYPE_TO_GROUP,
    IOC_GROUP,
    IOC_PREFIX,
    IOC_SUBTYPES,
    TECHNIQUE,
    UNKNOWN_TECHNIQUE,
)


def find_mentions(
    text: Column | str, patterns: Mapping[str, SearchPattern], technique_names: Column
) -> Column:
    """Return all matches of ``patterns``, which are keyed by subtype, in the mention schema.

    The value is the matched text, unmodified. Techniques are formatted as ``<id> (<name>)``, with
    the name looked up in the ``technique_names`` map, but their offsets cover only the id.
    """
    group_by_subtype = typed_literal(SUBTYPE_TO_GROUP, "map<string,string>")

    def to_mention(span: Column) -> Column:
        subtype, value = span["kind"], span["value"]
        name = F.nvl(F.try_element_at(technique_names, value), F.lit(UNKNOWN_TECHNIQUE))
        technique_value = F.concat(value, F.lit(" ("), name, F.lit(")"))
        return F.struct(
            F.nvl(F.try_element_at(group_by_subtype, subtype), F.lit(IOC_GROUP)).alias(
                "entity_type"
            ),
            subtype.alias("entity_subtype"),
            F.when(subtype == TECHNIQUE, technique_value)
            .otherwise(value)
            .alias("entity_value"),
            span["start"].alias("start_pos"),
            span["end"].alias("end_pos"),
        )

    return F.transform(find_spans(text, patterns), to_mention)


def extract_iocs_using_mentions(text: Column | str, mentions: Column | str) -> Column:
    """Like ``extract_iocs``, but reuse ``mentions`` to skip most regex searches.

    ``mentions`` must have been extracted from ``text`` for all subtypes.
    """
    subtypes = [TECHNIQUE, *IOC_SUBTYPES]
    covered_types = [subtype.removeprefix(IOC_PREFIX) for subtype in subtypes]

    def get_raw_values(subtype: Column) -> Column:
        values = F.filter(mentions, lambda m: m.entity_subtype == subtype)[
            "entity_value"
        ]
        return F.transform(values, lambda value: F.substring_index(value, " ", 1))

    reused_matches = F.map_from_arrays(
        string_array_literal(covered_types),
        F.transform(string_array_literal(subtypes), get_raw_values),
    )
    remaining_matches = find_ioc_matches(
        text, [name for name in IOC_TYPES if name not in covered_types]
    )
    return deduplicate_iocs(F.map_concat(reused_matches, remaining_matches))


def group_mentions(mentions: Column) -> Column:
    """Map each of the four entity groups to a possibly empty array of its mentions."""
    groups = string_array_literal(ENTITY_GROUPS)

    def split_by_group(all_mentions: Column) -> Column:
        return F.transform(
            groups,
            lambda group: F.filter(all_mentions, lambda m: m.entity_type == group),
        )

    return F.map_from_arrays(groups, let(mentions, split_by_group))


def distinct_values(mentions: Column) -> Column:
    """Return the distinct entity values of ``mentions``, sorted by code point."""
    return F.sort_array(F.array_distinct(mentions["entity_value"]))


def summarize_mentions(mentions: Column) -> Column:
    """Map each non-empty entity group to its sorted distinct values."""
    non_empty_groups = F.map_filter(
        group_mentions(mentions), lambda _, group: F.size(group) > 0
    )
    return F.transform_values(non_empty_groups, lambda _, group: distinct_values(group))
