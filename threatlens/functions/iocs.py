"""Extract indicators of compromise (IOCs) from free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions.arrays import let, string_array_literal
from threatlens.functions.patterns import IOC_TYPES, build_ioc_pattern

# Matches words that cannot be IOCs: letters only, and shorter than the shortest hash.
PLAIN_WORD_PATTERN = r"\p{Alpha}{1,31}+[.,]?+"


def find_ioc_matches(text: Column | str, types: Sequence[str] = IOC_TYPES) -> Column:
    """Map each IOC type to all its matches in order of appearance. Null text has no matches.

    Types are matched independently, so an address with a port matches two types. No IOC contains
    a space, so plain words are removed in one initial pass to shorten the input to each regex.
    """
    filtered_text = F.regexp_replace(
        F.nvl(text, F.lit("")), f" (?:{PLAIN_WORD_PATTERN} ){{1,64}}+", " "
    )

    def match_all_types(candidate_text: Column) -> Column:
        return F.array(
            *[_find_matches_of_type(candidate_text, ioc_type) for ioc_type in types]
        )

    return F.map_from_arrays(
        string_array_literal(types), let(filtered_text, match_all_types)
    )


def extract_iocs(text: Column | str, types: Sequence[str] = IOC_TYPES) -> Column:
    """Map each IOC type found in the text to its distinct values, sorted by code point."""
    return deduplicate_iocs(find_ioc_matches(text, types))


def deduplicate_iocs(matches: Column) -> Column:
    """Deduplicate and sort the values from ``find_ioc_matches``, dropping types with no matches."""
    non_empty = F.map_filter(matches, lambda _, values: F.size(values) > 0)
    return F.transform_values(
        non_empty, lambda _, values: F.sort_array(F.array_distinct(values))
    )


def ioc_count(iocs: Column | str) -> Column:
    """Count the values in a map from ``extract_iocs``."""
    return F.size(F.flatten(F.map_values(iocs)))


def format_iocs(iocs: Column | str) -> Column:
    """Flatten a map from ``extract_iocs`` into ``type=value`` strings, sorted by type and value."""

    def format_entry(entry: Column) -> Column:
        return F.transform(
            entry["value"], lambda value: F.concat_ws("=", entry["key"], value)
        )

    return F.flatten(F.transform(F.sort_array(F.map_entries(iocs)), format_entry))


def _find_matches_of_type(text: Column, ioc_type: str) -> Column:
    pattern = build_ioc_pattern(ioc_type)
    matches = F.regexp_extract_all(text, F.lit(pattern.regex), 0)
    if not pattern.needs:
        return matches
    valid_matches = F.filter(matches, lambda match: match.contains(pattern.needs))
    return F.when(text.contains(pattern.needs), valid_matches).otherwise(
        string_array_literal([])
    )
