"""Clean report text while preserving its indicators."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions.arrays import let
from threatlens.functions.iocs import PLAIN_WORD_PATTERN
from threatlens.functions.patterns import (
    IOC_PATTERNS,
    IOC_TYPES,
    WHITESPACE,
    WORD_CHARACTERS,
    build_ioc_pattern,
)
from threatlens.functions.spans import find_spans

URL_MASK = "[URL]"

_TYPES_WITH_LETTERS = [name for name in IOC_TYPES if name not in ("ipv4", "ipv4_port")]
_STANDALONE_ID_PATTERN = (
    rf"\A\(?(?:{IOC_PATTERNS['mitre_technique']}|{IOC_PATTERNS['cve']})[).,;:]*\z"
)


@dataclass(frozen=True)
class CleaningOptions:
    """Flags for the ``clean_text`` steps, listed in the order they are applied."""

    collapse_whitespace: bool = True
    lowercase: bool = True
    mask_urls: bool = False
    strip_special_chars: bool = False


def clean_text(
    text: Column | str, options: CleaningOptions = CleaningOptions()
) -> Column:
    """Apply the enabled cleaning steps and trim the result. Null becomes an empty string."""
    cleaned = F.nvl(text, F.lit(""))
    if options.collapse_whitespace:
        cleaned = normalize_whitespace(cleaned)
    if options.lowercase:
        cleaned = lowercase_except_iocs(cleaned)
    if options.mask_urls:
        cleaned = mask_urls(cleaned)
    if options.strip_special_chars:
        cleaned = strip_special_chars(cleaned)
    return F.trim(cleaned) if options.collapse_whitespace else trim_whitespace(cleaned)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim the result."""
    is_printable = F.regexp_like(text, F.lit(r"\A(?>\p{Print}*)\z"))
    needs_collapsing = F.contains(text, F.lit("  ")) | ~is_printable
    collapsed = F.regexp_replace(text, rf"(?! ?\p{{Graph}})[{WHITESPACE}]+", " ")
    return F.trim(F.coalesce(F.when(needs_collapsing, collapsed), text))


def trim_whitespace(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends; Spark's ``trim`` removes only spaces."""
    space = f"[{WHITESPACE}]"
    return F.regexp_replace(text, rf"\A{space}+|(?<!{space}){space}++\z", "")


def lowercase_except_iocs(text: Column | str) -> Column:
    """Lowercase all characters except those inside an indicator match.

    Indicators never contain spaces, so the text is processed word by word. The full pattern search
    runs only on the few words whose uppercase letters might belong to an indicator.
    """

    def lowercase_word(word: Column) -> Column:
        lowered = F.lower(word)
        return (
            F.when(lowered == word, word)
            .when(word.rlike(rf"\A{PLAIN_WORD_PATTERN}\z"), lowered)
            .when(word.rlike(_STANDALONE_ID_PATTERN), word)
            .otherwise(_lowercase_between_matches(word))
        )

    return F.array_join(F.transform(F.split(text, " "), lowercase_word), " ")


def mask_urls(text: Column | str) -> Column:
    """Replace each URL, including trailing punctuation, with ``[URL]``."""
    return F.regexp_replace(text, build_ioc_pattern("url").regex, URL_MASK)


def strip_special_chars(text: Column | str) -> Column:
    """Keep only letters, numbers, underscores, whitespace and ``. - : /``."""
    return F.regexp_replace(
        text, rf"(?![\w ])[^{WORD_CHARACTERS}{WHITESPACE}.\-:/]", ""
    )


def token_count(text: Column | str, only_spaces: bool = False) -> Column:
    """Count whitespace-separated tokens, returning 0 for null or blank text.

    Set ``only_spaces`` for a faster count when the text has no whitespace other than spaces.
    """
    tokens = F.split(F.nvl(text, F.lit("")), " " if only_spaces else f"[{WHITESPACE}]")
    return F.size(F.array_remove(tokens, ""))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or all whitespace. Returns null for null text."""
    return ~text.rlike(f"[^{WHITESPACE}]")


def _lowercase_between_matches(word: Column) -> Column:
    """Lowercase the segments outside any match, in linear time even for a long indicator list."""

    def rebuild_word(parts: Column) -> Column:
        chars = parts["letters"]
        boundaries = parts["cuts"]

        def build_segment(end: Column, index: Column) -> Column:
            starts = F.array_repeat(boundaries[index], end - boundaries[index])
            segment = F.array_join(
                F.transform(starts, lambda start, i: chars[start + i]), ""
            )
            return F.when(index % 2 == 0, F.lower(segment)).otherwise(segment)

        return F.array_join(
            F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_segment), ""
        )

    return let(
        F.struct(
            F.split(word, "").alias("letters"), _match_boundaries(word).alias("cuts")
        ),
        rebuild_word,
    )


def _match_boundaries(word: Column) -> Column:
    """Return the sorted start and end offsets of the word and of its merged match intervals."""
    matches = find_spans(
        word, {name: build_ioc_pattern(name) for name in _TYPES_WITH_LETTERS}
    )
    offsets = F.transform(
        matches, lambda match: F.sequence(match["start"], match["end"] - 1)
    )

    def find_boundaries(covered: Column) -> Column:
        shifted = F.transform(covered, lambda offset: offset + 1)
        starts = F.array_except(covered, shifted)
        ends = F.array_except(shifted, covered)
        return F.sort_array(F.concat(F.array(F.lit(0), F.length(word)), starts, ends))

    return let(F.flatten(offsets), find_boundaries)
