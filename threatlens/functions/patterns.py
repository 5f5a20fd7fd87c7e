"""Regular expressions for indicators and dictionary names, in the Java syntax that Spark uses."""

import itertools
import os
import re
import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base patterns for the ten indicator types. \b and \s are intended to be Unicode-aware.
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d\d?)"
IOC_PATTERNS = {
    "ipv4": rf"\b(?:{_OCTET}\.){{3}}{_OCTET}\b",
    "ipv4_port": rf"\b(?:{_OCTET}\.){{3}}{_OCTET}:\d{{1,5}}\b",
    "domain": (
        r"\b(?:[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?\.){1,126}"
        r"(?:com|net|org|gov|mil|edu|xyz|info|cc|top|io|ru|cn)\b"
    ),
    "url": r'https?://[^\s<>"{}|\\^`\[\]]+',
    "sha256": r"\b[a-fA-F0-9]{64}\b",
    "sha1": r"\b[a-fA-F0-9]{40}\b",
    "md5": r"\b[a-fA-F0-9]{32}\b",
    "cve": r"CVE-\d{4}-\d{4,7}",
    "email": r"\b[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\b",
    "mitre_technique": r"\bT\d{4}(?:\.\d{3})?\b",
}
IOC_TYPES = tuple(IOC_PATTERNS)

# Java's built-in \s is ASCII-only, and its \b treats combining marks as letters.
WHITESPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Java lookbehinds step by code point only if the pattern contains one above U+FFFF (a letter here).
_WORD_CHAR_CLASS = f"[{WORD_CHARACTERS}\U00010000]"
_WORD_BOUNDARY = f"(?:(?<!{_WORD_CHAR_CLASS})(?={_WORD_CHAR_CLASS})|(?<={_WORD_CHAR_CLASS})(?!{_WORD_CHAR_CLASS}))"
_NAME_START = f"(?<!{_WORD_CHAR_CLASS})(?iu:"
_NAME_END = f")(?!{_WORD_CHAR_CLASS})"
_NEVER_MATCH = "(?!)"

# Cheap assertions that hold at the start of every match, so most positions skip the boundary check.
_PREFILTER_LOOKAHEADS = {
    "ipv4": r"(?=\d\d?\d?\.)",
    "ipv4_port": r"(?=\d\d?\d?\.)",
    "domain": r"(?<!\w)(?=[\w-]{1,63}+\.\w)",
    "sha256": r"(?=\p{XDigit}\p{XDigit}\p{XDigit})(?<!\w)",
    "sha1": r"(?=\p{XDigit}\p{XDigit}\p{XDigit})(?<!\w)",
    "md5": r"(?=\p{XDigit}\p{XDigit}\p{XDigit})(?<!\w)",
    "email": r"(?!(?<=\w)\w)(?=[^ @]{1,64}+[^ ])",
    "mitre_technique": "(?=T)",
}

# A long run of local-part characters with no address would be rescanned from each word boundary in
# quadratic time. This alternative consumes the run, and the match is dropped because it has no "@".
_SKIP_LONG_LOCAL_PART = r"|\b[a-zA-Z0-9._%+-]{64,}"


@dataclass(frozen=True)
class SearchPattern:
    """A Java regex with an optional required substring.

    Only matches that contain ``needs`` are kept, so texts without it are skipped.
    """

    regex: str | Column
    needs: str = ""


def build_ioc_pattern(ioc_type: str) -> SearchPattern:
    """Build the search pattern for one of ``IOC_TYPES``."""
    if ioc_type not in IOC_PATTERNS:
        raise ValueError(
            f"Unknown indicator type {ioc_type!r}; choose from {IOC_TYPES}."
        )
    base_regex = IOC_PATTERNS[ioc_type]
    required_substring = ""
    if ioc_type == "email":
        base_regex = base_regex + _SKIP_LONG_LOCAL_PART
        required_substring = "@"
    regex = base_regex.replace(r"\b", _WORD_BOUNDARY).replace(r"\s", WHITESPACE)
    if ioc_type in _PREFILTER_LOOKAHEADS:
        regex = f"{_PREFILTER_LOOKAHEADS[ioc_type]}(?:{regex})"
    return SearchPattern(regex, required_substring)


def build_name_pattern(names: Iterable[str]) -> SearchPattern:
    """Build a case-insensitive, whole-word pattern for ``names`` that prefers the longest match.

    The regex is structured as a prefix trie, so the matching cost per character of text is nearly
    independent of the number of names.
    """
    folded_names = sorted({"".join(map(_fold_case, name)) for name in names if name})
    if not folded_names:
        return SearchPattern(_NEVER_MATCH)
    return SearchPattern(
        _build_name_prefilter(folded_names)
        + _NAME_START
        + _build_trie_regex(folded_names)
        + _NAME_END
    )


def build_row_name_pattern(names: Column) -> SearchPattern:
    """Like ``build_name_pattern``, but for an array column of names that varies per row."""
    names_with_length = F.transform(
        names, lambda name: F.struct(F.length(name), name.alias("name"))
    )
    escaped_names = F.transform(
        F.sort_array(names_with_length, asc=False),
        lambda entry: F.regexp_replace(entry["name"], r"\p{Punct}", r"\\$0"),
    )
    alternation = F.when(F.size(names) > 0, F.array_join(escaped_names, "|")).otherwise(
        _NEVER_MATCH
    )
    return SearchPattern(F.concat(F.lit(_NAME_START), alternation, F.lit(_NAME_END)))


def _fold_case(character: str) -> str:
    """Case-fold to a single character, consistent with Java's case-insensitive matching."""
    upper = character.upper()
    return (upper if len(upper) == 1 else character).lower()[0]


def _build_name_prefilter(names: list[str]) -> str:
    """Build a lookahead that rejects, per leading position, common characters no name has there."""
    common_chars = string.ascii_letters + string.digits + " "
    chars_by_position = map(set, zip(*names))
    excluded_chars = (
        "".join(c for c in common_chars if c.lower() not in present)
        for present in chars_by_position
    )
    return (
        "(?=" + "".join(rf"[^\x1f{characters}]" for characters in excluded_chars) + ")"
    )


def _build_trie_regex(names: list[str]) -> str:
    """Build a trie regex that tries longer names first. ``names`` must be sorted and distinct."""
    prefix = os.path.commonprefix(names)
    suffixes = [name[len(prefix) :] for name in names if name != prefix]
    if not suffixes:
        return re.escape(prefix)
    branches = itertools.groupby(suffixes, key=lambda suffix: suffix[0])
    alternation = "|".join(_build_trie_regex(list(branch)) for _, branch in branches)
    return f"{re.escape(prefix)}(?:{alternation}){'?' if names[0] == prefix else ''}"
