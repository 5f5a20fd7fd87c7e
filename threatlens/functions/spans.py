"""Find the offsets of all regex matches, which Spark has no built-in function for."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatlens.functions.arrays import typed_literal, let, prefix_sums
from threatlens.functions.patterns import SearchPattern

# Both control characters count as whitespace, so replacing one with the other affects no match.
_MATCH_DELIMITER = "\x1f"
_DELIMITER_REPLACEMENT = "\x1e"


def find_spans(text: Column | str, patterns: Mapping[str, SearchPattern]) -> Column:
    """Apply each pattern independently and return matches as ``struct<kind, value, start, end>``.

    ``kind`` is the pattern's key. Offsets are zero-based, end-exclusive and counted in code points.
    They are computed by wrapping each match in delimiters, splitting the text on the delimiter and
    taking prefix sums of the piece lengths.
    """
    pattern_metadata = typed_literal(
        [{"kind": kind, "needs": pattern.needs} for kind, pattern in patterns.items()],
        "array<struct<kind:string,needs:string>>",
    )

    def search_all(sanitized_text: Column) -> Column:
        delimited_texts = F.array(
            *[
                _delimit_matches(sanitized_text, pattern)
                for pattern in patterns.values()
            ]
        )
        splits = F.zip_with(pattern_metadata, delimited_texts, _split_on_delimiter)
        with_matches = F.filter(splits, lambda cut: F.size(cut["pieces"]) > 1)
        return F.flatten(F.transform(with_matches, _pieces_to_spans))

    return let(
        F.replace(
            F.nvl(text, F.lit("")),
            F.lit(_MATCH_DELIMITER),
            F.lit(_DELIMITER_REPLACEMENT),
        ),
        search_all,
    )


def _delimit_matches(text: Column, pattern: SearchPattern) -> Column:
    delimited = F.regexp_replace(
        text, pattern.regex, f"{_MATCH_DELIMITER}$0{_MATCH_DELIMITER}"
    )
    return (
        F.when(F.contains(text, F.lit(pattern.needs)), delimited)
        if pattern.needs
        else delimited
    )


def _split_on_delimiter(label: Column, fenced: Column) -> Column:
    """Split the delimited text into a ``pieces`` field that alternates gap, match, ..., gap."""
    return label.withField("pieces", F.split(fenced, _MATCH_DELIMITER))


def _pieces_to_spans(cut: Column) -> Column:
    pieces = cut["pieces"]

    def build_spans(offsets: Column) -> Column:
        def build_span(i: Column) -> Column:
            return F.struct(
                cut["kind"].alias("kind"),
                pieces[i].alias("value"),
                offsets[i].alias("start"),
                offsets[i + 1].alias("end"),
            )

        match_indices = F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2))
        return F.transform(
            F.filter(match_indices, lambda i: F.contains(pieces[i], cut["needs"])),
            build_span,
        )

    return let(
        prefix_sums(F.transform(pieces, lambda piece: F.length(piece))), build_spans
    )
