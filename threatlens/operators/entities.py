"""Entity extraction with dictionaries of any size."""

from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens import taxonomy
from threatlens.functions.arrays import typed_literal
from threatlens.functions.iocs import find_ioc_matches
from threatlens.functions.mentions import distinct_values, find_mentions, group_mentions
from threatlens.functions.patterns import (
    WORD_CHARACTERS,
    SearchPattern,
    build_ioc_pattern,
    build_name_pattern,
    build_row_name_pattern,
)
from threatlens.operators.scaling import (
    TEXT_DIGEST,
    collect_bounded,
    join_by_text,
    join_skewed,
    require_batch,
    text_digest,
    top_n_per_group,
)
from threatlens.taxonomy import ALL_SUBTYPES, IOC_PREFIX, NAME_SUBTYPES, TECHNIQUE

MAX_INLINE_NAMES = 20_000
MAX_INLINE_TECHNIQUES = 2_000


class EntityDictionary:
    """Entity lookup tables: ``names`` (name, kind) and ``techniques`` (technique_id, name).

    A table within its size limit is inlined into the expression, so extraction is a single
    projection. A larger table is joined to the texts, and each text is searched only for its
    candidate entries. Both strategies produce the same mentions. Streams must be processed per
    micro-batch in a ``StreamJob``.
    """

    def __init__(
        self,
        names: DataFrame,
        techniques: DataFrame,
        max_inline_names: int = MAX_INLINE_NAMES,
        max_inline_techniques: int = MAX_INLINE_TECHNIQUES,
    ):
        self.names = names.select("name", "kind")
        self.techniques = techniques.select("technique_id", "name")
        self._max_inline_names = max_inline_names
        self._max_inline_techniques = max_inline_techniques

    @classmethod
    def well_known(cls, spark: SparkSession) -> "EntityDictionary":
        """Build a starter dictionary of publicly reported actors, malware and techniques."""

        def create_df(entries: Mapping[str, str], *columns: str) -> DataFrame:
            return spark.createDataFrame(
                pa.table([list(entries), list(entries.values())], columns)
            )

        name_to_kind = dict.fromkeys(taxonomy.WELL_KNOWN_ACTORS, taxonomy.ACTOR)
        name_to_kind |= dict.fromkeys(taxonomy.WELL_KNOWN_MALWARE, taxonomy.MALWARE)
        techniques = create_df(taxonomy.WELL_KNOWN_TECHNIQUES, "technique_id", "name")
        return cls(create_df(name_to_kind, "name", "kind"), techniques)

    def with_mentions(
        self, df: DataFrame, text: str = "text", subtypes: Sequence[str] = ALL_SUBTYPES
    ) -> DataFrame:
        """Add the ``mentions`` array column, ordered by subtype and then by position.

        Subtypes are matched independently, so mentions may overlap. ``subtypes`` accepts
        ``ioc_<type>`` for any of the ten indicator types.
        """
        require_batch(df)
        name_patterns = {}
        technique_names = typed_literal({}, "map<string,string>")
        if set(subtypes) & set(NAME_SUBTYPES):
            df, name_patterns = self._attach_names(df, text)
        if TECHNIQUE in subtypes:
            df, technique_names = self._attach_techniques(df, text)
        patterns = {
            subtype: name_patterns.get(subtype)
            or build_ioc_pattern(subtype.removeprefix(IOC_PREFIX))
            for subtype in subtypes
        }
        mentions_df = df.withColumn(
            "mentions", find_mentions(text, patterns, technique_names)
        )
        return mentions_df.drop("_names", "_techniques")

    @cached_property
    def _inline_searches(self) -> dict[str, SearchPattern] | None:
        table = collect_bounded(self.names, self._max_inline_names)
        if table is None:
            return None
        rows = table.to_pylist()
        return {
            kind: build_name_pattern(row["name"] for row in rows if row["kind"] == kind)
            for kind in NAME_SUBTYPES
        }

    @cached_property
    def _inline_techniques(self) -> dict[str, str] | None:
        table = collect_bounded(self.techniques, self._max_inline_techniques)
        return None if table is None else dict(zip(*table.to_pydict().values()))

    def _attach_names(
        self, df: DataFrame, text: str
    ) -> tuple[DataFrame, dict[str, SearchPattern]]:
        if self._inline_searches is not None:
            return df, self._inline_searches
        words = df.select(text_digest(text), F.explode(_words(text)).alias("word"))
        names_by_kind = [
            F.collect_set(F.when(F.col("kind") == kind, F.col("name"))).alias(kind)
            for kind in NAME_SUBTYPES
        ]
        candidates = join_skewed(words, self._names_by_rarest_word(), "word")
        names_per_text = candidates.groupBy(TEXT_DIGEST).agg(
            F.struct(*names_by_kind).alias("_names")
        )
        patterns = {
            kind: build_row_name_pattern(F.col("_names")[kind])
            for kind in NAME_SUBTYPES
        }
        return join_by_text(df, text, names_per_text), patterns

    def _attach_techniques(self, df: DataFrame, text: str) -> tuple[DataFrame, Column]:
        if self._inline_techniques is not None:
            return df, typed_literal(self._inline_techniques, "map<string,string>")
        ids = F.explode(find_ioc_matches(text, [TECHNIQUE])[TECHNIQUE]).alias(
            "technique_id"
        )
        matched = join_skewed(
            df.select(text_digest(text), ids), self.techniques, "technique_id"
        )
        names = F.map_from_entries(F.collect_set(F.struct("technique_id", "name")))
        techniques_per_text = matched.groupBy(TEXT_DIGEST).agg(
            names.alias("_techniques")
        )
        return join_by_text(df, text, techniques_per_text), F.col("_techniques")

    def _names_by_rarest_word(self) -> DataFrame:
        """Key each name by its rarest word: every match contains it, and it is the most selective."""
        words = self.names.distinct().withColumn("word", F.explode(_words("name")))
        words_with_counts = join_skewed(words, words.groupBy("word").count(), "word")
        return top_n_per_group(
            words_with_counts, ["name", "kind"], ["count", "word"]
        ).drop("count")


def explode_mentions(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode the ``mentions`` column into one row per mention, retaining ``keep_cols``."""
    # With a non-outer inline, Spark would infer a filter and evaluate the extraction twice.
    return df.select(*keep_cols, F.inline_outer("mentions")).filter(
        "entity_value IS NOT NULL"
    )


def entity_summary(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Summarize ``mentions`` as distinct values and counts per input row and non-empty entity group."""
    groups = F.explode(group_mentions(F.col("mentions"))).alias(
        "entity_type", "members"
    )
    return (
        df.select(*keep_cols, groups)
        .filter("size(members) > 0")
        .select(
            *keep_cols,
            "entity_type",
            distinct_values(F.col("members")).alias("entity_values"),
            F.size("entity_values").alias("n_values"),
            F.size("members").alias("n_mentions"),
        )
    )


def _words(text: str) -> Column:
    normalized = F.lower(F.upper(F.regexp_replace(text, f"[^{WORD_CHARACTERS}]+", " ")))
    return F.array_distinct(F.split(normalized, " "))
