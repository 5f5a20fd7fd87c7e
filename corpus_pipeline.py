"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. All stages but the last preserve their input columns, including
extra ones. Every stage accepts duplicate ids and null values, and empty input gives empty output.
"""

import warnings
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.decontamination import drop_contaminated
from threatlens.llm.frames import limit_arrow_batches
from threatlens.llm.language_id import UNDETERMINED, LanguageProfiles
from threatlens.llm.minhash import MinHash
from threatlens.llm.near_duplicates import drop_near_duplicates
from threatlens.llm.queries import load_default_tokenizer, read_corpus
from threatlens.llm.repeated_passages import drop_repeated_passages
from threatlens.session import new_workspace_path


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Set ``lang`` to the detected language and keep only documents in the requested languages.

    Language profiles are fitted on the existing ``lang`` labels, and all fitted languages are kept
    by default. Null texts and texts without letters are dropped. Unlabeled rows are classified like
    any other. If no row has a label, detection is skipped with a warning and all texts containing a
    letter are kept as ``und``. Requesting a language with no training data raises ``ValueError``.
    """
    limit_arrow_batches(spark)
    profiles = LanguageProfiles.fit(docs)
    unknown_languages = set(languages or ()) - set(profiles.languages)
    if profiles.languages and not unknown_languages or docs.isEmpty():
        return profiles.keep_recognized(docs, languages, label="lang")
    if unknown_languages:
        raise ValueError(
            f"No document with letters is labeled as any of {sorted(unknown_languages)}."
        )
    warnings.warn(
        "No document with letters has a language, so none is identified.", stacklevel=2
    )
    return docs.filter(docs["text"].rlike(r"\p{L}")).withColumn(
        "lang", F.lit(UNDETERMINED)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 200+ bytes, drop texts left blank and recompute ``n_chars``."""
    deduplicated_df = drop_repeated_passages(docs, min_bytes=200)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), window_words=10
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. A null text has no tokens."""
    encoded_df = load_default_tokenizer().encode(docs)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Collection[str] | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    If ``languages`` is given, only documents detected as one of those languages are kept.
    """
    workspace = new_workspace_path(spark, "corpus")
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        options = {"languages": languages} if stage is keep_known_languages else {}
        stage(spark, docs, sf_dir, **options).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
