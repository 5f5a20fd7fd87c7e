"""Queries that run each operator on a full table and return compact results for auditing."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatlens.llm.alignment import align_tokens
from threatlens.llm.bpe import BpeTokenizer
from threatlens.llm.centroids import CentroidModel, cluster_inertias
from threatlens.llm.decontamination import find_contamination
from threatlens.llm.frames import limit_arrow_batches
from threatlens.llm.hidden_markov import HiddenMarkovModel
from threatlens.llm.language_id import LanguageProfiles
from threatlens.llm.main_text import extract_main_text
from threatlens.llm.minhash import MinHash
from threatlens.llm.near_duplicates import assign_near_duplicate_groups
from threatlens.llm.quality import LanguageReferences
from threatlens.llm.quality_classifier import QualityClassifier
from threatlens.llm.repeated_passages import remove_repeated_bytes
from threatlens.llm.sentence_pieces import PieceTokenizer
from threatlens.llm.warc import WebArchive
from threatlens.session import checkpoint, new_workspace_path
from threatlens.sources.files import FileSystem

_MIN_SPLIT_BYTES = 4 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Limit the Arrow batch size and read a table from ``data_dir``.

    Tables too small to split are repartitioned across all cores.
    """
    limit_arrow_batches(spark)
    path = f"{data_dir}/{table_name}.parquet"
    cores = spark.sparkContext.defaultParallelism
    is_small = FileSystem(spark, path).size(path) < cores * _MIN_SPLIT_BYTES
    return (
        spark.read.parquet(path).repartition(cores)
        if is_small
        else spark.read.parquet(path)
    )


def load_default_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the 50,257-token byte-level BPE from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BpeTokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))


def load_default_piece_tokenizer(tokenizer_dir: str | None = None) -> PieceTokenizer:
    """Load the 32,000-token SentencePiece BPE from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return PieceTokenizer.from_file(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity of 0.85 over three-word shingles."""
    return assign_near_duplicate_groups(
        _read_texts(spark, data_dir), MinHash(shingle_words=3, threshold=0.85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model fit on 80% of the corpus."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _held_out_flag(1, of=5))
    return HiddenMarkovModel.fit(docs.filter("NOT held_out")).score(docs)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize each document's result."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles fit on 75% of the corpus."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", _held_out_flag(2, of=4), "text", "lang"
    )
    return LanguageProfiles.fit(docs.filter("NOT held_out")).identify(docs.drop("lang"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check that they are typical for its language."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    return LanguageReferences.fit(docs).judge(docs).drop("lang")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, look up every URL in the index, and summarize the records read back."""
    pages = read_corpus(spark, data_dir, "pages")
    archive = WebArchive(spark, new_workspace_path(spark, "archive"))
    archive.write(pages)
    return archive.read(archive.index.find(pages)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        _read_texts(spark, data_dir), benchmark, window_words=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    token_ids = F.col("token_ids").cast("array<string>")
    return (
        load_default_tokenizer()
        .round_trip(_read_texts(spark, data_dir))
        .select(
            "doc_id",
            F.size("token_ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(token_ids, ","), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on 80% of the labels."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", _held_out_flag(0, of=5))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_held_out_flag(0, of=5)
    )
    return QualityClassifier.fit(docs, labels).score(docs, threshold=0.3)


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level BPE tokens with its SentencePiece tokens."""
    aligned = align_tokens(
        _read_texts(spark, data_dir),
        load_default_tokenizer(),
        load_default_piece_tokenizer(),
    )
    groups_sha256 = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return (
        aligned.per_document().withColumn("groups_sha256", groups_sha256).drop("groups")
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to one of 16 clusters after three k-means iterations and report inertia."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = CentroidModel.fit(
        vectors, dimensions=64, clusters=16, rounds=3, scale=64, seed=1
    )
    assignments = checkpoint(model.assign(vectors))
    inertias = checkpoint(cluster_inertias(assignments))
    total_inertia = inertias.agg(F.sum("cluster_inertia")).first()[0]
    serialized_centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    cluster_stats = inertias.join(model.table(spark), "cluster").select(
        "cluster",
        "cluster_inertia",
        F.lit(total_inertia).cast("long").alias("inertia"),
        F.sha2(serialized_centroid, 256).alias("centroid_sha256"),
    )
    enriched = assignments.join(F.broadcast(cluster_stats), "cluster")
    return enriched.select(*assignments.columns, *cluster_stats.columns[1:])


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _held_out_flag(fold: int, of: int) -> Column:
    """Return ``held_out``, true if the id's CRC32 maps to ``fold``. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")
