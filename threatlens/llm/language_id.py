"""Language identification with hyperdimensional vectors.

See Joshi, Halseth and Kanerva, "Language geometry using random indexing", 2016. Each letter has a
random bipolar (+1/-1) vector. A trigram vector is the element-wise product (binding) of its letter
vectors, each rotated by its position. A text or language vector is the sum (bundling) of its
trigram vectors, each weighted by the square root of its count so that repeated trigrams do not
dominate. Letter vectors are derived by hashing the code point, so every script is supported
without a lookup table.
"""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatlens.llm.frames import (
    Arrays,
    Batches,
    split_batches,
    map_batches,
    map_texts,
    to_numpy_columns,
    pack_rows,
    sum_over_partitions,
    unpack_rows,
)
from threatlens.llm.texts import mix64, sizes_to_offsets
from threatlens.operators.scaling import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_CODE_POINT_BITS = 21
_PIECE_CHARS = 1 << 19
_ROWS_PER_MATMUL = 192
_TRIGRAMS_PER_MATMUL = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype vector per language."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text: str = "text",
        label: str = "lang",
        dimensions: int = 2048,
    ) -> "LanguageProfiles":
        """Fit prototypes on all labeled rows, skipping labels whose texts contain no letters."""
        if dimensions % 64 or dimensions < 256:
            raise ValueError(
                "The dimensions have to be a multiple of 64, and at least 256."
            )
        label_col = F.col("row")[label].cast("string").alias("label")
        labeled_df = (
            pack_rows(docs, text).select(label_col, "text").filter("label IS NOT NULL")
        )
        distinct_labels = collect_bounded(
            labeled_df.select("label").distinct(), MAX_LANGUAGES
        )
        if distinct_labels is None:
            raise ValueError(f"{label!r} has more than {MAX_LANGUAGES} values.")
        labels = distinct_labels["label"].combine_chunks().sort()

        def count_trigrams(batches: Batches) -> Iterator[Arrays]:
            for chunk in split_batches(batches, 8 * _PIECE_CHARS):
                label_ids = pc.index_in(chunk["label"], labels).to_numpy()
                for label_id in np.unique(label_ids):
                    for _, trigrams in _NormalizedTexts(
                        chunk["text"].filter(label_ids == label_id)
                    ).trigrams():
                        distinct_trigrams, counts = (
                            pa.array(trigrams).value_counts().flatten()
                        )
                        yield np.full(
                            len(distinct_trigrams), label_id
                        ), distinct_trigrams, counts

        def sum_language_vectors(batches: Batches) -> Iterator[np.ndarray]:
            for batch in batches:
                label_ids, trigrams, counts = to_numpy_columns(
                    batch, "number", "trigram", "count"
                )
                yield _sum_trigram_vectors(
                    label_ids, trigrams, len(labels), dimensions, counts
                )

        partial_counts_df = map_batches(
            labeled_df, count_trigrams, "number long, trigram long, count long"
        )
        counts_df = partial_counts_df.groupBy("number", "trigram").agg(
            F.sum("count").alias("count")
        )
        language_vectors = sum_over_partitions(
            counts_df.sortWithinPartitions("number"),
            sum_language_vectors,
            (len(labels), dimensions),
        )
        is_nonzero = language_vectors.any(axis=1)
        return cls(
            tuple(labels.filter(is_nonzero).to_pylist()),
            _l2_normalize(language_vectors[is_nonzero]),
        )

    def identify(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace ``text`` with ``lang_pred`` (nearest language) and ``score`` (cosine similarity).

        Ties are broken by language name, and negative similarities are clipped to 0. The result is
        ``und`` with a score of 0 if the text has no letters or the model has no languages.
        """
        return unpack_rows(self._identify(pack_rows(docs, text)), "lang_pred", "score")

    def keep_recognized(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float | None = None,
        text: str = "text",
        label: str | None = None,
    ) -> DataFrame:
        """Filter to rows whose text is in one of ``languages`` (default: all fitted languages).

        Rows are unchanged, except that the ``label`` column, if given, is set to the predicted
        language. ``min_score`` defaults to three standard deviations of the cosine similarity
        between random vectors.
        """
        if min_score is None:
            min_score = 3 / self.prototypes.shape[1] ** 0.5
        allowed_languages = set(self.languages if languages is None else languages) - {
            UNDETERMINED
        }
        predictions_df = self._identify(pack_rows(docs, text, keep_text=True))
        is_recognized = F.col("lang_pred").isin(allowed_languages) & (
            F.col("score") >= min_score
        )
        row = (
            F.col("row").withField(f"`{label}`", F.col("lang_pred"))
            if label
            else F.col("row")
        )
        return unpack_rows(
            predictions_df.filter(is_recognized).select(row.alias("row"))
        )

    def _identify(self, packed_df: DataFrame) -> DataFrame:
        labels = pa.array([*self.languages, UNDETERMINED])
        prototypes = self.prototypes

        def predict(texts: pa.Array) -> Arrays:
            normalized = _NormalizedTexts(texts)
            vectors = np.zeros((len(texts), prototypes.shape[1]), np.float32)
            for text_indices, trigrams in normalized.trigrams():
                vectors += _sum_trigram_vectors(text_indices, trigrams, *vectors.shape)
            similarities = np.column_stack(
                [_l2_normalize(vectors) @ prototypes.T, np.full(len(texts), -2)]
            )
            label_ids = np.where(
                normalized.has_letter, similarities.argmax(axis=1), len(prototypes)
            )
            return labels.take(label_ids), similarities[
                np.arange(len(texts)), label_ids
            ].clip(0, 1)

        return map_texts(packed_df, predict, "lang_pred string, score double")


class _NormalizedTexts:
    """Texts reduced to lowercase letters and marks, with each run of separators as a single 0."""

    def __init__(self, texts: pa.Array):
        padded = [
            f" {unicodedata.normalize('NFC', text).lower()} "
            for text in texts.to_pylist()
        ]
        self._offsets = sizes_to_offsets(np.fromiter(map(len, padded), np.int64))
        self._codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
        self.has_letter = np.array([any(map(str.isalpha, text)) for text in padded])

    def trigrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of text indices and trigrams, each packed into a single integer.

        Short texts are never split across chunks, and long texts always split at the same offsets.
        """
        offsets, start = self._offsets, 0
        while start < offsets[-1]:
            last_boundary = offsets[
                np.searchsorted(offsets, start + _PIECE_CHARS, "right") - 1
            ]
            end = last_boundary if last_boundary > start else start + _PIECE_CHARS
            overlap = 0 if end == last_boundary else 2
            codes = _normalize_code_points(self._codes[start : end + overlap])
            keep_mask = codes > 0
            keep_mask[1:] |= codes[:-1] > 0
            boundaries = np.clip(offsets - start, 0, len(codes))
            keep_mask[boundaries[boundaries < len(codes)]] = True
            positions = np.flatnonzero(keep_mask)
            text_indices = np.repeat(
                np.arange(len(boundaries) - 1),
                np.diff(np.searchsorted(positions, boundaries)),
            )
            codes = codes[positions]
            is_same_text = text_indices[:-2] == text_indices[2:]
            trigrams = (
                codes[:-2] << _CODE_POINT_BITS | codes[1:-1]
            ) << _CODE_POINT_BITS | codes[2:]
            yield text_indices[2:][is_same_text], trigrams[is_same_text]
            start = end


def _normalize_code_points(codes: np.ndarray) -> np.ndarray:
    lookup = np.bincount(codes)
    for code in np.flatnonzero(lookup):
        lookup[code] = code if unicodedata.category(chr(code))[0] in "LM" else 0
    return lookup[codes]


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram's vector. Signs are computed as bits, so multiplication is an XOR."""
    lanes = dimensions // 64
    packed_bits = np.zeros((len(trigrams), lanes), np.uint64)
    for position in range(3):
        code_points = (
            trigrams >> position * _CODE_POINT_BITS & (1 << _CODE_POINT_BITS) - 1
        )
        packed_bits ^= mix64(
            code_points[:, None] * lanes + np.roll(np.arange(lanes), position)
        )
    sign_bits = np.unpackbits(packed_bits.view(np.uint8), axis=1).view(np.int8)
    return (1 - sign_bits - sign_bits).astype(np.float32)


def _sum_trigram_vectors(
    row_indices: np.ndarray,
    trigrams: np.ndarray,
    n_rows: int,
    dimensions: int,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Sum trigram vectors per row with blocked matrix products. ``row_indices`` must be sorted."""
    sums = np.zeros((n_rows, dimensions), np.float32)
    for row_start in range(0, n_rows, _ROWS_PER_MATMUL):
        block = sums[row_start : row_start + _ROWS_PER_MATMUL]
        input_slice = slice(
            *np.searchsorted(row_indices, [row_start, row_start + _ROWS_PER_MATMUL])
        )
        encoded = pa.array(trigrams[input_slice]).dictionary_encode()
        distinct_trigrams = encoded.dictionary.to_numpy()
        flat_indices = encoded.indices.to_numpy() * len(block) + (
            row_indices[input_slice] - row_start
        )
        weights = np.zeros((len(distinct_trigrams), len(block)), np.float32)
        np.add.at(
            weights.ravel(),
            flat_indices,
            np.float32(1 if counts is None else counts[input_slice]),
        )
        for trigram_start in range(0, len(distinct_trigrams), _TRIGRAMS_PER_MATMUL):
            trigram_slice = slice(trigram_start, trigram_start + _TRIGRAMS_PER_MATMUL)
            block += np.sqrt(weights[trigram_slice]).T @ trigram_vectors(
                distinct_trigrams[trigram_slice], dimensions
            )
    return sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.maximum(norms, 1e-30)).astype(np.float32)
