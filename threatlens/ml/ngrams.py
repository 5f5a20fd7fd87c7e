"""Word n-gram extraction for batches of texts, computed with Arrow inside a task.

Spark has no Unicode normalization, so tokenization has to run outside the JVM. Counting in the same
step avoids exploding each report into hundreds of n-gram rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatlens.ml.sparse import SparseRows

# N-grams take about 30 times the memory of their text, so batches are processed in slices.
_SLICE_BYTES = 2 << 20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``_SLICE_BYTES`` of ``text``."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _iter_slices(batch["text"]))


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func``, which returns one value per text, to a batch one slice at a time."""
    return pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in _iter_slices(texts)]
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize texts and return the row indices and tokens, in order.

    A token is a sequence of at least two letters, numbers or underscores. Tokens are lowercased,
    with accents stripped and ligatures expanded.
    """
    # Arrow lowercases one character at a time, so Greek final sigma needs special handling.
    texts = pc.replace_substring_regex(texts, r"(\pL\pM*)Σ([^\pL\pM]|$)", r"\1ς\2")
    decomposed = pc.utf8_normalize(pc.utf8_lower(texts), "NFKD")
    unaccented = pc.replace_substring_regex(decomposed, r"\pM+", "")
    words = pc.split_pattern(
        pc.replace_substring_regex(unaccented, r"[^\pL\pN_ ]+", " "), " "
    )
    tokens = words.flatten()
    length_mask = pc.greater(pc.utf8_length(tokens), 1)
    return pc.list_parent_indices(words).filter(length_mask).to_numpy(), tokens.filter(
        length_mask
    )


def word_ngrams(
    texts: pa.Array, ngram_range: tuple[int, int]
) -> tuple[np.ndarray, pa.Array]:
    """Return the row indices and terms of all word n-grams within ``ngram_range``."""
    rows, tokens = tokenize(texts)
    all_rows, all_terms = [], []
    for n in range(ngram_range[0], ngram_range[1] + 1):
        count = max(len(tokens) - n + 1, 0)
        is_same_row = rows[:count] == rows[n - 1 :]
        terms = pc.binary_join_element_wise(
            *[tokens[i : i + count] for i in range(n)], " "
        )
        all_rows.append(rows[:count][is_same_row])
        all_terms.append(terms.filter(is_same_row))
    return np.concatenate(all_rows), pa.concat_arrays(all_terms)


def count_terms(
    texts: pa.Array, ngram_range: tuple[int, int]
) -> tuple[SparseRows, pa.Array]:
    """Return the document-term count matrix and the term for each of its columns."""
    rows, terms = word_ngrams(texts.cast(pa.string()), ngram_range)
    encoded = terms.dictionary_encode()
    shape = (len(texts), len(encoded.dictionary))
    return (
        _build_count_matrix(rows, encoded.indices.to_numpy(), shape),
        encoded.dictionary,
    )


def count_known_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseRows:
    """Return the document-term count matrix for a fixed vocabulary."""
    max_n = pc.max(count_words_per_term(vocabulary)).as_py() or 1
    rows, terms = word_ngrams(texts.cast(pa.string()), (1, max_n))
    columns = pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()
    in_vocab = columns >= 0
    return _build_count_matrix(
        rows[in_vocab], columns[in_vocab], (len(texts), len(vocabulary))
    )


def count_words_per_term(terms: pa.Array) -> pa.Array:
    """Return the number of tokens in each term."""
    return pc.add(pc.count_substring(terms, " "), pa.scalar(1, pa.int32()))


def tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Weight counts as ``(1 + ln tf) * idf`` and L2-normalize each row."""
    weights = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(counts.row_sums(weights**2))
    return counts.with_values(weights / norms[counts.rows])


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _SLICE_BYTES)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> SparseRows:
    packed_keys, counts = np.unique(
        rows.astype(np.int64) << 32 | columns, return_counts=True
    )
    return SparseRows.from_entries(
        packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts, shape
    )
