"""SentencePiece tokenization of byte strings, and word boundaries that no token crosses."""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from threatlens.llm.texts import (
    to_binary_array,
    to_list_array,
    flatten_list_array,
    to_byte_buffer,
)

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MULTIBYTE_SPACE_PENULTIMATE_BYTES = [0x80, 0x81, 0x9A, 0xC2]
_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_BYTES = 16 << 20


def find_word_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets that split the texts into words that tokenize the same alone as in context.

    A word starts at a space that follows a visible character and is not the last byte of its text.
    Neither byte-level BPE pre-tokens nor SentencePiece tokens cross such a boundary.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (data[:-1] >= 0x80)) + 1
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _MULTIBYTE_SPACE_PENULTIMATE_BYTES
    )
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


class PieceTokenizer:
    """Wraps a serialized SentencePiece model. ``spellings`` maps each token id to its bytes."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        pieces = (
            processor.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(len(processor))
        )
        token_bytes = [
            (
                bytes([int(piece.strip("<>"), 16)])
                if processor.is_byte(token_id)
                else piece.encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        if any(b" " in token.lstrip(b" ") for token in token_bytes):
            raise ValueError("The pieces of this model reach across words.")
        self._model = model
        self.spellings = pa.array(token_bytes)

    @classmethod
    def from_file(cls, path: str) -> "PieceTokenizer":
        """Load a local ``.model`` file. Executors do not need access to the file."""
        with open(path, "rb") as file:
            return cls(file.read())

    def encoder_factory(self) -> Callable[[], "PieceEncoder"]:
        """Return a factory that each task calls to create its own encoder."""
        return partial(PieceEncoder, self._model)


class PieceEncoder:
    """Per-task SentencePiece encoder with a bounded cache of the first words it encodes."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids. Texts must already start with the model's prefix space."""
        data, offsets = to_byte_buffer(texts)
        word_offsets = find_word_offsets(data, offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = (
            pc.index_in(words.dictionary, self._words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = cache_indices < 0
        new_words = words.dictionary.filter(is_cache_miss)
        stripped_words = (
            pc.binary_slice(new_words, 1, 1 << 31)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        new_ids = (
            self._processor.encode(stripped_words, num_threads=1)
            if stripped_words
            else []
        )
        all_ids = pa.concat_arrays([self._ids, pa.array(new_ids, self._ids.type)])
        cache_indices[is_cache_miss] = np.arange(len(self._ids), len(all_ids))
        if len(all_ids) <= _MAX_CACHED_WORDS and all_ids.nbytes <= _MAX_CACHED_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), all_ids
        ids, id_offsets = flatten_list_array(
            all_ids.take(cache_indices[words.indices.to_numpy()])
        )
        return to_list_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])
