"""Exact byte-level BPE encoding, in a single pass per word, and decoding.

See van Antwerpen and Neubeck, "So many tokens, so little time", 2024, and Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023. A token sequence is the BPE encoding of its bytes if
and only if every adjacent pair is *compatible*, meaning that encoding the pair's bytes returns the
same pair. Each prefix of a word therefore has exactly one possible last token. An Aho-Corasick
automaton lists the tokens ending at that position, and the encoder picks the one compatible with
the preceding token. No merges are applied, and the running time is linear in the word length.
"""

import json
import math
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from threatlens.llm.frames import (
    Arrays,
    Batches,
    row_struct,
    split_batches,
    map_batches,
    map_texts,
    pack_rows,
    unpack_rows,
)
from threatlens.llm.pretokenize import character_classes, find_piece_offsets
from threatlens.llm.texts import (
    to_binary_array,
    to_list_array,
    flatten_list_array,
    to_byte_buffer,
)

_CHUNK_BYTES = 1 << 20
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_BYTES = 64
_MAX_CACHED_PAIRS = 500_000
_REUSED_PREFIX_BYTES = 16
_NO_TOKEN = -1


class BpeTokenizer:
    """Byte-level BPE tokenizer defined by a vocabulary, ranked ``merges`` and special tokens.

    ``spellings`` holds the bytes of each token, indexed by id, followed by one empty sentinel.
    """

    def __init__(
        self,
        tokens: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[str, int] | None = None,
    ):
        if any(bytes([byte]) not in tokens for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self.specials = {
            text.encode(): token_id for text, token_id in (specials or {}).items()
        }
        id_to_token = {
            token_id: token
            for token, token_id in [*tokens.items(), *self.specials.items()]
        }
        self.spellings = pa.array(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

        self._ranks = {
            (tokens[left], tokens[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._origins = {tokens[bytes([byte])]: (-1, None, None) for byte in range(256)}
        for (left, right), rank in sorted(
            self._ranks.items(), key=lambda merge: merge[1]
        ):
            parts_exist = left in self._origins and right in self._origins
            if parts_exist and _is_stable_pair(
                left, right, self._ranks, self._origins, rank
            ):
                self._origins[tokens[id_to_token[left] + id_to_token[right]]] = (
                    rank,
                    left,
                    right,
                )

    @classmethod
    def from_file(cls, path: str) -> "BpeTokenizer":
        """Read a ``tokenizer.json`` on this machine. Executors do not need the file."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type", "BPE"), pre_tokenizer.get("type"))
            != ("BPE", "ByteLevel")
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or config["normalizer"]
            or any(map(model.get, unsupported_options))
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")

        # The format stores printable bytes as is and maps the rest to code points from U+0100 up.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        codepoint_to_byte = dict(enumerate(unprintable, 256))

        def to_bytes(token: str) -> bytes:
            return token.translate(codepoint_to_byte).encode("latin-1")

        specials = {token["content"]: token["id"] for token in added_tokens}
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {
                to_bytes(token): token_id
                for token, token_id in model["vocab"].items()
                if token not in specials
            },
            [(to_bytes(left), to_bytes(right)) for left, right in merge_pairs],
            specials,
        )

    def encode(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the ``text`` column with ``token_ids``, without a shuffle.

        An empty text yields an empty list. No tokens are added and nothing is truncated. Special
        token strings in the text are encoded as their ids.
        """
        return self._encode(docs, text, also_decode=False)

    def round_trip(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Run ``encode`` and, in the same pass, decode the ids into a ``decoded`` column."""
        return self._encode(docs, text, also_decode=True)

    def decode(self, encoded: DataFrame, ids: str = "token_ids") -> DataFrame:
        """Replace the ``ids`` array column with the decoded ``text``, including special tokens.

        Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
        replaced with U+FFFD.
        """
        vocab = self.spellings

        def decode_chunk(id_lists: pa.Array) -> Arrays:
            return [_decode(id_lists, vocab)]

        packed_df = encoded.select(
            row_struct(encoded.drop(ids)), encoded[ids].alias("ids")
        )
        return unpack_rows(
            map_texts(packed_df, decode_chunk, "text string", column="ids"), "text"
        )

    def encoder_factory(self, specials: bool = True) -> Callable[[], "BpeEncoder"]:
        """Return a factory that each task calls to create its own encoder.

        If ``specials`` is false, special token strings are encoded as plain text.
        """
        tables = self.spellings, self._ranks, self._origins, character_classes()
        return partial(BpeEncoder, *tables, self.specials if specials else {})

    def _encode(self, docs: DataFrame, text: str, also_decode: bool) -> DataFrame:
        tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
            (self.spellings, self.encoder_factory())
        )

        def encode_batches(batches: Batches) -> Iterator[Arrays]:
            encoder = None
            for chunk in split_batches(batches, _CHUNK_BYTES):
                encoder = encoder or tokenizer_bc.value[1]()
                ids = encoder.encode(chunk["text"])
                yield chunk["row"], ids, *(
                    [_decode(ids, tokenizer_bc.value[0])] if also_decode else []
                )

        packed_df = pack_rows(docs, text)
        result_schema = StructType.fromDDL("token_ids array<int>, decoded string")[
            : 1 + also_decode
        ]
        schema = StructType([packed_df.schema["row"], *result_schema])
        return unpack_rows(
            map_batches(packed_df, encode_batches, schema), *result_schema.names
        )


def _is_stable_pair(
    left: int, right: int, ranks: dict, origins: dict, rank_limit: float = math.inf
) -> bool:
    """Return whether BPE leaves this token pair unchanged, using merges below ``rank_limit``.

    The merges that produced the two tokens are undone in reverse order. At each stage, the two
    tokens at the boundary must not have a merge that precedes the one just undone. Ties in rank go
    to the leftmost merge.
    """
    while ranks.get((left, right), math.inf) >= rank_limit:
        (left_rank, _, left_tail), (right_rank, right_head, _) = (
            origins[left],
            origins[right],
        )
        if left_rank > right_rank:
            left, rank_limit = left_tail, left_rank
        elif right_rank >= 0:
            right, rank_limit = right_head, right_rank + 1
        else:
            return True
    return False


class BpeEncoder:
    """Task-local encoder with an Aho-Corasick automaton and bounded piece and token pair caches."""

    def __init__(
        self,
        vocab: pa.Array,
        ranks: dict,
        origins: dict,
        char_classes: np.ndarray,
        specials: dict[bytes, int],
    ):
        self._ranks, self._origins = ranks, origins
        self._class_of = char_classes
        self._specials = specials
        self._pieces: dict[bytes, bytes] = {}
        self._last_tokens = [_NO_TOKEN]
        self._pairs: dict[int, bool] = {}
        vocab = vocab.to_pylist()
        self._sizes = list(map(len, vocab))
        self._automaton = ahocorasick.Automaton()
        for token in origins:
            self._automaton.add_word(vocab[token].decode("latin-1"), token)
        self._automaton.make_automaton()

    def encode(self, texts: pa.Array) -> pa.Array:
        if len(self._pieces) > _MAX_CACHED_PIECES:
            self._pieces.clear()
        if len(self._pairs) > _MAX_CACHED_PAIRS:
            self._pairs.clear()
        data, offsets = to_byte_buffer(texts)
        piece_offsets = find_piece_offsets(
            data, offsets, self._specials, self._class_of
        )
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False)
        encoded = list(map(self._pieces.get, unique_pieces))

        # Sort cache misses so each piece can reuse the prefix it shares with the previous one.
        cache_misses = np.flatnonzero([ids is None for ids in encoded])
        cache_misses = cache_misses[
            pc.sort_indices(pieces.dictionary.take(cache_misses)).to_numpy()
        ]
        for idx, prefix_len in zip(
            cache_misses.tolist(),
            _common_prefix_lengths(pieces.dictionary.take(cache_misses)),
        ):
            encoded[idx] = self._encode_piece(unique_pieces[idx], prefix_len)
        ids, id_offsets = to_byte_buffer(
            pa.array(encoded, pa.binary()).take(pieces.indices)
        )
        return to_list_array(
            ids.view(np.int32), id_offsets[np.searchsorted(piece_offsets, offsets)] // 4
        )

    def _encode_piece(self, piece: bytes, prefix_len: int) -> bytes:
        """Encode a piece as packed int32 ids.

        The first ``prefix_len`` bytes must match the previously encoded piece.
        """
        token_lengths = self._sizes
        pair_cache = self._pairs
        last_tokens = self._last_tokens
        del last_tokens[prefix_len + 1 :]
        for end_idx, token in self._automaton.iter(piece.decode("latin-1")):
            if end_idx == prefix_len:
                prev_token = last_tokens[-token_lengths[token]]
                is_compatible = pair_cache.get(pair_key := prev_token << 32 | token)
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = (
                        prev_token == _NO_TOKEN
                        or _is_stable_pair(
                            prev_token, token, self._ranks, self._origins
                        )
                    )
                if is_compatible:
                    last_tokens.append(token)
                    prefix_len += 1

        reversed_ids = []
        while prefix_len:
            reversed_ids.append(token := last_tokens[prefix_len])
            prefix_len -= token_lengths[token]
        special_id = self._specials.get(piece)
        ids = array(
            "i", reversed_ids[::-1] if special_id is None else [special_id]
        ).tobytes()
        if len(piece) <= _MAX_CACHED_PIECE_BYTES:
            self._pieces[piece] = ids
        return ids


def _common_prefix_lengths(pieces: pa.Array) -> list[int]:
    """Return each piece's common prefix length with the previous, up to ``_REUSED_PREFIX_BYTES``."""
    data, offsets = to_byte_buffer(pieces)
    padded = np.pad(data, (0, _REUSED_PREFIX_BYTES))
    prefixes = sliding_window_view(padded, _REUSED_PREFIX_BYTES)[offsets[:-1]]
    lengths = np.diff(offsets)
    match_lengths = np.logical_and.accumulate(
        prefixes[1:] == prefixes[:-1], axis=1
    ).sum(axis=1)
    return [0, *np.minimum.reduce([match_lengths, lengths[1:], lengths[:-1]]).tolist()]


def _decode(id_lists: pa.Array, vocab: pa.Array) -> pa.Array:
    """Decode id lists to strings. Null and unknown ids map to the empty last entry of ``vocab``."""
    ids, offsets = flatten_list_array(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    sentinel_id = len(vocab) - 1
    tokens = vocab.take(np.where((ids < 0) | (ids > sentinel_id), sentinel_id, ids))
    data, token_offsets = to_byte_buffer(tokens)
    raw_texts = to_binary_array(data, token_offsets[offsets])
    try:
        return raw_texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts.to_pylist()]
        )
