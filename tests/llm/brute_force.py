"""Brute-force reference implementations used to verify the operators."""

import math
import re
from base64 import b32encode
from collections import Counter
from copy import deepcopy
from fractions import Fraction
from hashlib import sha1
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def tokenize_lowercase(text: str | None, pattern: str = WORD_PATTERN) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def word_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``size`` words. A shorter, non-empty input yields a single n-gram."""
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return [tuple(words[start : start + size]) for start in starts]


def near_duplicates(
    texts: list, shingle_size: int, threshold: float
) -> list[tuple[int, int]]:
    """Return each text's shingle count and the smallest index in its connected component."""
    shingle_sets = [
        set(word_ngrams(tokenize_lowercase(text), shingle_size)) for text in texts
    ]
    min_jaccard, components = Fraction(str(threshold)), list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and components[i] != components[j]
            and len(a & b) >= min_jaccard * len(a | b)
        ):
            low, high = sorted((components[i], components[j]))
            components = [low if label == high else label for label in components]
    return list(zip(map(len, shingle_sets), components))


def remove_repeated_spans(
    texts: list, length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    windows = (
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    counts = Counter(windows)
    results = []
    for data in encoded:
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, removed in zip(data, mask) if not removed))
        )
    return results


def unigram_scores(
    training_texts: list, texts: list
) -> list[tuple[int, int, int, float]]:
    """Return (token count, in-vocabulary count, training token count, log probability) per text."""
    counts = Counter(
        token for text in training_texts for token in [*tokenize_lowercase(text), None]
    )
    n_training_tokens = counts.total()
    smoothed_total = n_training_tokens + 0.5 * (len(counts) + 1)
    results = []
    for text in texts:
        token_counts = [counts[token] for token in [*tokenize_lowercase(text), None]]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        results.append(
            (len(token_counts), sum(map(bool, token_counts)), n_training_tokens, score)
        )
    return results


def text_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(5)
    }
    symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def contamination(
    text: str | None,
    items: list[tuple],
    window_size: int,
    containment: float = 1.0,
    shingle_size: int = 3,
) -> tuple[int, set[int], list]:
    """Return the word count, the matched word positions and the sorted ids of the matched items."""
    words = dict(enumerate(tokenize_lowercase(text, ALPHANUMERIC_WORD_PATTERN)))
    hit_positions, matched_ids = set(), set()
    for item_id, item in items:
        for window in word_ngrams(
            tokenize_lowercase(item, ALPHANUMERIC_WORD_PATTERN), window_size
        ):
            expected = word_ngrams(list(window), shingle_size)
            for start in range(1 - len(window), len(words)):
                positions = range(start, start + len(window))
                actual = word_ngrams(
                    [words.get(position) for position in positions], shingle_size
                )
                if sum(map(tuple.__eq__, actual, expected)) >= Fraction(
                    str(containment)
                ) * len(expected):
                    hit_positions.update(words.keys() & positions)
                    matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


def token_alignments(
    texts: list, bpe_tokenizer, piece_tokenizer
) -> tuple[list[tuple], Counter]:
    """Align two library tokenizers and return per-text results and link counts by token id pair.

    Each result holds the numbers of A tokens, B tokens, groups, links and best links, followed by
    the summed link counts and the serialized groups.
    """
    bpe_tokenizer = deepcopy(bpe_tokenizer)
    bpe_tokenizer.encode_special_tokens = True

    def piece_to_bytes(token_id: int) -> bytes:
        piece = piece_tokenizer.id_to_piece(token_id)
        is_byte = re.fullmatch("<0x..>", piece)
        return (
            bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        )

    alignments = []
    for text in texts:
        b_ids = piece_tokenizer.encode(text or "")
        if not text or b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            alignments.append(([], []))
            continue
        encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
        a_ids = encoding.ids
        a_index_by_byte = [i for i, token in enumerate(encoding.tokens) for _ in token]
        b_index_by_byte = [
            j for j, token_id in enumerate(b_ids) for _ in piece_to_bytes(token_id)
        ]
        groups, links, previous = [], [], (-1, -1)
        for i, j in dict.fromkeys(zip(a_index_by_byte, b_index_by_byte, strict=True)):
            if i > previous[0] and j > previous[1]:
                groups.append(([], []))
            groups[-1][0].extend([a_ids[i]] * (i > previous[0]))
            groups[-1][1].extend([b_ids[j]] * (j > previous[1]))
            links.append((a_ids[i], b_ids[j]))
            previous = i, j
        alignments.append((groups, links))

    counts = Counter(link for _, links in alignments for link in links)
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(counts.most_common())
    }
    results = [
        (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(links),
            sum(counts[link] == max_count_by_b_id[link[1]] for link in links),
            sum(counts[link] for link in links),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for groups, links in alignments
    ]
    return results, counts


def archive_records(pages: list[tuple[int, str | None]]) -> list[tuple]:
    """Return (id, size, digest, record type, referenced response id) per page, sorted by id."""
    response_ids, records = {}, []
    for page_id, html in sorted(pages):
        payload = (html or "").encode()
        first_id = response_ids.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        records.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    return records
