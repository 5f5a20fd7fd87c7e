"""Naive pure-Python reference implementations of the text functions, plus edge-case inputs."""

import random
import re
import unicodedata
from collections import Counter

from threatlens.functions.patterns import IOC_PATTERNS

PATTERNS = {
    name: re.compile(regex.replace(r"\d", "[0-9]"))
    for name, regex in IOC_PATTERNS.items()
}

# Synthetic IOC and entity name fragments that concatenate into matches, near misses and overlaps.
FRAGMENTS = (
    *("10.0.0.1", "256.1.1.1", "1.2.3", ".4", ":8080", ":123456", "01", "7"),
    *(
        "Evil",
        "a-b",
        "-",
        ".com",
        ".COM",
        ".cc",
        ".de",
        ".info",
        "mail.Host.net",
        "x" * 63,
    ),
    *(
        "http://",
        "https://",
        "HTTP://",
        "/Path?Q=1",
        "@",
        "Bob",
        "%",
        "+",
        "_",
        "Ann@Site.org",
    ),
    *(
        "aB" * 16,
        "c0" * 4,
        "De" * 12,
        "f" * 31,
        "CVE-2024-",
        "1234",
        "cve-",
        "T1566",
        ".001",
        "T",
    ),
    *("Ghost", "ghost bear", "GHOST BEAR CUB", "Bär", "BÄR", "Kit+", "v1.2", "Cub"),
    *(" ", " ", " ", " ", "  ", "\n", "\t", "\x1c", "\x1f", "\x85", " ", "　", " and "),
    *(
        ".",
        ",",
        "(",
        ")",
        "<",
        "]",
        '"',
        "$",
        "\\",
        "é",
        "É",
        "é",
        "²",
        "ﬁ",
        "😀",
        "𝐀",
        "Ж",
    ),
)


def generate_edge_case_texts(count: int = 4_000) -> list[str | None]:
    rng = random.Random(7)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 24))) for _ in range(count)
    ]
    return [None, "", *texts]


def ioc_spans(text: str | None) -> list[tuple[str, int, int, str]]:
    return [
        (name, *match.span(), match[0])
        for name, pattern in PATTERNS.items()
        for match in pattern.finditer(text or "")
    ]


def lower_outside_iocs(text: str) -> str:
    ioc_positions = {
        i for _, start, end, _ in ioc_spans(text) for i in range(start, end)
    }
    return "".join(
        char if i in ioc_positions else char.lower() for i, char in enumerate(text)
    )


def name_spans(text: str | None, names: list[str]) -> list[tuple[int, int, str]]:
    padded, spans, start = f" {text or ''} ", [], 1
    while start < len(padded):
        ends = [
            start + len(name)
            for name in names
            if padded[start : start + len(name)].lower() == name.lower()
            and not re.search(r"\w", padded[start - 1] + padded[start + len(name)])
        ]
        if ends:
            spans.append((start - 1, max(ends) - 1, padded[start : max(ends)]))
        start = max(ends, default=start + 1)
    return spans


def term_counts(text: str | None, max_ngram: int = 3) -> Counter:
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    unaccented = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    tokens = re.findall(r"\w{2,}", unaccented)
    return Counter(
        " ".join(tokens[i : i + n])
        for n in range(1, max_ngram + 1)
        for i in range(len(tokens) - n + 1)
    )
