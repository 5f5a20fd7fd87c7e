"""Synthetic pages without markup hints, and a recursive reference for text-density extraction.

A node is either a word or a (tag, child nodes) pair. Words are unique within a page.
"""

import math
import random
from itertools import count


def generate_random_page(rng: random.Random) -> tuple:
    word_ids = count()

    def make_word() -> str:
        return f"w{next(word_ids)}".ljust(
            rng.choice([4, 8, 20, 60, 300]) + rng.randrange(9), "x"
        )

    def make_block(depth: int) -> tuple:
        if depth and rng.random() < 0.6:
            return "div", tuple(make_block(depth - 1) for _ in range(rng.randint(1, 4)))
        return "p", tuple(
            (rng.choice("abi"), (make_word(),)) for _ in range(rng.randint(1, 3))
        )

    return "body", tuple(make_block(3) for _ in range(rng.randint(2, 5)))


def html(node) -> str:
    if isinstance(node, str):
        return f"{node} "
    return f"<{node[0]}>{''.join(map(html, node[1]))}</{node[0]}>"


def words(node) -> list[str]:
    return [path[0] for path in _iter_node_paths([node]) if isinstance(path[0], str)]


def chosen_words(page: tuple) -> list[str]:
    link_words = {
        word
        for path in _iter_node_paths([page])
        if _tag(path[0]) == "a"
        for word in words(path[0])
    }

    def count_chars(node) -> tuple[int, int]:
        return sum(map(len, words(node))), sum(
            map(len, link_words.intersection(words(node)))
        )

    page_chars, page_link_chars = count_chars(page)

    def density(node) -> float:
        chars, link_chars = count_chars(node)
        descendant_tags = [_tag(path[0]) for path in _iter_node_paths([node])][1:]
        n_tags = max(sum(map(bool, descendant_tags)), 1)
        n_link_tags = max(descendant_tags.count("a"), 1)
        link_weight = (
            chars / max(chars - link_chars, 1) * link_chars
            + max(page_link_chars, 1) / page_chars * chars
        )
        base = math.log(max(link_weight, 1) + math.e)
        return (
            chars
            / n_tags
            * math.log(chars / max(link_chars, 1) * n_tags / n_link_tags, base)
        )

    def is_link_heavy(node) -> bool:
        return count_chars(node)[1] > 0.7 * count_chars(node)[0]

    def score(node) -> float:
        return 0 if is_link_heavy(node) else sum(map(density, _children(node)))

    best_path = max(_iter_node_paths([page]), key=lambda path: score(path[0]))
    threshold = min(map(density, best_path))
    best_score = score(best_path[0])
    main_container = next(node for node in best_path if _tag(node) in ("div", "body"))

    def is_standalone_content(node) -> bool:
        max_score = max(score(subpath[0]) for subpath in _iter_node_paths([node]))
        return density(node) >= threshold / 2 and max_score >= best_score / 4

    def extract_words(node, keep_by_default: bool) -> list[str]:
        is_link_block = _tag(node) in ("p", "div") and is_link_heavy(node)
        if not (
            node in best_path
            or is_standalone_content(node)
            or keep_by_default
            and not is_link_block
        ):
            return []
        if isinstance(node, str):
            return [node]
        is_main_ancestor = node in best_path[best_path.index(main_container) + 1 :]
        is_main_parent = main_container in node[1] and node is not page
        return [
            word
            for child in node[1]
            for word in extract_words(
                child, not is_main_ancestor or is_main_parent and _tag(child) == "p"
            )
        ]

    return extract_words(page, False) if best_score else []


def _tag(node) -> str:
    return "" if isinstance(node, str) else node[0]


def _children(node) -> tuple:
    return () if isinstance(node, str) else node[1]


def _iter_node_paths(path: list):
    """Yield ``[node, *ancestors]`` for ``path[0]`` and its descendants, in document order."""
    yield path
    for child in _children(path[0]):
        yield from _iter_node_paths([child, *path])
