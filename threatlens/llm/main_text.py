"""Main text extraction from web pages using composite text density.

See Sun, Song and Liao, "DOM based content extraction via text density", SIGIR 2011. A node's
*score* is the sum of its children's *densities*, optionally scaled by ``page_hints``. The
*threshold* is the lowest density on the path from the highest-scoring node to the body. The
container of that node is the article's *content root*. The threshold and scores then determine
which siblings along the path are included, and which likely boilerplate within the content is kept.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame

from threatlens.llm.frames import Arrays, map_texts, pack_rows, unpack_rows
from threatlens.llm.html_tree import HEADING_TAGS, Node, parse, path_to_body
from threatlens.llm.page_hints import apply_hints

# Minimum fractions of the density threshold and of the top score for a node to count as content.
DENSE_SHARE, HEAVY_SHARE = 0.5, 0.25
# Subtracted from the score of down-weighted nodes so that a lone ad is not taken for an article.
SCORE_PENALTY = 100
MAX_LINK_DENSITY = 0.7

# Elements that are part of an article rather than its container. The empty tag is bare text.
_PROSE_TAGS = HEADING_TAGS | {"", "p", "pre", "blockquote", "ul", "ol", "dl"}
_TABLE_STRUCTURE_TAGS = frozenset("table thead tbody tfoot tr".split())
_LINK_DENSITY_EXEMPT_TAGS = HEADING_TAGS | {"li", "dt", "dd", "tr", "td", "th"}


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Replace the ``html`` column with ``text`` extracted by ``main_text``, without a shuffle."""

    def extract(chunk: pa.Array) -> Arrays:
        return [list(map(main_text, chunk.to_pylist()))]

    return unpack_rows(
        map_texts(pack_rows(pages, html), extract, "text string"), "text"
    )


def main_text(html: str) -> str:
    """Return a page's article and headline, one block per line, or ``""`` if there is no article.

    Character references are decoded and whitespace within a block is collapsed. A line break ends
    a block. Malformed or truncated markup is parsed on a best-effort basis. Ties for the highest
    score are broken by document order.
    """
    nodes = parse(html)
    content = select_content(nodes, apply_hints(nodes))
    lines, pending = [[]], [nodes[0]]
    while pending:
        node = pending.pop()
        if node is None or node.is_block:
            lines.append([])
        if node is not None:
            if node.text and node in content:
                lines[-1].append(node.text)
            pending += [None] * node.is_block + node.children[::-1]
    return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, scaled down by the node's proportion of link text and tags."""
    if not node.chars:
        return 0.0
    n_tags = max(node.tags, 1)
    weighted_link_chars = (
        node.chars / max(node.chars - node.link_chars, 1) * node.link_chars
    )
    expected_link_chars = max(body.link_chars, 1) / body.chars * node.chars
    chars_per_link_char = (
        node.chars / node.link_chars if node.link_chars else max(node.chars, 2)
    )
    inverse_link_ratio = chars_per_link_char * n_tags / max(node.link_tags, 1)
    log_base = math.log(max(weighted_link_chars + expected_link_chars, 1) + math.e)
    return node.chars / n_tags * math.log(inverse_link_ratio, log_base)


def select_content(nodes: list[Node], headline: Node | None) -> set[Node]:
    """Return all nodes that belong to the article."""
    body = nodes[0]
    densities = {node: composite_density(node, body) for node in nodes}
    scores = _scores(nodes, densities)
    top_node = max(nodes, key=scores.get)
    if scores[top_node] <= 0:
        return set()
    path = path_to_body(top_node)
    min_density = DENSE_SHARE * min(map(densities.get, path))
    high_scoring = {
        node for node in nodes if scores[node] >= HEAVY_SHARE * scores[top_node]
    }
    for node in reversed(nodes):
        if node in high_scoring:
            high_scoring.add(node.parent)

    def meets_thresholds(node: Node) -> bool:
        return node in high_scoring and densities[node] >= min_density

    root_index = _find_content_root_index(path)
    content = set(path[: root_index + 1])
    headline_path = set(path_to_body(headline))
    article_index = max(
        (i for i, node in enumerate(path) if node.tag == "article"), default=0
    )
    for level, path_node in enumerate(path[root_index:-1], root_index):
        in_article = level < article_index
        is_content_root = level == root_index
        in_lead = False
        siblings = path_node.parent.children
        preceding = set(siblings[: siblings.index(path_node)])
        for node in (node for node in siblings if node is not path_node):
            starts_article = node in preceding and node in headline_path
            in_lead = node in preceding and (in_lead or starts_article)
            is_near_content = (
                in_article
                or in_lead
                or is_content_root
                and path_node.parent is not body
            )
            extends_article = (
                starts_article
                or is_near_content
                and (node.tag in _PROSE_TAGS or node.tag == "table")
                or in_article
                and densities[node] >= min_density
                or _is_continuation(node, path_node, is_content_root)
            )
            if (
                meets_thresholds(node)
                or extends_article
                and not _is_likely_boilerplate(node)
            ):
                content.add(node)

    for node in nodes:
        if node.parent in content and (
            not _is_likely_boilerplate(node) or meets_thresholds(node)
        ):
            content.add(node)
    return content


def _scores(nodes: list[Node], densities: dict[Node, float]) -> dict[Node, float]:
    weights, scores = {None: 1.0}, {}
    for node in nodes:
        weights[node] = weights[node.parent] * node.factor
        density_sum = sum(
            min(child.factor, 1) * densities[child] for child in node.children
        )
        scores[node] = weights[node] * density_sum * (
            not _is_link_heavy(node)
        ) - SCORE_PENALTY * (weights[node] < 1)
    return scores


def _find_content_root_index(path: list[Node]) -> int:
    """Return the index of the first box in ``path`` above all prose that is not table structure."""
    index = max(
        (i + 1 for i, node in enumerate(path) if node.tag in _PROSE_TAGS), default=0
    )
    while path[index].tag in _TABLE_STRUCTURE_TAGS or not path[index].is_box:
        index += 1
    return index


def _is_continuation(node: Node, path_node: Node, is_content_root: bool) -> bool:
    """Check if both are sections, or if ``node`` has the content root's tag and attributes."""
    same_attributes = (
        is_content_root and node.attributes and node.attributes == path_node.attributes
    )
    return node.tag == path_node.tag and bool(same_attributes or node.tag == "section")


def _is_link_heavy(node: Node) -> bool:
    return node.link_chars > MAX_LINK_DENSITY * node.chars


def _is_likely_boilerplate(node: Node) -> bool:
    """Check if a node is down-weighted or is a link-heavy block.

    Headings, list items, table rows and cells may be link-heavy if they have at most two links.
    """
    is_exempt = node.tag in _LINK_DENSITY_EXEMPT_TAGS and node.link_tags < 3
    return node.factor < 1 or node.is_box and _is_link_heavy(node) and not is_exempt
